"""A zoned data lake addressed by dataset name.

The catalog is a small table of (dataset_name 'zone/name', zone, path
relative to the lake root). Reading or writing by name resolves the path and
its format; the data itself never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.sources.files import detect_format, read_table, write_table


class Lake:
    """Datasets of one lake root, named through a catalog table."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    def entry(self, name: str) -> str:
        """Relative path of a dataset; ``KeyError`` for an unknown name."""
        row = self.catalog.where(F.col("dataset_name") == name).select("path").limit(2).collect()
        if not row:
            raise KeyError(f"unknown dataset {name!r}")
        if len(row) > 1:
            raise KeyError(f"dataset {name!r} is listed twice")
        return row[0]["path"]

    def path(self, name: str) -> str:
        return f"{self.root}/{self.entry(name).lstrip('/')}"

    def format(self, name: str) -> str:
        return detect_format(self.entry(name))

    def read(self, name: str, **options) -> DataFrame:
        return read_table(self.spark, self.path(name), self.format(name), **options)

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists", **options) -> str:
        target = self.path(name)
        write_table(df, target, self.format(name), mode=mode, **options)
        return target

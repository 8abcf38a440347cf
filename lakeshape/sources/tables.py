"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshape.schema import LANDING_SCHEMA

# Landing feeds are read with a fixed schema: every event column is text, as a
# CSV reader without type inference would return it.
LANDING_TABLES = ("composite_events", "holdout_events")


class TableFolder:
    """Reads named tables from a folder; landing feeds get their all-string schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table; landing feeds get their all-text schema."""
        if schema is None and name in LANDING_TABLES:
            schema = LANDING_SCHEMA
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

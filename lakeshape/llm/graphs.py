"""Connected components of link tables, and intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.texts import SLICE_BYTES
from lakeshape.sources.storage import NoSharedFolderError, work_folder

CLEAN_UP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Texts go to Python in batches of about one slice, not of 10,000 rows, which a task would hold several times over.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8)}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for the actions inside, and are put back after them."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def located(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """The file system that holds a folder, and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stored(df: DataFrame, job: str) -> str:
    """Write a table into the session's shared checkpoint folder and return its own folder there.

    Later steps then depend on the written files alone, so a lost executor costs no earlier work. A session without a
    checkpoint folder gets one in its warehouse, which executors share as well. What was shuffled to make the table is
    removed from the executors' disks as soon as it is written, and the table itself when the application ends.
    """
    spark = df.sparkSession
    try:
        folder = work_folder(spark, job)
    except NoSharedFolderError:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
        folder = work_folder(spark, job)
    with configured(spark, CLEAN_UP | SMALL_BATCHES):
        df.write.parquet(folder)
    files, path = located(spark, folder)
    files.deleteOnExit(path)
    return folder


def saved(df: DataFrame, job: str) -> DataFrame:
    """The table as read back from where :func:`stored` wrote it."""
    return df.sparkSession.read.schema(df.schema).parquet(stored(df, job))


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links ``a, b`` (longs): one row ``node, root`` per linked node.

    ``root`` is the smallest node that links lead to. Each pass first points the larger neighbours of every node to its
    smallest one, then the smaller ones, until nothing changes; the number of passes grows with the logarithm of the
    longest chain. Minima are aggregated before the join back, so well-linked nodes cause no large groups.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = last = None
    while True:
        folder = stored(edges, "components")
        edges = spark.read.schema(edges.schema).parquet(folder)
        if last:  # made by the pass before, and read for the last time
            files, path = located(spark, last)
            files.delete(path, True)
        last = folder
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least).distinct()

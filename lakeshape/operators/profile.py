"""Column profiles: value counts, distinct counts, top values, approximate sketches.

Profiles work on a long (column_name, value) form built with ``unpivot`` so
one aggregation covers every column. Aggregations run partial per task before
the shuffle, so a value that fills a third of a column costs one row per task,
not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top-k work per column is split over this many hash buckets of the value, so
# no single task ranks all distinct values of a high-cardinality column.
TOP_VALUE_BUCKETS = 64


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def long_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to (column_name, value) with every value as text; nulls dropped."""
    columns = list(columns or df.columns)
    text = df.select(*[F.col(_q(c)).cast("string").alias(c) for c in columns])
    return (
        text.unpivot([], columns, "column_name", "value")
        .where(F.col("value").isNotNull())
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per (column_name, non-null value): column_name, value, rows."""
    return long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def distinct_value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (columns with none give 0)."""
    columns = list(columns or df.columns)
    counted = value_counts(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    )


def top_values(df: DataFrame, k: int = 5, columns: Sequence[str] | None = None,
               buckets: int = TOP_VALUE_BUCKETS) -> DataFrame:
    """The ``k`` most frequent non-null values per column: column_name, rank, value, rows.

    Ties go to the smaller value in code point order. Ranking runs in two
    steps: the top ``k`` of each hash bucket of values, then the top ``k`` of
    those candidates, so each task sorts only a slice of a column's values.
    """
    counts = value_counts(df, columns).withColumn("_bucket", F.pmod(F.hash("value"), F.lit(buckets)))
    order = [F.col("rows").desc(), F.col("value").asc()]
    local = Window.partitionBy("column_name", "_bucket").orderBy(*order)
    candidates = counts.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("column_name").orderBy(*order)
    return (
        candidates.withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int").alias("rank"), "value",
                F.col("rows").cast("bigint").alias("rows"))
    )


def _approx_distinct(column: str, lg_k: int) -> Column:
    """Estimated distinct non-null values; the fixed character keeps empty text, which sketches skip."""
    value = F.concat(F.lit("="), F.col(_q(column)).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_distinct_values(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column: column_name, approx_distinct.

    One pass of HLL sketches, merged partially per task, estimates every
    column; with ``lg_k`` 14 the relative standard error is below 1%, and
    counts up to some hundreds come out exact but for rare hash collisions.
    """
    columns = list(columns or df.columns)
    estimates = df.agg(*(_approx_distinct(c, lg_k).alias(f"_e{i}") for i, c in enumerate(columns)))
    rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"_e{i}").alias("approx_distinct")) for i, c in enumerate(columns)))
    return estimates.select(F.inline(rows))


def approx_distinct_by(df: DataFrame, key: str, column: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``column`` values per ``key`` from mergeable HLL sketches."""
    return df.groupBy(key).agg(_approx_distinct(column, lg_k).alias("_approx"))

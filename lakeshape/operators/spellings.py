"""One spelling per value: variants that differ in case or outer spaces become the most frequent one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.operators.joins import join_small


def _q(name: str) -> str:
    return f"`{name}`"


def replaced_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every spelling that another one replaces: ``column_name, spelling, replacement, rows``.

    Two texts of a column are variants if they are equal without outer spaces and in lower case. The one in the most rows
    replaces the others; ties go to the first in code point order.
    """
    counts = df.unpivot([], [_q(c) for c in columns], "column_name", "spelling").where("spelling is not null")
    counts = counts.groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    variants = Window.partitionBy("column_name", F.lower(F.trim("spelling"))).orderBy(F.desc("rows"), "spelling")
    best = counts.withColumn("replacement", F.first("spelling").over(variants))
    return best.where("spelling <> replacement").select("column_name", "spelling", "replacement", "rows")


def replace_spellings(df: DataFrame, replaced: DataFrame) -> DataFrame:
    """``df`` with the spellings in ``replaced`` exchanged; columns without any are not touched.

    ``replaced`` should be a stored table, as it is read once for each column that it names.
    """
    sizes = {row.column_name: row["count"] for row in replaced.groupBy("column_name").count().collect()}
    for name in [c for c in df.columns if c in sizes]:
        of_column = replaced.where(F.col("column_name") == name).select(F.col("spelling").alias("_spelling"), F.col("replacement").alias("_replacement"))
        joined = join_small(df, of_column, df[_q(name)] == of_column["_spelling"], "left", small_rows=sizes[name])
        df = joined.withColumn(name, F.coalesce("_replacement", _q(name))).drop("_spelling", "_replacement")
    return df

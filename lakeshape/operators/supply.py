"""Days on which events happen or hold: merging overlapping spans, and finding the next day of another kind.

Both first reduce each key to its distinct days, so a key with very many rows
costs a task no more than the range of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str], first: str, last: str) -> DataFrame:
    """Merge spans of whole days that overlap or follow each other without a free day.

    One row per merged span: ``keys`` (null is a key of its own), ``first_day``,
    ``last_day`` and ``spans``, how many rows it consists of, repeats counted.
    ``spans`` must not hold null days.
    """
    by_start = spans.groupBy(*keys, F.col(first).alias("first_day")).agg(F.max(last).alias("last_day"), F.count(F.lit(1)).alias("spans"))
    order = Window.partitionBy(*keys).orderBy("first_day")
    reached = F.max("last_day").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = by_start.withColumn("_begins", F.when(F.col("first_day") <= reached + 1, 0).otherwise(1))
    numbered = begins.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_number").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("spans").alias("spans")
    ).drop("_number")


def next_day(events: DataFrame, keys: Sequence[str], day: str, asks: Column, answers: Column, into: str) -> DataFrame:
    """Rows that ask, with the least day of an answering row of the same keys on the same day or later.

    The day is null if there is none, or if a key or the row's own day is null.
    Events are sorted by day together, not paired; repeated asking rows stay.
    """
    marked = events.withColumns({"_asks": asks, "_answers": answers})
    days = marked.dropna(subset=[*keys, day]).groupBy(*keys, day).agg(F.max("_asks").alias("_asks"), F.max("_answers").alias("_answers"))
    later = Window.partitionBy(*keys).orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, 0)
    found = days.withColumn(into, F.min(F.when(F.col("_answers"), F.col(day))).over(later)).where("_asks")
    return marked.where("_asks").drop("_asks", "_answers").join(found.select(*keys, day, into), [*keys, day], "left")

"""Operators on landing lineage: repeated rows, re-sent rows, re-landed files.

A landing row carries the file it came in (source_file) and when that file
landed (landed_at). Files can be re-sent, and rows can repeat inside one file
or across files. Few rows of a feed repeat, so grouping whole rows before they
are shuffled would only fill a task's memory with nearly all that it reads.
They are dealt out by a hash of their values instead, once, and then grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.joins import join_small
from lakeshape.schema import EVENT_COLUMNS


def _q(name: str) -> str:
    return f"`{name}`"


def _dealt(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows with the hash of their ``key`` values as ``_key_hash``, those with the same hash in one task.

    Grouping by ``_key_hash`` and the key then needs no further shuffle.
    """
    return df.withColumn("_key_hash", F.xxhash64(*[_q(c) for c in key])).repartition("_key_hash")


def exact_duplicates(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null) with at least two members,
    with copies = group size."""
    cols = [_q(c) for c in df.columns]
    return (
        _dealt(df, df.columns).groupBy("_key_hash", *cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .drop("_key_hash")
        .withColumn("copies", F.col("copies").cast("bigint"))
    )


def resent_rows(df: DataFrame, key: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Rows equal in ``key`` that arrived under two or more source files:
    the key values, files (distinct source files) and first_landed_at."""
    return (
        _dealt(df, key).groupBy("_key_hash", *[_q(c) for c in key]).agg(
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .where(F.col("files") >= 2)
        .drop("_key_hash")
        .withColumn("files", F.col("files").cast("bigint"))
    )


def first_delivery(df: DataFrame, key: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per distinct ``key``: its values plus source_file and landed_at of the
    earliest delivery (ties by the smaller file name). Idempotent."""
    first = F.min(F.struct("landed_at", "source_file")).alias("_first")
    return _dealt(df, key).groupBy("_key_hash", *[_q(c) for c in key]).agg(first).select(
        *[_q(c) for c in key], F.col("_first.source_file").alias("source_file"),
        F.col("_first.landed_at").alias("landed_at"),
    )


def latest_landings(df: DataFrame) -> DataFrame:
    """Per source_file the time of its latest landing: source_file, landed_at."""
    return df.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def keep_latest_landing(df: DataFrame) -> DataFrame:
    """Only the rows of each file's latest landing; earlier landings are superseded.

    The per-file latest times are a small aggregate (one row per file), joined
    back with a size-checked broadcast, so the event rows are never shuffled.
    """
    latest = latest_landings(df).withColumnRenamed("source_file", "_file").withColumnRenamed("landed_at", "_latest")
    joined = join_small(df, latest, (df["source_file"] == latest["_file"]) & (df["landed_at"] == latest["_latest"]),
                        "left_semi")
    return joined


def landing_changes(df: DataFrame, key: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """How each later landing of a file differs from the one before it.

    One row per source_file, later landed_at and distinct ``key`` (null equals null) whose number of copies differs:
    ``copies_before`` and ``copies_after``. Only files that landed twice or more leave their task; each of their rows
    counts for its own landing and for the next one, so a single grouped aggregate compares all landings.
    """
    landings = df.groupBy(F.col("source_file").alias("_file")).agg(F.sort_array(F.collect_set("landed_at")).alias("_landings"))
    repeated = landings.where(F.size("_landings") > 1)
    rows = join_small(df, repeated, df["source_file"] == repeated["_file"], "inner")
    at = F.array_position("_landings", F.col("landed_at")).cast("int")
    role = lambda landing, before, after: F.struct(landing.alias("landed_at"), F.lit(before).alias("before"), F.lit(after).alias("after"))
    own = F.when(at > 1, role(F.col("landed_at"), 0, 1))
    following = F.when(at < F.size("_landings"), role(F.get("_landings", at), 1, 0))
    compared = rows.select("source_file", *[_q(c) for c in key], F.explode(F.array_compact(F.array(own, following))).alias("_of"))
    counts = compared.groupBy("source_file", F.col("_of.landed_at").alias("landed_at"), *[_q(c) for c in key]).agg(
        F.sum("_of.before").alias("copies_before"), F.sum("_of.after").alias("copies_after")
    )
    return counts.where("copies_before <> copies_after")

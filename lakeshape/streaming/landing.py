"""Structured Streaming over landing files: clean continuously, keep reports current.

Landing files (Parquet with the all-text landing schema) are read as a file
stream in arrival order. Progress lives in a checkpoint folder, so a stopped
job restarts where it left off:

* ``start_clean_stream`` appends each micro-batch's clean rows through the
  Parquet file sink, whose commit log makes every batch land exactly once.
* ``start_audit_stream`` and ``start_unmatched_stream`` keep per-file and
  per-description reports. Exact distinct member counts cannot be kept as
  streaming state, so each micro-batch writes its partial counts and its
  distinct (key, member) pairs to a folder named by the batch id; a replayed
  batch overwrites its own folder. ``audit_result`` and ``unmatched_result``
  merge the partials into the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshape.operators.joins import join_small
from lakeshape.operators.rules import DESCRIPTION, check_rules
from lakeshape.plans.audit import unmatched_report
from lakeshape.plans.cleaning import clean_events
from lakeshape.schema import LANDING_SCHEMA, LEGACY_LAYOUT


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landing rows from the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_clean_stream(spark: SparkSession, landing_dir: str, rules: DataFrame, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Clean landing rows continuously and append them to ``output_dir`` (Parquet).

    The rule table is validated before the stream starts. With
    ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running.
    """
    n = check_rules(rules)
    clean = clean_events(landing_stream(spark, landing_dir, files_per_batch), rules, LEGACY_LAYOUT,
                         validate=False, rule_rows=n)
    writer = (clean.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def _descriptions(rules: DataFrame) -> tuple[DataFrame, int]:
    d = rules.where(F.col(DESCRIPTION).isNotNull()).select(DESCRIPTION).distinct()
    return d, d.count()


def _write_partial(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def start_audit_stream(spark: SparkSession, landing_dir: str, rules: DataFrame, state_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep per-file landing counts (rows, matched, members) current as rows stream in."""
    descriptions, n = _descriptions(rules)
    flag = descriptions.withColumn("_matched", F.lit(True))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = join_small(batch, flag, batch["event_descr"] == flag[DESCRIPTION], "left", small_rows=n)
        counts = flagged.groupBy("source_file").agg(
            F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_matched").isNotNull()).alias("matched"))
        members = batch.where(F.col("id").isNotNull()).select("source_file", "id").distinct()
        _write_partial(counts, f"{state_dir}/counts", batch_id)
        _write_partial(members, f"{state_dir}/members", batch_id)

    writer = (landing_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def audit_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The per-file report from all partials written so far."""
    counts = spark.read.parquet(f"{state_dir}/counts").groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.sum("rows").alias("rows"), F.sum("matched").alias("matched"))
    members = (spark.read.parquet(f"{state_dir}/members").select("source_file", "id").distinct()
               .groupBy("source_file").agg(F.count(F.lit(1)).alias("members")))
    return counts.join(members, "source_file", "left").select(
        "source_file", "landed_at", F.col("rows").cast("bigint").alias("rows"),
        F.col("matched").cast("bigint").alias("matched"),
        (F.col("rows") - F.col("matched")).cast("bigint").alias("unmatched"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def start_unmatched_stream(spark: SparkSession, landing_dir: str, rules: DataFrame, state_dir: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Keep the unmatched-description counts current as rows stream in."""
    descriptions, n = _descriptions(rules)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        unmatched = join_small(batch, descriptions, batch["event_descr"] == descriptions[DESCRIPTION],
                               "left_anti", small_rows=n)
        counts = unmatched.groupBy("event_descr").agg(F.count(F.lit(1)).alias("rows"))
        members = unmatched.where(F.col("id").isNotNull()).select("event_descr", "id").distinct()
        _write_partial(counts, f"{state_dir}/counts", batch_id)
        _write_partial(members, f"{state_dir}/members", batch_id)

    writer = (landing_stream(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def unmatched_result(spark: SparkSession, state_dir: str, rules: DataFrame) -> DataFrame:
    """The unmatched-description report from all partials written so far."""
    counts = spark.read.parquet(f"{state_dir}/counts").groupBy("event_descr").agg(F.sum("rows").alias("rows"))
    members = (spark.read.parquet(f"{state_dir}/members").select("event_descr", "id").distinct()
               .groupBy("event_descr").agg(F.count(F.lit(1)).alias("members")))
    per_descr = counts.join(members, counts["event_descr"].eqNullSafe(members["event_descr"]), "left").select(
        counts["event_descr"], "rows", F.coalesce("members", F.lit(0)).alias("members"))
    return unmatched_report(per_descr, rules)

"""Events that staff key in by hand: find the rule that a misspelt description means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.text import normalise_name
from lakeshape.operators.misspellings import nearest_texts
from lakeshape.sources.tables import TableFolder


def match_keyed_events(spark: SparkSession, tables_dir: str, errors: int = 2) -> DataFrame:
    """Each hand-keyed event with the rule whose description is nearest to its own.

    Case and outer spaces do not count; up to ``errors`` characters may be missing,
    added or wrong. ``candidates`` counts the rules at the least ``distance``. The
    event gets a rule only if there is one candidate, and a category only if all of
    them have the same. Nulls match nothing.
    """
    folder = TableFolder(spark, tables_dir)
    bare = lambda column: F.lower(F.trim(column)).alias("text")
    events = folder.read("keyed_events").select("entry_id", "event_descr", bare("event_descr"))
    rules = folder.read("service_rules").select("rule_id", normalise_name("event_category").alias("category"), bare("event_description")).where("text is not null")
    found = nearest_texts(events.select("text").where("text is not null").distinct(), rules.select("text").distinct(), errors)
    of_text = found.join(rules.withColumnRenamed("text", "known"), "known").groupBy("text").agg(
        F.min("distance").cast("int").alias("distance"),
        F.count(F.lit(1)).alias("candidates"),
        F.when(F.count(F.lit(1)) == 1, F.min("rule_id")).alias("rule_id"),
        F.when((F.min("category") == F.max("category")) & (F.count("category") == F.count(F.lit(1))), F.min("category")).alias("event_category"),
    )
    return events.join(of_text, "text", "left").select(
        "entry_id", "event_descr", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"), "rule_id", "event_category"
    )

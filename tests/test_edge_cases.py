"""Cases in which values at the edge of a type, empty text or unused slots once gave wrong rows."""

from __future__ import annotations

import xml.etree.ElementTree as ET

from lakeshape.operators.profile import approx_distinct_by, approx_distinct_values
from lakeshape.operators.rules import missing_attributes
from lakeshape.schema import LANDING_SCHEMA
from lakeshape.plans.reports import member_day_activity

RULE = "event_description string, event_category string, " + ", ".join(f"attribute{i} string" for i in range(1, 11))


def rule(description, category, *attributes):
    return (description, category, *attributes, *[None] * (10 - len(attributes)))


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("a", ""), ("a", None), ("b", "x"), ("b", "")], "k string, v string")
    assert {tuple(r) for r in approx_distinct_by(df, "k", "v").collect()} == {("a", 1.0), ("b", 2.0)}
    assert {tuple(r) for r in approx_distinct_values(df).collect()} == {("k", 2.0), ("v", 2.0)}


def test_category_without_slots_lacks_every_attribute(spark):
    rules = spark.createDataFrame([rule("One", "Calls", "Origin"), rule("Two", "Visits")], RULE)
    assert [tuple(r) for r in missing_attributes(rules).collect()] == [("visits", "origin")]


def test_days_far_apart_have_a_gap(spark, scratch_dir):
    names = LANDING_SCHEMA.fieldNames()
    event = lambda day: tuple({"id": "M1", "event_descr": "One", "Days": day}.get(n) for n in names)
    spark.createDataFrame([event("-20000"), event("20000")], LANDING_SCHEMA).write.parquet(f"{scratch_dir}/composite_events.parquet")
    spark.createDataFrame([rule("One", "Calls", "Origin")], RULE).write.parquet(f"{scratch_dir}/event_rules.parquet")
    assert {r.gap for r in member_day_activity(spark, scratch_dir).collect()} == {None, 40000}

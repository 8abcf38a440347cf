"""Jobs on made-up tables whose results are written by hand: supply, re-landed files, spellings, typed and mixed files."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.operators.landings import landing_changes
from lakeshape.operators.rules import RAW_SLOT_CELLS, InvalidRulesError
from lakeshape.operators.spellings import replace_spellings, replaced_spellings
from lakeshape.operators.supply import merge_spans, next_day
from lakeshape.plans import profiling, reshaping
from lakeshape.schema import LANDING_SCHEMA
from lakeshape.sources.delimited import read_delimited_files, read_mixed_files, typed_records


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_spans_merge_where_no_day_is_free(spark):
    spans = [("nested", 1, 9), ("nested", 3, 4), ("nested", 10, 12), ("gap", 1, 3), ("gap", 5, 6), ("same", 2, 3), ("same", 2, 3), ("same", 2, 5), (None, 1, 1), (None, 2, 2)]
    spans += [("long", 32767, 70000), ("long", -5, -5), ("long", 69999, 70001)]
    found = merge_spans(spark.createDataFrame(spans, "k string, a int, b int"), ["k"], "a", "b")
    assert rows(found) == sorted([
        ("nested", 1, 12, 3), ("gap", 1, 3, 1), ("gap", 5, 6, 1), ("same", 2, 5, 3), (None, 1, 2, 2), ("long", -5, -5, 1), ("long", 32767, 70001, 2)
    ], key=str)


def test_next_day_against_all_pairs_with_one_member_holding_most_rows(spark):
    pick = random.Random(4)
    events = [(pick.choice([1, 1, 1, 1, 2, 3, None]), pick.choice("ab"), pick.choice([None, *range(40)]), pick.random() < 0.5) for _ in range(800)]
    table = spark.createDataFrame(events, "id long, grp string, day int, paid boolean").repartition(4)
    found = next_day(table, ["id", "grp"], "day", ~F.col("paid"), F.col("paid"), "answer").select("id", "grp", "day", "answer")
    answer = lambda i, g, d: min((e[2] for e in events if e[3] and e[:2] == (i, g) and i is not None and d is not None and e[2] is not None and e[2] >= d), default=None)
    assert rows(found) == sorted([(i, g, d, answer(i, g, d)) for i, g, d, paid in events if not paid], key=str)


def test_changes_between_three_landings_of_a_file(spark):
    at = [datetime.datetime(2026, 1, day) for day in (1, 2, 3)]
    landings = [("f", at[0], "aab"), ("f", at[1], "abc"), ("f", at[2], "bcc"), ("once", at[0], "xyz")]
    table = spark.createDataFrame(
        [(file, time, event, None) for file, time, events in landings for event in events], "source_file string, landed_at timestamp_ntz, id string, note string"
    )
    changes = landing_changes(table, ["id", "note"]).select("source_file", "landed_at", "id", "note", "copies_before", "copies_after")
    assert rows(changes) == sorted([
        ("f", at[1], "a", None, 2, 1), ("f", at[1], "c", None, 0, 1), ("f", at[2], "a", None, 1, 0), ("f", at[2], "c", None, 1, 2)
    ], key=str)


def test_spellings_become_the_most_frequent_one(spark, scratch_dir):
    values = ["Phone", "Phone", "phone", " PHONE ", "b", "B", "in  side", "in side", "\tb", None, ""]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "id int, a string, c string")
    replaced_spellings(table, ["a", "c"]).write.parquet(os.path.join(scratch_dir, "replaced"))
    replaced = spark.read.parquet(os.path.join(scratch_dir, "replaced"))
    assert rows(replaced) == [("a", " PHONE ", "Phone", 1), ("a", "b", "B", 1), ("a", "phone", "Phone", 1)]
    unified = replace_spellings(table, replaced)
    assert unified.columns == table.columns
    assert [r.a for r in unified.orderBy("id").collect()] == ["Phone"] * 4 + ["B", "B", "in  side", "in side", "\tb", None, ""]
    assert replaced_spellings(unified, ["a", "c"]).count() == 0


def test_typed_records_drop_whole_records(spark):
    types = {"n": T.IntegerType(), "d": T.DecimalType(10, 2)}
    texts = [("+7", "1e2"), ("-2147483648", "-.005"), (None, None), ("07", "5."), ("1", "99999999.994")]
    wrong = [(" 12 ", "1"), ("n/a", "1"), ("3.5", "1"), ("2147483648", "1"), ("1", "99999999.995"), ("1", "."), ("1", "1,200"), ("1", "1e"), ("", "1"), ("1", "NaN"), ("1\n", "1")]
    records = spark.createDataFrame([(i, *t) for i, t in enumerate(texts + wrong)], "i int, n string, d string")
    typed = typed_records(records, types)
    assert dict(typed.dtypes) == {"i": "int", "n": "int", "d": "decimal(10,2)"}
    assert rows(typed.select("n", "d")) == sorted(
        [(7, Decimal("100.00")), (-2147483648, Decimal("-0.01")), (None, None), (7, Decimal("5.00")), (1, Decimal("99999999.99"))], key=str
    )
    assert typed.select("i").count() == len(texts)
    assert rows(typed_records(records, {})) == rows(records)


def test_files_are_read_by_their_own_headers(spark, scratch_dir):
    files = {"day=007/a.csv": "x,y\n1,2\nbad\n", "day=007/b.csv": "y,x\n20,10\n", "day=8/c.tsv": "z\tx\n\"q\t\"\"r\"\t3\n", "day=8/d.csv": "", "day=8/notes.txt": "x\n1\n"}
    for name, text in files.items():
        os.makedirs(os.path.join(scratch_dir, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(text)
    mixed = read_mixed_files(spark, scratch_dir)
    assert mixed.columns == ["x", "y", "day", "z", "source_file", "file_format"]
    assert rows(mixed) == sorted([("1", "2", "007", None, "a.csv", "csv"), ("10", "20", "007", None, "b.csv", "csv"), ("3", None, "8", 'q\t"r', "c.tsv", "tsv")], key=str)
    alike = read_delimited_files(spark, os.path.join(scratch_dir, "day=007"), ["y", "x"], file_col=None)
    assert rows(alike) == [("2", "1"), ("20", "10")]


@pytest.fixture
def small_tables(spark, scratch_dir):
    """Two categories, one of them without events; a slot value that only the legacy cast takes for a number."""
    blank = dict.fromkeys(RAW_SLOT_CELLS)
    rules = [
        {"event_description": "call", "event_category": "Contact", **blank, "attribute1": "Reject Reason", "attribute3": "Days Left"},
        {"event_description": "visit", "event_category": "Home Visit", **blank, "attribute2": "Origin"},
    ]
    events = [{"id": "m", "event_descr": "call", "event_attr1": v, "event_attr2": "stray", "source_file": "f"} for v in (".", "", None, "-.50", "1e3")]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.mode("overwrite").parquet(os.path.join(scratch_dir, name))
    rule_schema = ", ".join(f"{c} string" for c in ["event_description", "event_category", *RAW_SLOT_CELLS])
    write([tuple(r.values()) for r in rules], rule_schema, "event_rules.parquet")
    write([tuple(e.get(c) for c in LANDING_SCHEMA.fieldNames()) for e in events], LANDING_SCHEMA, "composite_events.parquet")
    return scratch_dir, lambda more: write([tuple(r.values()) for r in rules + more], rule_schema, "event_rules.parquet"), blank


def test_profiles_cover_all_attributes_and_categories(spark, small_tables):
    shares = rows(profiling.attribute_numeric_share(spark, small_tables[0]))
    assert shares == [("contact", "days_left", 0, 0, None), ("contact", "reject_reason", 4, 2, 0.5), ("home_visit", "origin", 0, 0, None)]
    slots = {(r.event_category, r.slot): tuple(r)[2:] for r in profiling.slot_usage_profile(spark, small_tables[0]).collect()}
    assert len(slots) == 20
    assert slots["contact", 1] == ("reject_reason", 5, 4, 4) and slots["contact", 2] == (None, 5, 5, 1)
    assert slots["home_visit", 2] == ("origin", 0, 0, 0) and slots["home_visit", 10] == (None, 0, 0, 0)


def test_lookups_only_mind_repeated_descriptions(spark, small_tables):
    folder, write_rules, blank = small_tables
    write_rules([{"event_description": None, "event_category": "contact", **blank, "attribute1": "Days"}, {"event_description": None, "event_category": " ", **blank}])
    assert rows(reshaping.lookup_event_category(spark, folder).groupBy("event_category").count()) == [("contact", 5)]
    assert reshaping.events_of_category(spark, folder, "contact").count() == 5
    write_rules([{"event_description": "call", "event_category": "other", **blank}])
    for job in (reshaping.lookup_event_category, reshaping.events_of_category):
        with pytest.raises(InvalidRulesError):
            job(spark, folder)

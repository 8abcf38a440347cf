"""Write jobs: partitioned clean table, upsert of re-landed files, incremental loads,
rule drafts."""

import datetime
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from lakeshape.operators.rules import InvalidRulesError
from lakeshape.plans import cleaning, loads, rulebook
from lakeshape.schema import CLEAN_ATTRIBUTES


def test_by_category_reads_back_clean_rows(spark, sf001, scratch_dir):
    target = os.path.join(scratch_dir, "by_category")
    back = loads.clean_composite_by_category(spark, sf001, target=target)
    assert_same_rows(back, duck(sf001, cleaning.CLEAN_COMPOSITE_SQL))
    folders = sorted(d for d in os.listdir(target) if d.startswith("event_category="))
    assert folders == sorted(f"event_category={c}" for c in
                             ["contact", "lab_order", "medical_claim", "rx_paid", "rx_rejected"])
    with pytest.raises(Exception):
        loads.clean_composite_by_category(spark, sf001, target=target)


def test_merge_reloaded_files_matches_sql(spark, sf001, scratch_dir):
    expected = duck(sf001, loads.MERGE_RELOADED_FILES_SQL)
    assert_same_rows(loads.merge_reloaded_files(spark, sf001), expected)
    target = os.path.join(scratch_dir, "merged")
    loads.merge_reloaded_files(spark, sf001, target=target)
    again = loads.merge_reloaded_files(spark, sf001, target=target)
    assert_same_rows(again, expected)


def test_clean_new_files_runs_once(spark, sf001, scratch_dir):
    expected = duck(sf001, loads.CLEAN_NEW_FILES_SQL)
    assert_same_rows(loads.clean_new_files(spark, sf001), expected)
    clean_t, log_t = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "log")
    first = loads.clean_new_files(spark, sf001, clean_t, log_t)
    assert_same_rows(first, expected)
    files = expected["source_file"].nunique()
    assert spark.read.parquet(log_t).where("status = 'ok'").count() == files
    second = loads.clean_new_files(spark, sf001, clean_t, log_t)
    assert second.count() == 0
    assert spark.read.parquet(clean_t).count() == len(expected)


def test_clean_new_files_retry_after_lost_log_write(spark, sf001, scratch_dir):
    expected = duck(sf001, loads.CLEAN_NEW_FILES_SQL)
    clean_t = os.path.join(scratch_dir, "clean")
    loads.clean_new_files(spark, sf001, clean_t, os.path.join(scratch_dir, "log_a"))
    # A run whose log write was lost looks like a fresh log: the retry must rewrite, not add.
    retry = loads.clean_new_files(spark, sf001, clean_t, os.path.join(scratch_dir, "log_b"))
    assert_same_rows(retry, expected)
    assert spark.read.parquet(clean_t).count() == len(expected)


def test_apply_rule_draft(spark, sf001, scratch_dir):
    expected = duck(sf001, loads.APPLY_RULE_DRAFT_SQL)
    assert_same_rows(loads.apply_rule_draft(spark, sf001), expected)
    target = os.path.join(scratch_dir, "clean_by_category")
    loads.clean_composite_by_category(spark, sf001, target=target)
    untouched = {}
    for d in os.listdir(target):
        if d.startswith("event_category=") and d != "event_category=medical_claim":
            untouched[d] = sorted(os.listdir(os.path.join(target, d)))
    back = loads.apply_rule_draft(spark, sf001, target=target)
    assert_same_rows(back, expected)
    for d, names in untouched.items():
        assert sorted(os.listdir(os.path.join(target, d))) == names


def test_apply_rule_draft_rejects_invalid(spark, sf001):
    report = rulebook.validate_rule_drafts(spark, sf001).where("NOT valid").first()
    with pytest.raises(InvalidRulesError):
        loads.apply_rule_draft(spark, sf001, draft_id=report["draft_id"])


def test_rule_draft_diff_matches_sql(spark, sf001):
    assert_same_rows(rulebook.rule_draft_diff(spark, sf001), duck(sf001, rulebook.RULE_DRAFT_DIFF_SQL))


def _norm(v):
    if v is None or v == "" or v in ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"):
        return None
    return v.lower().replace(" ", "_")


def test_rule_draft_impact_brute_force(spark, sf001):
    events = pd.read_parquet(os.path.join(sf001, "composite_events.parquet"))
    rules = pd.read_parquet(os.path.join(sf001, "event_rules.parquet"))
    drafts = pd.read_parquet(os.path.join(sf001, "rule_drafts.parquet"))
    valid = rulebook.validate_rule_drafts(spark, sf001).where("valid").toPandas()["draft_id"].tolist()

    def table(df):
        out = {}
        for r in df.itertuples(index=False):
            if r.event_description is None:
                continue
            slots = {_norm(getattr(r, f"attribute{n}")): n for n in range(1, 11)}
            out[r.event_description] = (_norm(r.event_category), slots)
        return out

    def shape(row, rule):
        if rule is None:
            return None
        cat, slots = rule
        return (cat, *[row[f"event_attr{slots[a]}"] if a in slots else None for a in CLEAN_ATTRIBUTES])

    cur = table(rules)
    expected = []
    for d in valid:
        new = table(drafts[drafts.draft_id == d])
        changed = added = dropped = 0
        for row in events.to_dict("records"):
            key = row["event_descr"]
            a, b = shape(row, cur.get(key)), shape(row, new.get(key))
            if a is not None and b is not None and a != b:
                changed += 1
            elif a is None and b is not None:
                added += 1
            elif a is not None and b is None:
                dropped += 1
        expected.append((d, changed, added, dropped))
    got = sorted(tuple(r) for r in rulebook.rule_draft_impact(spark, sf001).collect())
    assert got == sorted(expected)


def test_rule_draft_impact_on_equal_moved_and_missing_rules(spark, scratch_dir):
    """Made-up rules: draft 1 equals the current ones, draft 2 swaps two slots, renames a category, drops a rule and adds one."""
    x, y = CLEAN_ATTRIBUTES[:2]
    current = [("moved", "m", x, y), ("renamed", "r", x, None), ("gone", "g", x, None), ("kept", "k", None, y)]
    changed = [("moved", "m", y, x), ("renamed", "other", x, None), ("new", "n", x, None), ("kept", "K", "", y)]
    cells = "event_description string, event_category string, attribute1 string, attribute2 string"
    unused = {f"attribute{n}": F.lit(None).cast("string") for n in range(3, 11)}
    spark.createDataFrame(current, cells).withColumns(unused).write.parquet(os.path.join(scratch_dir, "event_rules.parquet"))
    drafts = [(d, n, *rule) for d, rules in ((1, current), (2, changed)) for n, rule in enumerate(rules)]
    spark.createDataFrame(drafts, f"draft_id long, row_no int, {cells}").withColumns(unused).write.parquet(os.path.join(scratch_dir, "rule_drafts.parquet"))
    events = [("moved", "1", "2"), ("moved", "1", "2"), ("moved", "1", "1"), ("moved", None, None), ("moved", None, ""), ("renamed", None, None)]
    events += [("gone", "1", "2"), ("gone", None, None), ("new", None, None), ("kept", "1", "2"), (None, "1", "2"), ("unknown", "1", "2")]
    slots = {f"event_attr{n}": F.lit(None).cast("string") for n in range(3, 11)}
    spark.createDataFrame(events, "event_descr string, event_attr1 string, event_attr2 string").withColumns(slots).write.parquet(os.path.join(scratch_dir, "composite_events.parquet"))
    assert sorted(map(tuple, rulebook.rule_draft_impact(spark, scratch_dir).collect())) == [(1, 0, 0, 0), (2, 4, 1, 2)]


def write_tables(source, folder, **changes):
    """Copy the tables that the write jobs read, with the rows that ``changes`` makes of some."""
    os.makedirs(folder)
    for name in ["composite_events", "event_rules", "rule_drafts", "load_log"]:
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        rows = changes[name](table.to_pylist()) if name in changes else table.to_pylist()
        pq.write_table(pa.Table.from_pylist(rows, table.schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def landed(files):
    """A change that deals the first matched events to ``files``: name -> (day of landing, description or None)."""
    def change(rows):
        rows = [r for r in rows if r["event_descr"] and r["id"]][:60]
        return [{**r, "source_file": name, "landed_at": datetime.datetime(2026, 1, day), "event_descr": text or r["event_descr"]}
                for name, (day, text) in files.items() for r in rows]
    return change


def test_merge_empties_a_file_whose_latest_landing_has_no_matches(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "merged")
    before = write_tables(sf0001, f"{scratch_dir}/1", composite_events=landed({"a:1.csv": (1, None), "b.csv": (1, None)}))
    assert {r[0] for r in loads.merge_reloaded_files(spark, before, target).select("source_file").distinct().collect()} == {"a:1.csv", "b.csv"}
    after = write_tables(sf0001, f"{scratch_dir}/2", composite_events=landed({"a:1.csv": (9, "no such event"), "b.csv": (1, None)}))
    merged = loads.merge_reloaded_files(spark, after, target)
    assert {r[0] for r in merged.select("source_file").distinct().collect()} == {"b.csv"}
    assert_same_rows(merged, loads.merge_reloaded_files(spark, after).toPandas())


def test_draft_that_renames_a_category_to_digits(spark, sf0001, scratch_dir):
    rules = pq.read_table(os.path.join(sf0001, "event_rules.parquet")).to_pylist()
    renamed = [{**r, "event_category": "007" if r["event_category"].lower() == "contact" else r["event_category"]} for r in rules]
    tables = write_tables(sf0001, f"{scratch_dir}/1", rule_drafts=lambda _: [{**r, "draft_id": 1, "row_no": i} for i, r in enumerate(renamed, 1)])
    target = os.path.join(scratch_dir, "clean")
    loads.clean_composite_by_category(spark, tables, target=target)
    adopted = loads.apply_rule_draft(spark, tables, 1, target)
    categories = {r[0] for r in adopted.select("event_category").distinct().collect()}
    assert "007" in categories and "contact" not in categories
    assert_same_rows(adopted, loads.apply_rule_draft(spark, tables, 1).toPandas())


def test_new_file_after_a_lost_log_write(spark, sf0001, scratch_dir):
    target, no_log = os.path.join(scratch_dir, "clean"), lambda _: []
    one = write_tables(sf0001, f"{scratch_dir}/1", composite_events=landed({"a.csv": (1, None)}), load_log=no_log)
    two = write_tables(sf0001, f"{scratch_dir}/2", composite_events=landed({"a.csv": (1, None), "b.csv": (2, None)}), load_log=no_log)
    loads.clean_new_files(spark, one, target, os.path.join(scratch_dir, "lost"))
    written = loads.clean_new_files(spark, two, target, os.path.join(scratch_dir, "log"))
    expected = loads.clean_new_files(spark, two).toPandas()
    assert_same_rows(written, expected)
    assert spark.read.parquet(target).count() == len(expected) > 0

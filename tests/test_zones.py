"""Lake pipelines by dataset name: landing CSV → clean Parquet → business summary."""

import os

import pytest

from conftest import assert_same_rows, duck
from lakeshape.plans import reports, zones
from lakeshape.sources.lake import Lake
from lakeshape.sources.tables import TableFolder
from lakeshape.operators.rules import InvalidRulesError


def _lake(spark, sf001, root):
    folder = TableFolder(spark, sf001)
    lake = Lake(spark, root, folder.read("lake_catalog"))
    # The landing CSV of the lake is written from the composite table of the test folder.
    lake.write(folder.read("composite_events").select(*[c for c in folder.read("composite_events").columns
                                                        if c not in ("source_file", "landed_at")]),
               "landing/composite")
    folder.read("event_rules").write.option("header", "true").option("escape", '"').csv(
        lake.path("landing/event_attributes"))
    return lake


def test_clean_and_summarise_by_name(spark, sf001, scratch_dir):
    lake = _lake(spark, sf001, os.path.join(scratch_dir, "lake"))
    clean = zones.clean_dataset(lake)
    assert clean.columns[:3] == ["id", "event_descr", "event_category"]
    summary = zones.summarise_members(lake)
    assert_same_rows(summary, reports.member_category_summary_of(clean).toPandas())
    rows = clean.count()
    with pytest.raises(Exception):
        zones.clean_dataset(lake)
    again = zones.clean_dataset(lake, mode="overwrite")
    assert again.count() == rows


def test_invalid_rules_fail_before_events(spark, sf001, scratch_dir):
    lake = _lake(spark, sf001, os.path.join(scratch_dir, "lake"))
    rules_path = lake.path("landing/event_attributes")
    spark.read.option("header", "true").csv(rules_path).limit(1).unionByName(
        spark.read.option("header", "true").csv(rules_path).limit(1)).write.mode("overwrite").option(
        "header", "true").csv(rules_path + "_dup")
    with pytest.raises(InvalidRulesError):
        zones.check_rules(zones.read_rules_csv(spark, rules_path + "_dup"))


def test_jobs_write_their_lake_datasets(spark, sf001, scratch_dir):
    from lakeshape.plans import cleaning
    root = os.path.join(scratch_dir, "lake")
    expected = duck(sf001, cleaning.CLEAN_COMPOSITE_SQL)
    assert_same_rows(cleaning.clean_composite(spark, sf001, lake_root=root), expected)
    assert os.path.isdir(os.path.join(root, "clean", "composite.parquet"))
    with pytest.raises(Exception):
        cleaning.clean_composite(spark, sf001, lake_root=root)
    assert_same_rows(cleaning.clean_holdout(spark, sf001, lake_root=root), duck(sf001, cleaning.CLEAN_HOLDOUT_SQL))
    summary = reports.member_category_summary(spark, sf001, lake_root=root)
    assert_same_rows(summary, duck(sf001, reports.MEMBER_CATEGORY_SUMMARY_SQL))
    assert os.path.isdir(os.path.join(root, "business", "composite.parquet"))

"""Lake-zone pipelines: landing → clean → business, addressed by dataset name.

A ``Lake`` resolves names such as 'landing/composite' or 'clean/holdout'
through its catalog to a path and format. These pipelines read the landing
events and the rule table by name, clean the events and write the clean and
business datasets, failing if a target exists unless another mode is asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators.rules import check_rules
from lakeshape.plans.cleaning import clean_events
from lakeshape.plans.reports import member_category_summary_of
from lakeshape.schema import EVENT_COLUMNS, LEGACY_LAYOUT, CleanLayout
from lakeshape.sources.delimited import read_delimited_files
from lakeshape.sources.lake import Lake

RULE_COLUMNS = ["event_description", "event_category", *[f"attribute{n}" for n in range(1, 11)]]


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table from CSV: header row, quotes doubled inside quoted cells, and
    any record with a wrong field count fails the read instead of being skipped."""
    return (spark.read.options(header="true", escape='"', quote='"', mode="FAILFAST", enforceSchema="true")
            .schema(", ".join(f"`{c}` string" for c in RULE_COLUMNS)).csv(path))


def read_rules(lake: Lake, name: str = "landing/event_attributes") -> DataFrame:
    """The rule table stored in the lake under ``name`` (CSV or Parquet)."""
    if lake.format(name) == "csv":
        return read_rules_csv(lake.spark, lake.path(name))
    return lake.read(name)


def read_landing(lake: Lake, name: str) -> DataFrame:
    """Landing events by name, every event column as text; malformed CSV records are dropped."""
    if lake.format(name) in ("csv", "tsv"):
        return read_delimited_files(lake.spark, lake.path(name), EVENT_COLUMNS,
                                    sep="\t" if lake.format(name) == "tsv" else ",", file_col=None)
    return lake.read(name).select(*[F.col(f"`{c}`").cast("string") for c in EVENT_COLUMNS])


def clean_dataset(lake: Lake, source: str = "landing/composite", target: str = "clean/composite",
                  rules: str = "landing/event_attributes", layout: CleanLayout = LEGACY_LAYOUT,
                  mode: str = "errorifexists") -> DataFrame:
    """Clean a landing dataset into a clean dataset, both by name; returns the written table.

    The rule table is validated before any event is read.
    """
    rule_table = read_rules(lake, rules)
    n = check_rules(rule_table)
    clean = clean_events(read_landing(lake, source), rule_table, layout, validate=False, rule_rows=n)
    lake.write(clean, target, mode=mode)
    return lake.read(target)


def summarise_members(lake: Lake, source: str = "clean/composite", target: str = "business/composite",
                      mode: str = "errorifexists") -> DataFrame:
    """Write the per-member, per-category business summary of a clean dataset."""
    summary = member_category_summary_of(lake.read(source))
    lake.write(summary, target, mode=mode)
    return lake.read(target)

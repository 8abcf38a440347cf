"""Business reports over clean events: category counts and totals, member summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.numbers import legacy_smallint
from lakeshape.operators.reshape import reshape
from lakeshape.operators.rules import CATEGORY, check_rules
from lakeshape.plans import cleaning
from lakeshape.plans.reference_sql import clean_sql, legacy_smallint as sql_smallint, reshape_select, rules_cte
from lakeshape.schema import MONEY_COLUMNS, TEXT_LAYOUT
from lakeshape.sources.tables import TableFolder


def _reshaped(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    n = check_rules(rules)
    return reshape(folder.read("composite_events"), rules, TEXT_LAYOUT, validate=False, rule_rows=n)


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: reshaped rows, distinct members and share of all rows."""
    return category_counts_of(_reshaped(spark, tables_dir))


def category_counts_of(shaped: DataFrame) -> DataFrame:
    """Per category of reshaped rows: rows, distinct members and share of all rows."""
    counts = shaped.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("members"))
    # The window spans one row per category, a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(CATEGORY, F.col("rows").cast("bigint").alias("rows"),
                         F.col("members").cast("bigint").alias("members"),
                         (F.col("rows") / total).cast("double").alias("share"))


def category_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of the clean table: rows and bigint sums of the four money columns."""
    clean = cleaning.clean_composite(spark, tables_dir)
    return clean.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *[F.sum(F.col(c).cast("bigint")).cast("bigint").alias(c) for c in MONEY_COLUMNS],
    )


def member_category_summary(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Per member and category of the clean table: events, day range and paid total.

    With ``lake_root`` the summary is written as the lake's business/composite
    dataset and returned read back.
    """
    summary = member_category_summary_of(cleaning.clean_composite(spark, tables_dir))
    if lake_root is None:
        return summary
    return cleaning.write_to_lake(spark, tables_dir, lake_root, summary, "business/composite", mode)


def member_category_summary_of(clean: DataFrame) -> DataFrame:
    """Per id and category of a clean table: events, first and last day, bigint paid total."""
    return clean.groupBy("id", CATEGORY).agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.min("Days").alias("first_day"),
        F.max("Days").alias("last_day"),
        F.sum(F.col("net_paid_amount").cast("bigint")).cast("bigint").alias("net_paid_total"),
    )


def member_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member and event day: events, distinct categories and days since the previous active day.

    Rows are first collapsed to one per (member, day), so the per-member window
    sees at most one row per distinct day even for the hottest member.
    """
    shaped = _reshaped(spark, tables_dir)
    days = (shaped.select("id", legacy_smallint("Days").alias("day"), CATEGORY)
            .where(F.col("id").isNotNull() & F.col("day").isNotNull()))
    per_day = days.groupBy("id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct(CATEGORY).cast("bigint").alias("categories"),
    )
    previous = F.lag("day").over(Window.partitionBy("id").orderBy("day"))
    return per_day.select("id", "day", "events", "categories", (F.col("day").cast("int") - previous.cast("int")).alias("gap"))


_SHAPED = f"WITH rules AS ({rules_cte()}), shaped AS ({reshape_select('composite_events')})"
_CLEAN = f"WITH clean AS ({clean_sql('composite_events')})"

CATEGORY_COUNTS_SQL = f"""{_SHAPED}
SELECT event_category, count(*) AS rows, count(DISTINCT id) AS members,
       count(*) / sum(count(*)) OVER () AS share
FROM shaped GROUP BY 1
"""
CATEGORY_AMOUNT_TOTALS_SQL = f"""{_CLEAN}
SELECT event_category, count(*) AS rows, sum(rx_cost)::BIGINT AS rx_cost,
       sum(net_paid_amount)::BIGINT AS net_paid_amount, sum(charge_amount)::BIGINT AS charge_amount,
       sum(member_responsible_amount)::BIGINT AS member_responsible_amount
FROM clean GROUP BY 1
"""
MEMBER_CATEGORY_SUMMARY_SQL = f"""{_CLEAN}
SELECT id, event_category, count(*) AS events, min("Days") AS first_day, max("Days") AS last_day,
       sum(net_paid_amount)::BIGINT AS net_paid_total
FROM clean GROUP BY 1, 2
"""
MEMBER_DAY_ACTIVITY_SQL = f"""{_SHAPED},
d AS (SELECT id, {sql_smallint('"Days"')} AS day, event_category FROM shaped),
g AS (SELECT id, day, count(*) AS events, count(DISTINCT event_category) AS categories
      FROM d WHERE id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT id, day, events, categories, day::INT - lag(day::INT) OVER (PARTITION BY id ORDER BY day) AS gap FROM g
"""

"""Drug supply of members: episodes of unbroken supply, and what became of rejected refills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import legacy_smallint
from lakeshape.operators.supply import merge_spans, next_day
from lakeshape.plans.reference_sql import legacy_smallint as sql_smallint
from lakeshape.plans.reference_sql import reshape_select, rules_cte
from lakeshape.plans.reshaping import reshape_events
from lakeshape.schema import CATEGORY_COLUMN


def drug_supply_episodes(spark: SparkSession, tables_dir: str, paid: str = "rx_paid") -> DataFrame:
    """Per member and drug class, the episodes in which paid fills cover every day.

    A fill covers as many days as it supplies, from its own day on. Fills belong
    to one episode if no uncovered day lies between them; ``fills`` counts them,
    repeated rows included. Rows without a member, a day or a supply of at least
    one day are left out; fills without a drug class form a class of their own.
    """
    keys = ["id", "gpi_drug_class_description"]
    fills = reshape_events(spark, tables_dir).where(F.col(CATEGORY_COLUMN) == paid).select(
        *keys, legacy_smallint("Days").cast("int").alias("first"), legacy_smallint("PAY_DAY_SUPPLY_CNT").cast("int").alias("supply")
    )
    fills = fills.where("id is not null and first is not null and supply >= 1").withColumn("last", F.col("first") + F.col("supply") - 1)
    return merge_spans(fills, keys, "first", "last").withColumnRenamed("spans", "fills")


def rejected_refill_outcomes(spark: SparkSession, tables_dir: str, rejected: str = "rx_rejected", paid: str = "rx_paid") -> DataFrame:
    """For each rejected refill, the member's next paid fill in the same drug group and the days until then.

    A fill on the day of the rejection counts, and one fill may answer several
    rejections. Rejections without a later fill, member, drug group or day keep a
    null fill day; repeated rejections stay.
    """
    events = reshape_events(spark, tables_dir).where(F.col(CATEGORY_COLUMN).isin(rejected, paid)).select(
        "id", "event_descr", "drug_group_id", CATEGORY_COLUMN, legacy_smallint("Days").alias("reject_day")
    )
    of = lambda category: F.col(CATEGORY_COLUMN) == category
    found = next_day(events, ["id", "drug_group_id"], "reject_day", of(rejected), of(paid), "fill_day")
    wait = F.col("fill_day").cast("int") - F.col("reject_day").cast("int")
    return found.select("id", "event_descr", "drug_group_id", "reject_day", "fill_day", wait.alias("wait_days"))


_SHAPED = f"WITH rules AS ({rules_cte()}), shaped AS ({reshape_select('composite_events')})"
DRUG_SUPPLY_EPISODES_SQL = f"""{_SHAPED},
fills AS (SELECT id, gpi_drug_class_description AS class, {sql_smallint('"Days"')}::INT AS a, {sql_smallint('"PAY_DAY_SUPPLY_CNT"')}::INT AS n
          FROM shaped WHERE event_category = 'rx_paid'),
ordered AS (SELECT id, class, a, a + n - 1 AS b, max(a + n - 1) OVER (PARTITION BY id, class ORDER BY a, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
            FROM fills WHERE id IS NOT NULL AND a IS NOT NULL AND n >= 1),
numbered AS (SELECT *, sum(CASE WHEN a <= reached + 1 THEN 0 ELSE 1 END) OVER (PARTITION BY id, class ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS episode FROM ordered)
SELECT id, class AS gpi_drug_class_description, min(a) AS first_day, max(b) AS last_day, count(*) AS fills
FROM numbered GROUP BY id, class, episode
"""
REJECTED_REFILL_OUTCOMES_SQL = f"""{_SHAPED},
days AS (SELECT id, event_descr, drug_group_id, event_category, {sql_smallint('"Days"')} AS day FROM shaped),
found AS (SELECT r.id, r.event_descr, r.drug_group_id, r.day AS reject_day,
                 (SELECT min(f.day) FROM days f WHERE f.event_category = 'rx_paid' AND f.id = r.id
                         AND f.drug_group_id = r.drug_group_id AND f.day >= r.day) AS fill_day
          FROM days r WHERE r.event_category = 'rx_rejected')
SELECT id, event_descr, drug_group_id, reject_day, fill_day, fill_day::INT - reject_day::INT AS wait_days FROM found
"""

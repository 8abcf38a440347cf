"""Jobs that reshape, look up or cast landing events without writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import legacy_smallint
from lakeshape.operators import reshape as RS
from lakeshape.operators.clean import fill_nulls
from lakeshape.operators.rules import check_rules, check_unique_descriptions
from lakeshape.plans.reference_sql import legacy_smallint as sql_smallint
from lakeshape.plans.reference_sql import q, reshape_select, rules_cte
from lakeshape.schema import LANDING_COLUMNS, TEXT_LAYOUT
from lakeshape.sources.tables import TableFolder

# Landing columns that hold day and quantity counts as text.
COUNT_COLUMNS = ["Days", "PAY_DAY_SUPPLY_CNT", "PAYABLE_QTY"]


def _events_and_rules(spark: SparkSession, tables_dir: str, check=check_rules):
    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    return folder.read("composite_events"), rules, check(rules)


def reshape_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched events with slot values moved into named attribute columns, all text."""
    events, rules, n = _events_and_rules(spark, tables_dir)
    return RS.reshape(events, rules, TEXT_LAYOUT, unmatched="drop", validate=False, rule_rows=n)


def reshape_events_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event reshaped; events without a rule keep null category and attributes."""
    events, rules, n = _events_and_rules(spark, tables_dir)
    return RS.reshape(events, rules, TEXT_LAYOUT, unmatched="keep", validate=False, rule_rows=n)


def lookup_event_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row with its normalised category added (null when no rule matches)."""
    events, rules, n = _events_and_rules(spark, tables_dir, check_unique_descriptions)
    return RS.lookup_category(events, rules, validate=False, rule_rows=n)


def events_of_category(spark: SparkSession, tables_dir: str, category: str = "rx_paid") -> DataFrame:
    """Raw landing rows whose rule has the given normalised category."""
    events, rules, n = _events_and_rules(spark, tables_dir, check_unique_descriptions)
    return RS.events_of_category(events, rules, category, validate=False, rule_rows=n)


def cast_counts(events: DataFrame, columns=COUNT_COLUMNS) -> DataFrame:
    """Landing rows with the count columns cast to smallint by the legacy rule, order kept."""
    return events.select(*[
        legacy_smallint(F.col(c)).alias(c) if c in columns else F.col(c) for c in events.columns
    ])


def legacy_smallint_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows with Days, PAY_DAY_SUPPLY_CNT and PAYABLE_QTY as legacy-cast smallints."""
    return cast_counts(TableFolder(spark, tables_dir).read("composite_events"))


def fill_nulls_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-cast landing rows with nulls replaced by a default per column type."""
    return fill_nulls(legacy_smallint_cast(spark, tables_dir))


RESHAPE_EVENTS_SQL = f"WITH rules AS ({rules_cte()})\n{reshape_select('composite_events')}"
RESHAPE_EVENTS_KEEP_UNMATCHED_SQL = (
    f"WITH rules AS ({rules_cte()})\n{reshape_select('composite_events', join='LEFT JOIN')}"
)
LOOKUP_EVENT_CATEGORY_SQL = (
    f"WITH rules AS ({rules_cte()})\nSELECT e.*, r.event_category FROM composite_events e "
    "LEFT JOIN rules r ON e.event_descr = r.event_description"
)
EVENTS_OF_CATEGORY_SQL = (
    f"WITH rules AS ({rules_cte()})\nSELECT e.* FROM composite_events e "
    "WHERE e.event_descr IN (SELECT event_description FROM rules WHERE event_category = 'rx_paid')"
)
LEGACY_SMALLINT_CAST_SQL = "SELECT " + ", ".join(
    f"{sql_smallint(q(c))} AS {q(c)}" if c in COUNT_COLUMNS else q(c) for c in LANDING_COLUMNS
) + " FROM composite_events"
FILL_NULLS_BY_TYPE_SQL = "SELECT " + ", ".join(
    f"coalesce({sql_smallint(q(c))}, 0::SMALLINT) AS {q(c)}" if c in COUNT_COLUMNS
    else (q(c) if c == "landed_at" else f"coalesce({q(c)}, '') AS {q(c)}")
    for c in LANDING_COLUMNS
) + " FROM composite_events"

"""Profiling jobs over the landing feed and its reshaped rows.

They answer what the clean table will lose or alter: nulls per column, empty
columns, distinct and frequent values, values the legacy cast drops or
truncates, stray values in unused slots and the number form of attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import has_fraction, is_legacy_number, is_out_of_range, legacy_smallint
from lakeshape.operators import clean as C
from lakeshape.operators import profile as P
from lakeshape.operators.joins import join_small
from lakeshape.operators.reshape import reshape
from lakeshape.operators.rules import CATEGORY, DESCRIPTION, category_layouts, check_rules, layout_table, normalise_rules
from lakeshape.plans.reference_sql import legacy_smallint as sql_smallint
from lakeshape.plans.reference_sql import q, reshape_select, rules_cte
from lakeshape.schema import EVENT_COLUMNS, LANDING_COLUMNS, SLOT_COLUMNS, SMALLINT_COLUMNS, TEXT_LAYOUT
from lakeshape.sources.tables import TableFolder


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read("composite_events")


def _reshaped(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    n = check_rules(rules)
    return reshape(folder.read("composite_events"), rules, TEXT_LAYOUT, keep=tuple(keep), validate=False, rule_rows=n)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing column: total rows and null rows, in one aggregate pass."""
    return C.null_profile(_events(spark, tables_dir))


def empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing columns that hold no value at all (all of them when the table is empty)."""
    return C.empty_columns(_events(spark, tables_dir))


def landing_without_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The composite landing table without the columns that hold no value at all.

    One aggregate job finds the empty columns (only their names reach the
    driver); the table is then delivered without them.
    """
    return C.drop_empty_columns(_events(spark, tables_dir))


def distinct_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per landing column."""
    return P.distinct_value_counts(_events(spark, tables_dir))


def column_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of each of the 20 event columns."""
    return P.top_values(_events(spark, tables_dir), k=5, columns=EVENT_COLUMNS)


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per landing column; exact when the count is small."""
    return P.approx_distinct_values(_events(spark, tables_dir))


def cast_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per smallint clean column: present, converted, out of range, unparsable, truncated."""
    shaped = _reshaped(spark, tables_dir)
    aggs = []
    for i, c in enumerate(SMALLINT_COLUMNS):
        v = F.col(c)
        converted = legacy_smallint(v).isNotNull()
        aggs += [
            F.count(v).alias(f"p{i}"),
            F.count_if(converted).alias(f"c{i}"),
            F.count_if(is_out_of_range(v)).alias(f"o{i}"),
            F.count_if(converted & has_fraction(v)).alias(f"t{i}"),
        ]
    stacked = ", ".join(f"'{c}', p{i}, c{i}, o{i}, t{i}" for i, c in enumerate(SMALLINT_COLUMNS))
    return shaped.agg(*aggs).selectExpr(
        f"stack({len(SMALLINT_COLUMNS)}, {stacked}) AS (column_name, present, converted, out_of_range, truncated)"
    ).select(
        "column_name", "present", "converted", "out_of_range",
        (F.col("present") - F.col("converted") - F.col("out_of_range")).alias("unparsable"),
        "truncated",
    )


def overflow_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reshaped value the smallint cast nulls because it is out of range."""
    shaped = _reshaped(spark, tables_dir, keep=("source_file",))
    flags = [is_out_of_range(F.col(c)) for c in SMALLINT_COLUMNS]
    any_flag = flags[0]
    for f in flags[1:]:
        any_flag = any_flag | f
    hits = F.array(*[
        F.when(flag, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, flag in zip(SMALLINT_COLUMNS, flags)
    ])
    return (
        shaped.where(any_flag)
        .select("id", "event_descr", "event_category", "source_file", F.explode(hits).alias("_h"))
        .where(F.col("_h").isNotNull())
        .select("id", "event_descr", "event_category", "source_file", "_h.column_name", "_h.raw_value")
    )


def _matched(spark: SparkSession, tables_dir: str):
    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    rule_rows = check_rules(rules)
    events = folder.read("composite_events")
    lookup = layout_table(rules, ()).select(DESCRIPTION, CATEGORY)
    matched = join_small(events, lookup, events["event_descr"] == lookup[DESCRIPTION], "inner", small_rows=rule_rows)
    return matched, rules


def slot_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and slot: its attribute, matched rows, filled rows and distinct values; 0 for categories without events."""
    matched, rules = _matched(spark, tables_dir)
    per_category = matched.groupBy(CATEGORY).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count(s) for s in SLOT_COLUMNS]).alias("filled")
    )
    slot_values = matched.select(CATEGORY, *[F.col(s).alias(str(n)) for n, s in enumerate(SLOT_COLUMNS, start=1)])
    distinct = (
        slot_values.unpivot([CATEGORY], [str(n) for n in range(1, 11)], "slot", "value")
        .where(F.col("value").isNotNull())
        .select(CATEGORY, "slot", "value").distinct()
        .groupBy(CATEGORY, "slot").agg(F.count(F.lit(1)).alias("distinct_values"))
        .select(CATEGORY, F.col("slot").cast("int").alias("slot"), "distinct_values")
    )
    slots = normalise_rules(rules).select(CATEGORY).distinct().select(CATEGORY, F.explode(F.sequence(F.lit(1), F.lit(10))).alias("slot"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (
        slots.join(category_layouts(rules), [CATEGORY, "slot"], "left")
        .join(per_category, CATEGORY, "left").join(distinct, [CATEGORY, "slot"], "left")
        .select(CATEGORY, "slot", "attribute", count(F.col("rows")).alias("rows"),
                count(F.get("filled", F.col("slot") - 1)).alias("filled"), count(F.col("distinct_values")).alias("distinct_values"))
    )


def attribute_numeric_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and attribute of its layout: present values, those the legacy cast takes for numbers, and their share.

    Categories without events have 0 values and a null share.
    """
    matched, rules = _matched(spark, tables_dir)
    numeric = lambda slot: F.count_if(is_legacy_number(slot))
    counts = matched.groupBy(CATEGORY).agg(F.array(*map(F.count, SLOT_COLUMNS)).alias("present"), F.array(*map(numeric, SLOT_COLUMNS)).alias("numeric"))
    of_slot = lambda counted: F.coalesce(F.get(counted, F.col("slot") - 1), F.lit(0)).cast("bigint").alias(counted)
    return category_layouts(rules).join(counts, CATEGORY, "left").select(CATEGORY, "attribute", of_slot("present"), of_slot("numeric")).withColumn(
        "share", F.when(F.col("present") > 0, F.col("numeric") / F.col("present")).cast("double")
    )


def approx_members_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members per category from mergeable HLL sketches (under 1% error)."""
    shaped = _reshaped(spark, tables_dir)
    return P.approx_distinct_by(shaped, CATEGORY, "id").withColumnRenamed("_approx", "approx_members")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact count and approximate median, 90th and 99th percentile of net paid amount.

    ``percentile_approx`` keeps a mergeable quantile summary per task; with the
    default accuracy the rank error is at most 1/10000 of the count.
    """
    shaped = _reshaped(spark, tables_dir)
    values = shaped.select(CATEGORY, legacy_smallint("net_paid_amount").alias("v")).where(F.col("v").isNotNull())
    qs = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")).select(
        CATEGORY, F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].cast("smallint").alias("p50"), F.col("_q")[1].cast("smallint").alias("p90"),
        F.col("_q")[2].cast("smallint").alias("p99"),
    )


_RESHAPED = f"WITH rules AS ({rules_cte()}), shaped AS ({reshape_select('composite_events', keep=('source_file',))})"

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({q(c)}) AS nulls FROM composite_events"
    for c in LANDING_COLUMNS
)
EMPTY_COLUMNS_SQL = f"SELECT column_name FROM ({NULL_PROFILE_SQL}) WHERE nulls >= rows"
DISTINCT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {q(c)}) AS distinct_values FROM composite_events"
    for c in LANDING_COLUMNS
)
COLUMN_TOP_VALUES_SQL = "SELECT column_name, rank::INT AS rank, value, rows FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {q(c)} AS value, count(*) AS rows, "
    f"row_number() OVER (ORDER BY count(*) DESC, {q(c)} ASC) AS rank "
    f"FROM composite_events WHERE {q(c)} IS NOT NULL GROUP BY {q(c)}"
    for c in EVENT_COLUMNS
) + ") WHERE rank <= 5"

_NUM = "'^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*$'"
CAST_LOSS_REPORT_SQL = _RESHAPED + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({q(c)}) AS present, count({sql_smallint(q(c))}) AS converted, "
    f"count(*) FILTER (WHERE regexp_matches({q(c)}, {_NUM}) AND {sql_smallint(q(c))} IS NULL) AS out_of_range, "
    f"count({q(c)}) - count({sql_smallint(q(c))}) - count(*) FILTER (WHERE regexp_matches({q(c)}, {_NUM}) "
    f"AND {sql_smallint(q(c))} IS NULL) AS unparsable, "
    f"count(*) FILTER (WHERE {sql_smallint(q(c))} IS NOT NULL AND regexp_matches(regexp_extract({q(c)}, "
    f"'\\.(\\d*)\\s*$', 1), '[1-9]')) AS truncated FROM shaped"
    for c in SMALLINT_COLUMNS
)
OVERFLOW_AMOUNTS_SQL = _RESHAPED + " " + " UNION ALL ".join(
    f"SELECT id, event_descr, event_category, source_file, '{c}' AS column_name, {q(c)} AS raw_value FROM shaped "
    f"WHERE regexp_matches({q(c)}, {_NUM}) AND {sql_smallint(q(c))} IS NULL"
    for c in SMALLINT_COLUMNS
)
SLOT_USAGE_PROFILE_SQL = f"""
WITH rules AS ({rules_cte()}),
m AS (SELECT e.*, r.event_category, r.a1, r.a2, r.a3, r.a4, r.a5, r.a6, r.a7, r.a8, r.a9, r.a10
      FROM composite_events e JOIN rules r ON e.event_descr = r.event_description),
lay AS (SELECT DISTINCT event_category, unnest(range(1, 11)) AS slot,
               unnest([a1, a2, a3, a4, a5, a6, a7, a8, a9, a10]) AS attribute FROM rules),
cats AS (SELECT r.event_category, count(m.event_category) AS rows FROM (SELECT DISTINCT event_category FROM rules) r
         LEFT JOIN m ON m.event_category = r.event_category GROUP BY 1),
""" + ",\n".join(
    f"s{n} AS (SELECT event_category, {n} AS slot, count(event_attr{n}) AS filled, "
    f"count(DISTINCT event_attr{n}) AS distinct_values FROM m GROUP BY 1)"
    for n in range(1, 11)
) + """
SELECT c.event_category, n.slot::INT AS slot, l.attribute, c.rows, coalesce(s.filled, 0) AS filled,
       coalesce(s.distinct_values, 0) AS distinct_values
FROM cats c CROSS JOIN (SELECT unnest(range(1, 11)) AS slot) n
LEFT JOIN (""" + " UNION ALL ".join(f"SELECT * FROM s{n}" for n in range(1, 11)) + """) s ON s.event_category = c.event_category AND s.slot = n.slot
LEFT JOIN (SELECT * FROM lay WHERE attribute IS NOT NULL) l ON l.event_category = c.event_category AND l.slot = n.slot
"""
ATTRIBUTE_NUMERIC_SHARE_SQL = f"""
WITH rules AS ({rules_cte()}),
lay AS (SELECT DISTINCT event_category, unnest([a1, a2, a3, a4, a5, a6, a7, a8, a9, a10]) AS attribute,
               unnest(range(1, 11)) AS slot FROM rules),
vals AS (SELECT r.event_category, unnest(range(1, 11)) AS slot, unnest([{", ".join(f"e.event_attr{n}" for n in range(1, 11))}]) AS v
         FROM composite_events e JOIN rules r ON e.event_descr = r.event_description),
counts AS (SELECT event_category, slot, count(v) AS present, count(*) FILTER (WHERE regexp_matches(v, {_NUM})) AS numeric FROM vals GROUP BY 1, 2)
SELECT l.event_category, l.attribute, coalesce(present, 0) AS present, coalesce(numeric, 0) AS numeric,
       CASE WHEN present > 0 THEN numeric / present END AS share
FROM lay l LEFT JOIN counts c ON c.event_category = l.event_category AND c.slot = l.slot WHERE l.attribute IS NOT NULL
"""

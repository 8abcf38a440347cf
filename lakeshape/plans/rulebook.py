"""Jobs over rule tables: normalise, validate drafts, layouts, vocabulary, gaps."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators import rules as R
from lakeshape.operators.joins import BROADCAST_ROW_LIMIT, join_small
from lakeshape.operators.reshape import _slot_value
from lakeshape.plans.reference_sql import norm_attr, norm_name, rules_cte
from lakeshape.schema import CLEAN_ATTRIBUTES, EVENT_COLUMNS, SLOT_COLUMNS
from lakeshape.sources.tables import TableFolder


def normalize_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule table with normalised category and slot-named attribute columns."""
    return R.normalise_rules(TableFolder(spark, tables_dir).read("event_rules"))


def validate_rule_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validity report per proposed rule table (draft_id): rules, valid, problems."""
    drafts = TableFolder(spark, tables_dir).read("rule_drafts")
    return R.rule_problems(drafts, keys=["draft_id"])


def category_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One slot-to-attribute layout per normalised category; fails on an invalid rule table."""
    rules = TableFolder(spark, tables_dir).read("event_rules")
    R.check_rules(rules)
    return R.category_layouts(rules)


def attribute_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct normalised attribute any rule uses, and whether it is a clean column."""
    return R.attribute_vocabulary(TableFolder(spark, tables_dir).read("event_rules"))


def missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the vocabulary attributes its layout lacks; fails on an invalid rule table."""
    rules = TableFolder(spark, tables_dir).read("event_rules")
    R.check_rules(rules)
    return R.missing_attributes(rules)


_SLOTS = ", ".join(f"a{n}" for n in range(1, 11))

NORMALIZE_RULES_SQL = (
    "SELECT event_description, " + norm_name("event_category") + " AS event_category, "
    + ", ".join(f"{norm_attr(f'attribute{n}')} AS event_attr{n}" for n in range(1, 11))
    + " FROM event_rules"
)

_RESERVED = ", ".join(f"'{c.lower()}'" for c in [*EVENT_COLUMNS, "event_category"])

VALIDATE_RULE_DRAFTS_SQL = f"""
WITH d AS (
  SELECT draft_id, event_description,
         (event_description IS NULL OR regexp_matches(event_description, '^\\s*$')
          OR event_category IS NULL OR regexp_matches(event_category, '^\\s*$')) AS blank,
         {norm_name('event_category')} AS cat,
         [{', '.join(norm_attr(f'attribute{n}') for n in range(1, 11))}] AS layout
  FROM rule_drafts),
per AS (
  SELECT draft_id, count(*) AS rules, bool_or(blank) AS c2,
         bool_or(len(list_distinct(list_filter(layout, lambda x: x IS NOT NULL)))
                 < len(list_filter(layout, lambda x: x IS NOT NULL))) AS c4,
         bool_or(len(list_filter(layout, lambda x: lower(x) IN ({_RESERVED}))) > 0) AS c5
  FROM d GROUP BY draft_id),
dup AS (
  SELECT draft_id, bool_or(n > 1) AS c1 FROM (
    SELECT draft_id, event_description, count(*) AS n FROM d
    WHERE event_description IS NOT NULL GROUP BY ALL) GROUP BY draft_id),
lay AS (
  SELECT draft_id, bool_or(n > 1) AS c3 FROM (
    SELECT draft_id, cat, count(DISTINCT layout) AS n FROM d
    WHERE cat IS NOT NULL GROUP BY ALL) GROUP BY draft_id),
flags AS (
  SELECT per.draft_id, per.rules,
         list_filter([CASE WHEN coalesce(c1, false) THEN 1 END, CASE WHEN c2 THEN 2 END,
                      CASE WHEN coalesce(c3, false) THEN 3 END, CASE WHEN c4 THEN 4 END,
                      CASE WHEN c5 THEN 5 END], lambda x: x IS NOT NULL) AS problems
  FROM per LEFT JOIN dup USING (draft_id) LEFT JOIN lay USING (draft_id))
SELECT draft_id, rules, len(problems) = 0 AS valid, problems::INT[] AS problems FROM flags
"""

CATEGORY_LAYOUTS_SQL = f"""
WITH rules AS ({rules_cte()}),
s AS (SELECT event_category, unnest(range(1, 11)) AS slot, unnest([{_SLOTS}]) AS attribute FROM rules)
SELECT DISTINCT event_category, slot::INT AS slot, attribute FROM s WHERE attribute IS NOT NULL
"""

_OUTPUT = ", ".join(f"'{a}'" for a in CLEAN_ATTRIBUTES)

ATTRIBUTE_VOCABULARY_SQL = f"""
WITH rules AS ({rules_cte()}),
s AS (SELECT unnest([{_SLOTS}]) AS attribute FROM rules)
SELECT DISTINCT attribute, attribute IN ({_OUTPUT}) AS in_output FROM s WHERE attribute IS NOT NULL
"""

MISSING_ATTRIBUTES_SQL = f"""
WITH rules AS ({rules_cte()}),
s AS (SELECT event_category, unnest([{_SLOTS}]) AS attribute FROM rules),
used AS (SELECT DISTINCT event_category, attribute FROM s WHERE attribute IS NOT NULL),
cats AS (SELECT DISTINCT event_category FROM rules WHERE event_category IS NOT NULL),
vocab AS (SELECT DISTINCT attribute FROM used)
SELECT c.event_category, v.attribute FROM cats c, vocab v
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.event_category = c.event_category AND u.attribute = v.attribute)
"""


def _rule_sets(rules: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, description): the sorted set of its normalised rule rows as JSON texts."""
    norm = R.normalise_rules(rules, keys)
    rule = F.to_json(F.struct(R.CATEGORY, *SLOT_COLUMNS))
    return (norm.where(F.col(R.DESCRIPTION).isNotNull())
            .groupBy(*keys, R.DESCRIPTION).agg(F.array_sort(F.collect_set(rule)).alias("_rows")))


def rule_draft_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per draft and description: 'added', 'removed' or 'changed' against the current rules.

    Removed rules are found per current description by the drafts that lack
    it (the set of all draft ids is a scalar subquery), so no join pairs
    every draft with every rule.
    """
    folder = TableFolder(spark, tables_dir)
    drafts = _rule_sets(folder.read("rule_drafts"), ["draft_id"])
    current = _rule_sets(folder.read("event_rules"), []).withColumnRenamed("_rows", "_current")
    added = drafts.join(current, R.DESCRIPTION, "left_anti").select("draft_id", R.DESCRIPTION, F.lit("added").alias("change"))
    changed = (drafts.join(current, R.DESCRIPTION, "inner").where(F.col("_rows") != F.col("_current"))
               .select("draft_id", R.DESCRIPTION, F.lit("changed").alias("change")))
    all_drafts = folder.read("rule_drafts").select(F.array_sort(F.collect_set("draft_id"))).scalar()
    having = drafts.groupBy(R.DESCRIPTION).agg(F.collect_set("draft_id").alias("_having"))
    removed = (current.join(having, R.DESCRIPTION, "left")
               .select(F.explode(F.array_except(all_drafts, F.coalesce("_having", F.array().cast("array<bigint>"))))
                       .alias("draft_id"), R.DESCRIPTION)
               .select("draft_id", R.DESCRIPTION, F.lit("removed").alias("change")))
    return added.unionByName(changed).unionByName(removed)


def rule_draft_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid draft: landing rows it would reshape differently, newly match or stop matching.

    The current rule table must itself be valid (the job fails otherwise).

    Only descriptions whose rule a draft adds, drops or changes are joined
    (broadcast, size-checked) to the landing rows, which are counted where
    they are read, without a shuffle.
    """
    folder = TableFolder(spark, tables_dir)
    current_rules = folder.read("event_rules")
    R.check_rules(current_rules)
    drafts = folder.read("rule_drafts")
    valid = R.rule_problems(drafts, ["draft_id"]).where("valid").select("draft_id")
    valid_ids = valid.select(F.array_sort(F.collect_set("draft_id"))).scalar()

    proposed = (drafts.join(valid, "draft_id", "left_semi")
                .transform(lambda d: R.layout_table(d, CLEAN_ATTRIBUTES, keys=["draft_id"])))
    current = (R.layout_table(current_rules, CLEAN_ATTRIBUTES)
               .select(F.explode(valid_ids).alias("draft_id"), "*"))
    cur = current.select("draft_id", R.DESCRIPTION, *[F.col(c).alias(f"c{c}") for c in current.columns
                                                      if c not in ("draft_id", R.DESCRIPTION)], F.lit(True).alias("_in_c"))
    new = proposed.select("draft_id", R.DESCRIPTION, *[F.col(c).alias(f"d{c}") for c in proposed.columns
                                                       if c not in ("draft_id", R.DESCRIPTION)], F.lit(True).alias("_in_d"))
    pairs = cur.join(new, ["draft_id", R.DESCRIPTION], "full")

    both = F.col("_in_c").isNotNull() & F.col("_in_d").isNotNull()
    other_category = ~F.col(f"c{R.CATEGORY}").eqNullSafe(F.col(f"d{R.CATEGORY}"))
    moved = {a: ~F.col(f"c_slot_{a}").eqNullSafe(F.col(f"d_slot_{a}")) for a in CLEAN_ATTRIBUTES}
    pairs = pairs.where(~both | other_category | reduce(or_, moved.values()))

    events = folder.read("composite_events")
    # a pair has some 70 columns, so fewer of them than of other lookup rows are broadcast
    joined = join_small(events, pairs, events["event_descr"] == pairs[R.DESCRIPTION], "inner", limit=BROADCAST_ROW_LIMIT // 10)
    joined = joined.withColumn("_slots", F.array(*SLOT_COLUMNS))

    differs = other_category
    for a in CLEAN_ATTRIBUTES:
        before = _slot_value(F.col(f"c_slot_{a}"), F.col("_slots"))
        after = _slot_value(F.col(f"d_slot_{a}"), F.col("_slots"))
        differs = differs | (moved[a] & ~before.eqNullSafe(after))
    counted = joined.groupBy("draft_id").agg(
        F.count_if(both & differs).alias("changed"),
        F.count_if(F.col("_in_c").isNull()).alias("added"),
        F.count_if(F.col("_in_d").isNull()).alias("dropped"),
    )
    return valid.join(counted, "draft_id", "left").select(
        "draft_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("changed", "added", "dropped")]
    )


_DRAFT_SETS = f"""
WITH d AS (SELECT draft_id, event_description,
                  list_sort(list_distinct(list({norm_name('event_category')} || '|' ||
                    concat_ws('|', {', '.join(f"coalesce({norm_attr(f'attribute{n}')}, '<unused>')" for n in range(1, 11))}))))
                    AS rows_
           FROM rule_drafts WHERE event_description IS NOT NULL GROUP BY 1, 2),
c AS (SELECT event_description,
             list_sort(list_distinct(list({norm_name('event_category')} || '|' ||
               concat_ws('|', {', '.join(f"coalesce({norm_attr(f'attribute{n}')}, '<unused>')" for n in range(1, 11))}))))
               AS rows_
      FROM event_rules WHERE event_description IS NOT NULL GROUP BY 1),
ids AS (SELECT DISTINCT draft_id FROM rule_drafts)
"""
RULE_DRAFT_DIFF_SQL = _DRAFT_SETS + """
SELECT d.draft_id, d.event_description, 'added' AS change FROM d
WHERE d.event_description NOT IN (SELECT event_description FROM c)
UNION ALL
SELECT d.draft_id, d.event_description, 'changed' FROM d JOIN c USING (event_description) WHERE d.rows_ <> c.rows_
UNION ALL
SELECT i.draft_id, c.event_description, 'removed' FROM ids i, c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.draft_id = i.draft_id AND d.event_description = c.event_description)
"""

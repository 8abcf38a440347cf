"""Rule tables: normalise them, check them and derive per-category layouts.

A rule table has one row per event description: the description, a category
and, for each of the ten slots, the name of the attribute that slot holds for
events of that description. Categories and attribute names are normalised
(lower case, spaces to underscores) and an attribute cell that is null, '' or
a missing token marks an unused slot.

Every function here is a Spark transformation over the rule table, so a rule
table of any size, or a table of many draft rule tables keyed by a draft id,
is handled by the same code. Only the list of failed checks ever reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.functions.text import is_blank, normalise_attribute, normalise_name
from lakeshape.schema import CATEGORY_COLUMN, CLEAN_ATTRIBUTES, EVENT_COLUMNS, SLOT_COLUMNS

DESCRIPTION = "event_description"
CATEGORY = CATEGORY_COLUMN
RAW_SLOT_CELLS = [f"attribute{n}" for n in range(1, 11)]

# Numbers and meanings of the validity checks on a rule table.
CHECKS = {
    1: "an event description occurs twice",
    2: "a description or category is null or only white space",
    3: "one category has two different slot layouts",
    4: "one rule names the same attribute in two slots",
    5: "an attribute is named like an input column",
}


class InvalidRulesError(ValueError):
    """Raised when a rule table fails one or more validity checks."""


def normalise_rules(rules: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Normalise a raw rule table into slot-named columns.

    Output: ``keys``, event_description unchanged, event_category normalised and
    event_attr1..event_attr10 normalised, or null for an unused slot. One row
    per input row, repeats kept.
    """
    return rules.select(
        *[F.col(k) for k in keys],
        F.col(DESCRIPTION),
        normalise_name(CATEGORY).alias(CATEGORY),
        *[normalise_attribute(raw).alias(slot) for raw, slot in zip(RAW_SLOT_CELLS, SLOT_COLUMNS)],
    )


def _slot_array() -> Column:
    return F.array(*[F.col(s) for s in SLOT_COLUMNS])


def rule_problems(
    rules: DataFrame,
    keys: Sequence[str] = (),
    input_columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Validity report per rule table: ``keys``, rules, problems (sorted check numbers), valid.

    ``keys`` identify each rule table within ``rules`` (for example a draft id);
    with no keys the whole input is one table. The checks are those of
    ``CHECKS``; attribute names are compared with ``input_columns`` and the
    category column ignoring case.
    """
    out_keys = list(keys)
    keys = out_keys or ["_table"]
    if not out_keys:
        rules = rules.withColumn("_table", F.lit(0))
    reserved = sorted({c.lower() for c in [*input_columns, CATEGORY]})
    attrs = F.filter(_slot_array(), lambda a: a.isNotNull())

    rows = rules.select(
        *keys,
        F.col(DESCRIPTION),
        (is_blank(DESCRIPTION) | is_blank(CATEGORY)).alias("_blank"),
        normalise_name(CATEGORY).alias(CATEGORY),
        *[normalise_attribute(raw).alias(slot) for raw, slot in zip(RAW_SLOT_CELLS, SLOT_COLUMNS)],
    ).select(
        *keys,
        DESCRIPTION,
        CATEGORY,
        "_blank",
        _slot_array().alias("_layout"),
        (F.size(F.array_distinct(attrs)) < F.size(attrs)).alias("_twice_in_row"),
        F.exists(attrs, lambda a: F.lower(a).isin(reserved)).alias("_reserved"),
    )

    # One grouped aggregate answers every check: a description repeats when
    # there are more non-null descriptions than distinct ones, and some
    # category has two layouts when there are more distinct (category, layout)
    # pairs than distinct categories.
    joined = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rules"),
        (F.count(DESCRIPTION) > F.count_distinct(DESCRIPTION)).alias("_c1"),
        F.max("_blank").alias("_c2"),
        (F.count_distinct(CATEGORY, "_layout") > F.count_distinct(CATEGORY)).alias("_c3"),
        F.max("_twice_in_row").alias("_c4"),
        F.max("_reserved").alias("_c5"),
    )
    flags = [F.when(F.coalesce(F.col(f"_c{n}"), F.lit(False)), F.lit(n)) for n in sorted(CHECKS)]
    problems = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select(
        *out_keys,
        F.col("rules").cast("bigint").alias("rules"),
        (F.size(problems) == 0).alias("valid"),
        problems.cast("array<int>").alias("problems"),
    )


def check_rules(rules: DataFrame, input_columns: Sequence[str] = EVENT_COLUMNS) -> int:
    """Validate one rule table eagerly; return its row count or raise ``InvalidRulesError``.

    This runs one small job over the rule table only, so a bad table fails the
    calling job before any event is read.
    """
    report = rule_problems(rules, (), input_columns).first()
    if report is None or report["rules"] == 0:
        raise InvalidRulesError("the rule table has no rows")
    if not report["valid"]:
        reasons = "; ".join(f"check {n}: {CHECKS[n]}" for n in report["problems"])
        raise InvalidRulesError(f"invalid rule table ({reasons})")
    return int(report["rules"])


def check_unique_descriptions(rules: DataFrame) -> int:
    """Return the rule table's row count, or raise ``InvalidRulesError`` if a description repeats.

    Enough for jobs that only look a category up; other faults do not matter to them.
    """
    counts = rules.agg(F.count(F.lit(1)), F.count(DESCRIPTION), F.count_distinct(DESCRIPTION)).first()
    if counts[1] > counts[2]:
        raise InvalidRulesError(f"invalid rule table (check 1: {CHECKS[1]})")
    return int(counts[0])


def category_layouts(rules: DataFrame) -> DataFrame:
    """One row per normalised category and used slot: event_category, slot, attribute.

    Rules that differ only in description collapse into one layout. The input
    is a raw rule table; validate it first with ``check_rules``.
    """
    norm = normalise_rules(rules)
    slots = F.array(*[
        F.struct(F.lit(n).alias("slot"), F.col(s).alias("attribute"))
        for n, s in enumerate(SLOT_COLUMNS, start=1)
    ])
    return (
        norm.select(CATEGORY, F.inline(slots))
        .where(F.col("attribute").isNotNull())
        .select(CATEGORY, F.col("slot").cast("int").alias("slot"), "attribute")
        .distinct()
    )


def attribute_vocabulary(rules: DataFrame, output_attributes: Sequence[str] = CLEAN_ATTRIBUTES) -> DataFrame:
    """Distinct normalised attribute names over all slots: attribute, in_output."""
    norm = normalise_rules(rules)
    return (
        norm.select(F.explode(_slot_array()).alias("attribute"))
        .where(F.col("attribute").isNotNull())
        .distinct()
        .select("attribute", F.col("attribute").isin(list(output_attributes)).alias("in_output"))
    )


def missing_attributes(rules: DataFrame) -> DataFrame:
    """Per category, the vocabulary attributes its layout does not name: event_category, attribute.

    Categories whose rules use no slot lack every attribute. Pairs are made from
    the rule table alone, which is small; the set of all categories is a scalar
    subquery over it.
    """
    layouts = category_layouts(rules)
    all_categories = normalise_rules(rules).select(F.array_sort(F.collect_set(CATEGORY))).scalar()
    return (
        layouts.groupBy("attribute").agg(F.collect_set(CATEGORY).alias("_having"))
        .select(F.explode(F.array_except(all_categories, F.col("_having"))).alias(CATEGORY), "attribute")
    )


def layout_table(rules: DataFrame, attributes: Sequence[str] = CLEAN_ATTRIBUTES,
                 keys: Sequence[str] = ()) -> DataFrame:
    """Lookup table keyed by description: event_description, event_category, and per
    output attribute the number (1..10) of the slot that holds it, or null.

    This is a single projection over the normalised rules; joining it to the
    events moves every slot value into its named column in one pass.
    """
    norm = normalise_rules(rules, keys).withColumn("_layout", _slot_array())

    def slot_of(attribute: str) -> Column:
        position = F.array_position(F.col("_layout"), attribute)
        return F.when(position > 0, position).cast("tinyint")

    return norm.where(F.col(DESCRIPTION).isNotNull()).select(
        *keys, DESCRIPTION, CATEGORY, *[slot_of(a).alias(f"_slot_{a}") for a in attributes]
    )

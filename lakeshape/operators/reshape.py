"""Rule-driven reshape: move generic slot values into named attribute columns.

The landing feed's slots mean different things per event category. The
reshape joins each event to its rule by exact description, then fills every
attribute column from the slot the category's layout names for it. The plan
is one scan of the events, one hash join against the small layout table and
one projection; there is no per-category branch, union or shuffle.

Matching is exact (case, spaces and Unicode as stored) and a null description
matches nothing. Each input row gives at most one output row; repeats stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshape.operators.joins import join_small
from lakeshape.operators.rules import CATEGORY, DESCRIPTION, check_rules, layout_table
from lakeshape.schema import TEXT_LAYOUT, CleanLayout


def _slot_value(slot_number: Column, slots: Column) -> Column:
    """Value of the slot with the given number (1-based) from an array of slot values.

    One array per row and an index per attribute keep the generated code
    small; a 10-way CASE per attribute produces methods too large for the JIT.
    """
    return F.when(slot_number.isNotNull(), F.element_at(slots, slot_number.cast("int")))


def _joined(events: DataFrame, rules: DataFrame, layout: CleanLayout, how: str,
            rule_rows: int | None) -> DataFrame:
    lookup = layout_table(rules, layout.attributes)
    return join_small(
        events, lookup, events[layout.key_column] == lookup[DESCRIPTION], how,
        small_rows=rule_rows,
    )


def lookup_category(events: DataFrame, rules: DataFrame, layout: CleanLayout = TEXT_LAYOUT,
                    validate: bool = True, rule_rows: int | None = None) -> DataFrame:
    """Add each event's normalised category, keeping every input row and column.

    Unknown or null descriptions get a null category; an existing column of
    that name is replaced.
    """
    rule_rows = check_rules(rules) if validate else rule_rows
    base = events.drop(layout.category_column) if layout.category_column in events.columns else events
    joined = _joined(base, rules, layout, "left", rule_rows)
    return joined.select(*[base[c] for c in base.columns], F.col(CATEGORY).alias(layout.category_column))


def events_of_category(events: DataFrame, rules: DataFrame, category: str,
                       layout: CleanLayout = TEXT_LAYOUT, validate: bool = True,
                       rule_rows: int | None = None) -> DataFrame:
    """Raw events whose rule has the given normalised category, columns unchanged."""
    rule_rows = check_rules(rules) if validate else rule_rows
    lookup = layout_table(rules, ()).where(F.col(CATEGORY) == category).select(DESCRIPTION)
    joined = join_small(events, lookup, events[layout.key_column] == lookup[DESCRIPTION], "left_semi",
                        small_rows=rule_rows)
    return joined


def reshape(events: DataFrame, rules: DataFrame, layout: CleanLayout = TEXT_LAYOUT,
            unmatched: str = "drop", keep: tuple[str, ...] = (), validate: bool = True,
            rule_rows: int | None = None) -> DataFrame:
    """Reshape landing events into the clean column layout, all values still text.

    ``unmatched="drop"`` keeps only events whose description has a rule;
    ``"keep"`` also returns the others with a null category and null
    attributes, so losses can be audited. ``keep`` names extra input columns
    (for example lineage) appended after the layout's columns. The rule table
    is validated first unless ``validate`` is false; ``rule_rows`` is its row
    count when the caller already validated it, so the broadcast needs no
    extra count.
    """
    if unmatched not in ("drop", "keep"):
        raise ValueError("unmatched must be 'drop' or 'keep'")
    rule_rows = check_rules(rules) if validate else rule_rows
    how = "inner" if unmatched == "drop" else "left"
    joined = _joined(events, rules, layout, how, rule_rows)
    # The slot array is built once per row in its own projection; every
    # attribute then indexes into it.
    with_slots = joined.withColumn("_slots", F.array(*[events[s] for s in layout.slots]))
    return with_slots.select(
        events[layout.id_column],
        events[layout.key_column],
        F.col(CATEGORY).alias(layout.category_column),
        *[_slot_value(F.col(f"_slot_{a}"), F.col("_slots")).alias(a) for a in layout.attributes],
        *[events[c] for c in layout.fixed],
        *[events[c] for c in keep],
    )


__all__ = ["lookup_category", "events_of_category", "reshape"]

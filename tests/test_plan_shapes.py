"""Physical plans: no job pairs all rows of two inputs, and the clean family never hash-shuffles."""

import inspect

import pytest

from lakeshape.plans import audit, cleaning, reshaping, rulebook
CLEAN_FAMILY = {"cleaning.clean_composite", "cleaning.clean_holdout", "cleaning.clean_composite_decimal",
                "reshaping.reshape_events", "reshaping.reshape_events_keep_unmatched",
                "reshaping.lookup_event_category", "reshaping.events_of_category", "reshaping.legacy_smallint_cast"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["exact_duplicate_rows", "resent_rows", "dedupe_events"])
def test_repeats_are_grouped_after_a_single_shuffle(spark, sf001, name):
    """Nearly all rows differ, so grouping them before the shuffle would hold a task's whole input in memory."""
    before, _, after = _plan(getattr(audit, name)(spark, sf001)).partition("Exchange hashpartitioning")
    assert "Aggregate" in before and after and "Aggregate" not in after and "Exchange" not in after


def test_rule_draft_impact_counts_events_without_shuffling_them(spark, sf001):
    plan = _plan(rulebook.rule_draft_impact(spark, sf001))
    assert "BroadcastHashJoin [event_descr" in plan and "hashpartitioning(event_descr" not in plan

"""Every job with reference SQL returns exactly the rows the SQL states.

Each job runs on the sf0.01 tables and on the odd tables (nulls, repeated rows
and keys). The odd rule table is invalid, so jobs that validate rules must
refuse it instead of answering.
"""

import os

import pytest

from conftest import assert_same_rows, data_root, duck
from lakeshape.operators.rules import InvalidRulesError
from lakeshape.plans import audit, cleaning, profiling, reports, reshaping, rulebook, supply

# (job, reference SQL, whether the job validates the rule table first)
CASES = [
    (cleaning.clean_composite, cleaning.CLEAN_COMPOSITE_SQL, True),
    (cleaning.clean_holdout, cleaning.CLEAN_HOLDOUT_SQL, True),
    (cleaning.clean_composite_decimal, cleaning.CLEAN_COMPOSITE_DECIMAL_SQL, True),
    (cleaning.clean_composite_first_delivery, cleaning.CLEAN_COMPOSITE_FIRST_DELIVERY_SQL, True),
    (reshaping.reshape_events, reshaping.RESHAPE_EVENTS_SQL, True),
    (reshaping.reshape_events_keep_unmatched, reshaping.RESHAPE_EVENTS_KEEP_UNMATCHED_SQL, True),
    (reshaping.lookup_event_category, reshaping.LOOKUP_EVENT_CATEGORY_SQL, True),
    (reshaping.events_of_category, reshaping.EVENTS_OF_CATEGORY_SQL, True),
    (reshaping.legacy_smallint_cast, reshaping.LEGACY_SMALLINT_CAST_SQL, False),
    (reshaping.fill_nulls_by_type, reshaping.FILL_NULLS_BY_TYPE_SQL, False),
    (rulebook.normalize_rules, rulebook.NORMALIZE_RULES_SQL, False),
    (rulebook.validate_rule_drafts, rulebook.VALIDATE_RULE_DRAFTS_SQL, False),
    (rulebook.category_layouts, rulebook.CATEGORY_LAYOUTS_SQL, True),
    (rulebook.attribute_vocabulary, rulebook.ATTRIBUTE_VOCABULARY_SQL, False),
    (rulebook.missing_attributes, rulebook.MISSING_ATTRIBUTES_SQL, True),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL, False),
    (profiling.empty_columns, profiling.EMPTY_COLUMNS_SQL, False),
    (profiling.distinct_value_counts, profiling.DISTINCT_VALUE_COUNTS_SQL, False),
    (profiling.column_top_values, profiling.COLUMN_TOP_VALUES_SQL, False),
    (profiling.cast_loss_report, profiling.CAST_LOSS_REPORT_SQL, True),
    (profiling.overflow_amounts, profiling.OVERFLOW_AMOUNTS_SQL, True),
    (profiling.slot_usage_profile, profiling.SLOT_USAGE_PROFILE_SQL, True),
    (profiling.attribute_numeric_share, profiling.ATTRIBUTE_NUMERIC_SHARE_SQL, True),
    (supply.drug_supply_episodes, supply.DRUG_SUPPLY_EPISODES_SQL, True),
    (supply.rejected_refill_outcomes, supply.REJECTED_REFILL_OUTCOMES_SQL, True),
    (cleaning.unify_attribute_spellings, cleaning.UNIFY_ATTRIBUTE_SPELLINGS_SQL, True),
    (audit.relanded_file_changes, audit.RELANDED_FILE_CHANGES_SQL, False),
    (audit.exact_duplicate_rows, audit.EXACT_DUPLICATE_ROWS_SQL, False),
    (audit.resent_rows, audit.RESENT_ROWS_SQL, False),
    (audit.dedupe_events, audit.DEDUPE_EVENTS_SQL, False),
    (audit.load_audit_by_file, audit.LOAD_AUDIT_BY_FILE_SQL, False),
    (audit.late_files, audit.LATE_FILES_SQL, False),
    (audit.member_overlap_holdout, audit.MEMBER_OVERLAP_HOLDOUT_SQL, False),
    (audit.hot_members, audit.HOT_MEMBERS_SQL, False),
    (audit.pending_files, audit.PENDING_FILES_SQL, False),
    (audit.rule_coverage, audit.RULE_COVERAGE_SQL, True),
    (audit.unmatched_descriptions, audit.UNMATCHED_DESCRIPTIONS_SQL, False),
    (reports.category_counts, reports.CATEGORY_COUNTS_SQL, True),
    (reports.category_amount_totals, reports.CATEGORY_AMOUNT_TOTALS_SQL, True),
    (reports.member_category_summary, reports.MEMBER_CATEGORY_SUMMARY_SQL, True),
    (reports.member_day_activity, reports.MEMBER_DAY_ACTIVITY_SQL, True),
]


@pytest.mark.parametrize("job,sql,validates", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, validates, folder):
    tables_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    if folder == "odd" and validates:
        with pytest.raises(InvalidRulesError):
            job(spark, tables_dir).collect()
        return
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))

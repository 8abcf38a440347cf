"""Streaming jobs survive restarts; approximate profiles stay within their stated error."""

import os


from conftest import assert_same_rows, duck
from lakeshape.plans import audit, cleaning, profiling
from lakeshape.sources.tables import TableFolder
from lakeshape.streaming import landing as S


def _landing_files(spark, tables_dir, folder, files=6):
    events = TableFolder(spark, tables_dir).read("composite_events")
    events.repartitionByRange(files, "landed_at", "source_file").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_clean_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    names = _landing_files(spark, sf001, staged)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    rules = TableFolder(spark, sf001).read("event_rules")
    out, ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "ckpt")
    half = len(names) // 2
    for n in names[:half]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    S.start_clean_stream(spark, landing, rules, out, ckpt, files_per_batch=1).awaitTermination()
    first = spark.read.parquet(out).count()
    # A restart with nothing new adds nothing.
    S.start_clean_stream(spark, landing, rules, out, ckpt, files_per_batch=1).awaitTermination()
    assert spark.read.parquet(out).count() == first
    for n in names[half:]:
        os.link(os.path.join(staged, n), os.path.join(landing, n))
    S.start_clean_stream(spark, landing, rules, out, ckpt, files_per_batch=1).awaitTermination()
    assert_same_rows(spark.read.parquet(out), duck(sf001, cleaning.CLEAN_COMPOSITE_SQL))


def test_report_streams_after_restart(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    names = _landing_files(spark, sf001, staged)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    rules = TableFolder(spark, sf001).read("event_rules")
    audit_state, audit_ckpt = os.path.join(scratch_dir, "a_state"), os.path.join(scratch_dir, "a_ckpt")
    miss_state, miss_ckpt = os.path.join(scratch_dir, "u_state"), os.path.join(scratch_dir, "u_ckpt")
    for batch in (names[:2], names[2:]):
        for n in batch:
            os.link(os.path.join(staged, n), os.path.join(landing, n))
        S.start_audit_stream(spark, landing, rules, audit_state, audit_ckpt, files_per_batch=1).awaitTermination()
        S.start_unmatched_stream(spark, landing, rules, miss_state, miss_ckpt, files_per_batch=1).awaitTermination()
    assert_same_rows(S.audit_result(spark, audit_state), duck(sf001, audit.LOAD_AUDIT_BY_FILE_SQL))
    assert_same_rows(S.unmatched_result(spark, miss_state, rules), duck(sf001, audit.UNMATCHED_DESCRIPTIONS_SQL))


def test_approx_distinct_values_within_error(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001, profiling.DISTINCT_VALUE_COUNTS_SQL).itertuples(index=False)}
    approx = {r["column_name"]: r["approx_distinct"] for r in profiling.approx_distinct_values(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n, c
        else:
            assert abs(approx[c] - n) <= 0.05 * n, (c, approx[c], n)


def test_approx_members_per_category_within_error(spark, sf001):
    shaped_sql = duck(sf001, "WITH rules AS (SELECT event_description, replace(lower(event_category), ' ', '_') AS "
                             "event_category FROM event_rules) SELECT r.event_category, count(DISTINCT e.id) AS n "
                             "FROM composite_events e JOIN rules r ON e.event_descr = r.event_description GROUP BY 1")
    exact = dict(shaped_sql.itertuples(index=False))
    approx = {r[0]: r[1] for r in profiling.approx_members_per_category(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, approx[c], n)


def test_approx_quantiles_within_rank_error(spark, sf001):
    import math
    from lakeshape.plans.reference_sql import legacy_smallint, reshape_select, rules_cte
    values = duck(sf001, f"WITH rules AS ({rules_cte()}), shaped AS ({reshape_select('composite_events')}) "
                         f"SELECT event_category, {legacy_smallint('net_paid_amount')} AS v FROM shaped")
    values = values.dropna()
    got = {r["event_category"]: r for r in profiling.approx_amount_quantiles(spark, sf001).collect()}
    assert set(got) == set(values["event_category"].unique())
    for cat, group in values.groupby("event_category"):
        ordered = sorted(int(v) for v in group["v"])
        n = len(ordered)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = got[cat][col]
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (cat, col, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (cat, col)

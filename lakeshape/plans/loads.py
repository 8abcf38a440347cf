"""Jobs that write the clean zone: partitioned tables, upserts of re-landed files,
incremental loads with a load log, and adopting a new rule table.

Every writer uses plain Spark writes. A run replaces whole partitions, those
that no longer have rows included, and leaves all others untouched, so it can be
repeated after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.operators import landings as L
from lakeshape.operators.joins import join_small
from lakeshape.operators.rules import CATEGORY, DESCRIPTION, InvalidRulesError, check_rules, rule_problems
from lakeshape.plans.cleaning import clean_events
from lakeshape.plans.reference_sql import clean_sql
from lakeshape.schema import LEGACY_LAYOUT
from lakeshape.sources.files import read_back, read_if_written, replace_partitions, write_table
from lakeshape.sources.storage import work_folder
from lakeshape.sources.tables import TableFolder

COMPOSITE_DATASET = "landing/composite"


def _rules(folder: TableFolder) -> tuple[DataFrame, int]:
    rules = folder.read("event_rules")
    return rules, check_rules(rules)


def clean_composite_by_category(spark: SparkSession, tables_dir: str, target: str | None = None,
                                mode: str = "errorifexists") -> DataFrame:
    """Write the clean composite table partitioned by event_category and read it back.

    Readers that filter on a category then scan only its folder. Without a
    target the table goes to a fresh folder under the session's checkpoint
    directory. The default mode fails if the target exists.
    """
    folder = TableFolder(spark, tables_dir)
    rules, n = _rules(folder)
    clean = clean_events(folder.read("composite_events"), rules, LEGACY_LAYOUT, validate=False, rule_rows=n)
    target = target or work_folder(spark, "clean_composite_by_category")
    write_table(clean, target, "parquet", mode=mode, partition_by=[CATEGORY])
    return read_back(spark, target, clean.schema)


def latest_landing_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each file's latest landing, cleaned, with source_file and landed_at."""
    folder = TableFolder(spark, tables_dir)
    rules, n = _rules(folder)
    latest = L.keep_latest_landing(folder.read("composite_events"))
    return clean_events(latest, rules, LEGACY_LAYOUT, keep=("source_file", "landed_at"), validate=False, rule_rows=n)


def merge_reloaded_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Clean table kept current under re-sent files: a file's latest landing replaces its rows.

    With ``target`` the rows are upserted by source_file: the table is
    partitioned by file and each run replaces the files of the feed, also when
    a file's latest landing has no clean row. The result is the target read
    back; without a target, the current rows.
    """
    current = latest_landing_clean(spark, tables_dir)
    if target is None:
        return current
    files = TableFolder(spark, tables_dir).read("composite_events").select("source_file").distinct()
    replace_partitions(current, target, "source_file", files)
    return read_back(spark, target, current.schema)


def _pending_files(latest: DataFrame, log: DataFrame, dataset: str) -> DataFrame:
    """Files (source_file, landed_at of the latest landing) without an ok load at or after it."""
    done = (
        latest.join(log.where((F.col("dataset_name") == dataset) & (F.col("status") == "ok"))
                    .select("source_file", "loaded_at"), "source_file")
        .where(F.col("loaded_at") >= F.col("landed_at"))
        .select("source_file").distinct()
    )
    return latest.where("source_file is not null").join(done, "source_file", "left_anti")


def _rows_of(events: DataFrame, files: DataFrame) -> DataFrame:
    keys = files.withColumnRenamed("source_file", "_f").withColumnRenamed("landed_at", "_l")
    return join_small(events, keys, (events["source_file"] == F.col("_f")) & (events["landed_at"] == F.col("_l")),
                      "left_semi")


def clean_new_files(spark: SparkSession, tables_dir: str, clean_target: str | None = None,
                    log_target: str | None = None) -> DataFrame:
    """Incremental load: clean only files whose latest landing has no successful load yet.

    The load log is the given table plus the rows earlier runs wrote to
    ``log_target``. With targets, the run first stores the list of files it
    will load, then writes their clean rows to ``clean_target``, partitioned by
    source_file, and last adds one 'ok' log row per file. It returns the rows
    it wrote. If it stops before the log is written, the next run loads these
    files again and replaces their partitions, whatever has landed since; a run
    right after a successful one finds nothing to do.
    """
    folder = TableFolder(spark, tables_dir)
    rules, n = _rules(folder)
    events = folder.read("composite_events")
    log = folder.read("load_log")
    if log_target is not None:
        log = log.unionByName(read_if_written(spark, log_target, log.schema))
    pending = _pending_files(L.latest_landings(events), log, COMPOSITE_DATASET)
    if clean_target is not None and log_target is not None:
        plan = work_folder(spark, "pending-files")
        write_table(pending, plan, "parquet")
        pending = read_back(spark, plan, pending.schema)
    clean = clean_events(_rows_of(events, pending), rules, LEGACY_LAYOUT, keep=("source_file",),
                         validate=False, rule_rows=n)
    if clean_target is None or log_target is None:
        return clean
    if pending.isEmpty():
        return clean.limit(0)
    files = pending.select("source_file")
    replace_partitions(clean, clean_target, "source_file", files)
    last_id = log.select(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    entries = files.select(
        (F.lit(last_id + 1) + F.monotonically_increasing_id()).cast("bigint").alias("batch_id"),
        "source_file", F.lit(COMPOSITE_DATASET).alias("dataset_name"),
        F.localtimestamp().alias("loaded_at"), F.lit("ok").alias("status"),
    )
    write_table(entries, log_target, "parquet", mode="append")
    written = read_back(spark, clean_target, clean.schema)
    return join_small(written, files, "source_file", "left_semi").select(*clean.columns)


def _draft_rules(spark: SparkSession, tables_dir: str, draft_id: int) -> DataFrame:
    drafts = TableFolder(spark, tables_dir).read("rule_drafts").where(F.col("draft_id") == draft_id)
    report = rule_problems(drafts, keys=["draft_id"]).first()
    if report is None:
        raise InvalidRulesError(f"draft {draft_id} does not exist")
    if not report["valid"]:
        raise InvalidRulesError(f"draft {draft_id} is invalid (checks {list(report['problems'])})")
    return drafts.drop("draft_id", "row_no")


def changed_categories(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Normalised categories whose rows differ between two rule tables (either side)."""
    from lakeshape.operators.rules import normalise_rules
    from lakeshape.schema import SLOT_COLUMNS

    def keyed(rules: DataFrame) -> DataFrame:
        norm = normalise_rules(rules)
        return norm.select(F.col(DESCRIPTION), F.col(CATEGORY),
                           F.to_json(F.struct(CATEGORY, *SLOT_COLUMNS)).alias("_rule")).distinct()

    a, b = keyed(current), keyed(proposed)
    differing = a.join(b, [DESCRIPTION, CATEGORY, "_rule"], "left_anti").unionByName(
        b.join(a, [DESCRIPTION, CATEGORY, "_rule"], "left_anti"))
    return differing.select(CATEGORY).distinct()


def apply_rule_draft(spark: SparkSession, tables_dir: str, draft_id: int = 1009,
                     target: str | None = None) -> DataFrame:
    """Clean the composite feed under a valid rule draft instead of the current rules.

    With ``target`` (a clean table partitioned by event_category) only the
    categories whose rules differ are recomputed and their partitions
    replaced; the others are left untouched. Fails on an invalid draft.
    """
    folder = TableFolder(spark, tables_dir)
    proposed = _draft_rules(spark, tables_dir, draft_id)
    n = check_rules(proposed)
    clean = clean_events(folder.read("composite_events"), proposed, LEGACY_LAYOUT, validate=False, rule_rows=n)
    if target is None:
        return clean
    changed = changed_categories(folder.read("event_rules"), proposed).where(F.col(CATEGORY).isNotNull())
    names = [r[CATEGORY] for r in changed.collect()]
    if names:
        replace_partitions(clean.where(F.col(CATEGORY).isin(names)), target, CATEGORY, changed)
    return read_back(spark, target, clean.schema)


_LATEST = ("(SELECT e.* FROM composite_events e JOIN (SELECT source_file, max(landed_at) AS m FROM composite_events "
           "GROUP BY 1) x ON e.source_file = x.source_file AND e.landed_at = x.m)")
MERGE_RELOADED_FILES_SQL = clean_sql(_LATEST, keep=("source_file", "landed_at"))

_PENDING = (
    "(SELECT e.* FROM composite_events e JOIN (SELECT source_file, max(landed_at) AS m FROM composite_events "
    "GROUP BY 1) x ON e.source_file = x.source_file AND e.landed_at = x.m "
    "WHERE NOT EXISTS (SELECT 1 FROM load_log g WHERE g.source_file = x.source_file "
    "AND g.dataset_name = 'landing/composite' AND g.status = 'ok' AND g.loaded_at >= x.m))"
)
CLEAN_NEW_FILES_SQL = clean_sql(_PENDING, keep=("source_file",))

APPLY_RULE_DRAFT_SQL = clean_sql("composite_events", rules_table="rule_drafts", rules_where="draft_id = 1009")

"""Landing audit jobs: repeats, re-sends, per-file reconciliation, lateness, load state,
member skew and rule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.operators import landings as L
from lakeshape.operators.joins import join_small
from lakeshape.operators.rules import CATEGORY, DESCRIPTION, InvalidRulesError, rule_problems
from lakeshape.functions.text import normalise_name
from lakeshape.plans.reference_sql import EVENT_COLUMN_LIST, norm_name, q
from lakeshape.schema import LANDING_COLUMNS
from lakeshape.sources.tables import TableFolder

# White space trimmed from both ends when suggesting a rule for a description.
_EDGE_SPACE = r"^\s+|\s+$"


def _events(spark: SparkSession, tables_dir: str, feed: str = "composite_events") -> DataFrame:
    return TableFolder(spark, tables_dir).read(feed)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows repeated with identical values in all 22 columns, with their copy count."""
    return L.exact_duplicates(_events(spark, tables_dir))


def resent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows delivered under more than one source file."""
    return L.resent_rows(_events(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct event, keeping its first delivery's file and landing time."""
    return L.first_delivery(_events(spark, tables_dir))


def relanded_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that a re-sent landing file added, removed or repeats differently than its previous landing."""
    return L.landing_changes(_events(spark, tables_dir))


def _described(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Distinct non-null rule descriptions, and their count (for the broadcast check)."""
    rules = TableFolder(spark, tables_dir).read("event_rules")
    descriptions = rules.where(F.col(DESCRIPTION).isNotNull()).select(DESCRIPTION).distinct()
    return descriptions, descriptions.count()


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: latest landing time, rows, rows a rule matches, unmatched rows, members."""
    descriptions, n = _described(spark, tables_dir)
    events = _events(spark, tables_dir)
    flagged = join_small(events, descriptions.withColumn("_matched", F.lit(True)),
                         events["event_descr"] == descriptions[DESCRIPTION], "left", small_rows=n)
    return file_counts(flagged)


def file_counts(flagged: DataFrame) -> DataFrame:
    """Per-file reconciliation of rows flagged with ``_matched``."""
    return flagged.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_matched").isNotNull()).alias("matched"),
        F.count_distinct("id").alias("members"),
    ).select(
        "source_file", "landed_at", F.col("rows").cast("bigint").alias("rows"),
        F.col("matched").cast("bigint").alias("matched"),
        (F.col("rows") - F.col("matched")).cast("bigint").alias("unmatched"),
        F.col("members").cast("bigint").alias("members"),
    )


def file_date(name) -> "F.Column":
    """Date written as yyyymmdd right after the first '_' of a file name, or null."""
    digits = F.regexp_extract(name, r"^[^_]*_(\d{8})", 1)
    return F.when(digits != "", F.to_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd"))))


def late_files(spark: SparkSession, tables_dir: str, min_delay_days: int = 2) -> DataFrame:
    """Per landing file: the date in its name, first landing, whole days of delay, late flag."""
    first = _events(spark, tables_dir).groupBy("source_file").agg(F.min("landed_at").alias("first_landed_at"))
    dated = first.withColumn("file_date", file_date(F.col("source_file")))
    delay = F.datediff(F.to_date("first_landed_at"), F.col("file_date"))
    return dated.select(
        "source_file", "file_date", "first_landed_at", delay.cast("int").alias("delay_days"),
        F.coalesce(delay >= min_delay_days, F.lit(False)).alias("late"),
    )


def member_overlap_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members (exact id text) present in both the main and the holdout feed, with row counts."""
    def per_member(feed: str, name: str) -> DataFrame:
        return (_events(spark, tables_dir, feed).where(F.col("id").isNotNull())
                .groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias(name)))
    return per_member("composite_events", "composite_rows").join(
        per_member("holdout_events", "holdout_rows"), "id", "inner")


def hot_members(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` members with most landing rows and their share of all rows.

    Counting is a partial aggregate, so the hot member costs one row per task;
    the top ``k`` is a take-ordered step, not a full sort.
    """
    events = _events(spark, tables_dir)
    total = events.select(F.count(F.lit(1))).scalar()
    top = (events.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("id").asc()).limit(k))
    order = Window.orderBy(F.col("rows").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "id", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / total).cast("double").alias("share"),
    )


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files of both feeds with load attempts, last status and whether still pending."""
    folder = TableFolder(spark, tables_dir)
    landed = (
        folder.read("composite_events").select("source_file", "landed_at", F.lit("landing/composite").alias("dataset_name"))
        .unionByName(folder.read("holdout_events").select("source_file", "landed_at",
                                                          F.lit("landing/holdout").alias("dataset_name")))
        .groupBy("source_file", "dataset_name").agg(F.max("landed_at").alias("landed_at"))
    )
    return load_state(landed, folder.read("load_log"))


def load_state(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Join per-file latest landings with the load log: attempts, last_status, pending."""
    attempts = log.select("source_file", "dataset_name", "batch_id", "loaded_at", "status")
    joined = landed.join(attempts, ["source_file", "dataset_name"], "left")
    done = (F.col("status") == "ok") & (F.col("loaded_at") >= F.col("landed_at"))
    return joined.groupBy("source_file", "dataset_name").agg(
        F.first("landed_at").alias("landed_at"),
        F.count("batch_id").alias("attempts"),
        F.max_by("status", F.struct("loaded_at", "batch_id")).alias("last_status"),
        F.max(done).alias("_done"),
    ).select(
        "source_file", "dataset_name", "landed_at", F.col("attempts").cast("bigint").alias("attempts"),
        "last_status", (~F.coalesce(F.col("_done"), F.lit(False))).alias("pending"),
    )


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule description: its normalised category, matching landing rows and members."""
    rules = TableFolder(spark, tables_dir).read("event_rules")
    report = rule_problems(rules).first()
    if report is not None and 1 in report["problems"]:
        raise InvalidRulesError("invalid rule table (check 1: an event description occurs twice)")
    listed = rules.where(F.col(DESCRIPTION).isNotNull()).select(DESCRIPTION, normalise_name(CATEGORY).alias(CATEGORY))
    per_descr = description_counts(_events(spark, tables_dir))
    return listed.join(per_descr, listed[DESCRIPTION] == per_descr["event_descr"], "left").select(
        DESCRIPTION, CATEGORY, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
    )


def description_counts(events: DataFrame) -> DataFrame:
    """Per event_descr (null is one group): rows and distinct non-null members."""
    return events.groupBy("event_descr").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("members"))


def unmatched_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions no rule matches, with counts and a rule suggestion when only case or
    surrounding white space differ."""
    rules = TableFolder(spark, tables_dir).read("event_rules")
    return unmatched_report(description_counts(_events(spark, tables_dir)), rules)


def unmatched_report(per_descr: DataFrame, rules: DataFrame) -> DataFrame:
    """Unmatched rows of a per-description count table, with suggestions."""
    described = rules.where(F.col(DESCRIPTION).isNotNull()).select(DESCRIPTION).distinct()
    unmatched = per_descr.join(described, per_descr["event_descr"] == described[DESCRIPTION], "left_anti")
    loose = F.lower(F.regexp_replace(F.col(DESCRIPTION), _EDGE_SPACE, ""))
    suggestions = described.groupBy(loose.alias("_loose")).agg(F.min(DESCRIPTION).alias("suggestion"))
    key = F.lower(F.regexp_replace(F.col("event_descr"), _EDGE_SPACE, ""))
    return unmatched.join(suggestions, key == suggestions["_loose"], "left").select(
        "event_descr", F.col("rows").cast("bigint").alias("rows"),
        F.col("members").cast("bigint").alias("members"), "suggestion",
    )


_KEY22 = ", ".join(q(c) for c in LANDING_COLUMNS)

EXACT_DUPLICATE_ROWS_SQL = f"SELECT {_KEY22}, count(*) AS copies FROM composite_events GROUP BY ALL HAVING count(*) >= 2"
RESENT_ROWS_SQL = (
    f"SELECT {EVENT_COLUMN_LIST}, count(DISTINCT source_file) AS files, min(landed_at) AS first_landed_at "
    "FROM composite_events GROUP BY ALL HAVING count(DISTINCT source_file) >= 2"
)
DEDUPE_EVENTS_SQL = (
    f"SELECT {EVENT_COLUMN_LIST}, arg_min(source_file, (landed_at, source_file)) AS source_file, "
    "min(landed_at) AS landed_at FROM composite_events GROUP BY ALL"
)
LOAD_AUDIT_BY_FILE_SQL = """
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows,
       count(*) FILTER (WHERE event_descr IN (SELECT event_description FROM event_rules)) AS matched,
       count(*) - count(*) FILTER (WHERE event_descr IN (SELECT event_description FROM event_rules)) AS unmatched,
       count(DISTINCT id) AS members
FROM composite_events GROUP BY source_file
"""
LATE_FILES_SQL = """
WITH f AS (SELECT source_file, min(landed_at) AS first_landed_at FROM composite_events GROUP BY 1),
d AS (SELECT *, TRY_CAST(try_strptime(regexp_extract(source_file, '^[^_]*_(\\d{8})', 1), '%Y%m%d') AS DATE) AS file_date FROM f)
SELECT source_file, file_date, first_landed_at,
       (first_landed_at::DATE - file_date)::INT AS delay_days,
       coalesce((first_landed_at::DATE - file_date) >= 2, false) AS late
FROM d
"""
MEMBER_OVERLAP_HOLDOUT_SQL = """
SELECT c.id, c.n AS composite_rows, h.n AS holdout_rows
FROM (SELECT id, count(*) AS n FROM composite_events WHERE id IS NOT NULL GROUP BY id) c
JOIN (SELECT id, count(*) AS n FROM holdout_events WHERE id IS NOT NULL GROUP BY id) h ON c.id = h.id
"""
HOT_MEMBERS_SQL = """
SELECT rank::INT AS rank, id, rows, rows / (SELECT count(*) FROM composite_events) AS share FROM (
  SELECT id, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, id) AS rank
  FROM composite_events WHERE id IS NOT NULL GROUP BY id) WHERE rank <= 20
"""
PENDING_FILES_SQL = """
WITH landed AS (
  SELECT source_file, dataset_name, max(landed_at) AS landed_at FROM (
    SELECT source_file, landed_at, 'landing/composite' AS dataset_name FROM composite_events
    UNION ALL SELECT source_file, landed_at, 'landing/holdout' FROM holdout_events) GROUP BY 1, 2)
SELECT l.source_file, l.dataset_name, l.landed_at, count(g.batch_id) AS attempts,
       arg_max(g.status, (g.loaded_at, g.batch_id)) AS last_status,
       NOT coalesce(bool_or(g.status = 'ok' AND g.loaded_at >= l.landed_at), false) AS pending
FROM landed l LEFT JOIN load_log g ON g.source_file = l.source_file AND g.dataset_name = l.dataset_name
GROUP BY 1, 2, 3
"""
RULE_COVERAGE_SQL = f"""
SELECT r.event_description, {norm_name('r.event_category')} AS event_category,
       count(e.event_descr) AS rows, count(DISTINCT e.id) AS members
FROM event_rules r LEFT JOIN composite_events e ON e.event_descr = r.event_description
WHERE r.event_description IS NOT NULL GROUP BY 1, 2
"""
UNMATCHED_DESCRIPTIONS_SQL = """
WITH d AS (SELECT event_descr, count(*) AS rows, count(DISTINCT id) AS members FROM composite_events
           WHERE event_descr IS NULL OR event_descr NOT IN (SELECT event_description FROM event_rules
                                                            WHERE event_description IS NOT NULL)
           GROUP BY 1)
SELECT d.event_descr, d.rows, d.members,
       (SELECT min(r.event_description) FROM event_rules r
        WHERE lower(regexp_replace(r.event_description, '^\\s+|\\s+$', '', 'g'))
            = lower(regexp_replace(d.event_descr, '^\\s+|\\s+$', '', 'g'))) AS suggestion
FROM d
"""


RELANDED_FILE_CHANGES_SQL = f"""
WITH landings AS (SELECT source_file, landed_at, lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS earlier
                  FROM (SELECT DISTINCT source_file, landed_at FROM composite_events)),
counts AS (SELECT source_file, landed_at, {EVENT_COLUMN_LIST}, count(*) AS n FROM composite_events GROUP BY ALL),
sides AS (
    SELECT l.source_file, l.landed_at, c.* EXCLUDE (source_file, landed_at, n), 0 AS b, c.n AS a
    FROM landings l JOIN counts c ON c.source_file = l.source_file AND c.landed_at = l.landed_at WHERE l.earlier IS NOT NULL
    UNION ALL
    SELECT l.source_file, l.landed_at, c.* EXCLUDE (source_file, landed_at, n), c.n AS b, 0 AS a
    FROM landings l JOIN counts c ON c.source_file = l.source_file AND c.landed_at = l.earlier)
SELECT source_file, landed_at, {EVENT_COLUMN_LIST}, sum(b)::BIGINT AS copies_before, sum(a)::BIGINT AS copies_after
FROM sides GROUP BY source_file, landed_at, {EVENT_COLUMN_LIST} HAVING sum(b) <> sum(a)
"""

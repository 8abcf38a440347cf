"""Landing-to-clean jobs: reshape by rules, cast, fill nulls and write.

``clean_events`` is the core transformation; the job functions below read a
feed from a folder of tables, clean it and, when given a target, write it.
Each job validates the rule table before it reads any event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.numbers import cast_text
from lakeshape.operators.reshape import reshape
from lakeshape.operators.rules import check_rules
from lakeshape.plans.reference_sql import clean_sql
from lakeshape.operators.spellings import replace_spellings, replaced_spellings
from lakeshape.schema import DECIMAL_LAYOUT, EVENT_COLUMNS, LEGACY_LAYOUT, CleanLayout
from lakeshape.sources.storage import work_folder
from lakeshape.sources.tables import TableFolder


def cast_and_fill(shaped: DataFrame, layout: CleanLayout = LEGACY_LAYOUT, keep: Sequence[str] = ()) -> DataFrame:
    """Turn reshaped text columns into the layout's clean columns; those in ``keep`` follow unchanged.

    Typed columns use ``cast_text`` (legacy truncation for integers, exact
    rounding for decimals); nulls become 0 for integers, 0.00 for decimals and
    '' for text. Columns of one type are cast together as an array: a cast of
    its own for each makes the generated method too large for the JIT, which
    takes several times as long.
    """
    def cast_to(target):
        return lambda text: cast_text(text, target)

    of_type: dict = {}
    for c in layout.columns:
        if c in layout.types:
            of_type.setdefault(layout.types[c], []).append(c)
    arrays, filled = {}, {}
    for i, (target, names) in enumerate(of_type.items()):
        arrays[f"_typed{i}"] = F.transform(F.array(*[F.col(f"`{c}`") for c in names]), cast_to(target))
        filled |= {c: F.coalesce(F.col(f"_typed{i}")[at], F.lit(0).cast(target)) for at, c in enumerate(names)}
    return shaped.withColumns(arrays).select(
        *[filled.get(c, F.coalesce(F.col(f"`{c}`"), F.lit(""))).alias(c) for c in layout.columns],
        *[F.col(f"`{c}`") for c in keep],
    )


def clean_events(events: DataFrame, rules: DataFrame, layout: CleanLayout = LEGACY_LAYOUT,
                 keep: Sequence[str] = (), validate: bool = True, rule_rows: int | None = None) -> DataFrame:
    """Reshape landing events by the rules, cast the layout's typed columns, fill nulls.

    With the legacy layout the eight day, quantity and money columns become
    smallint by the truncating cast: cents are lost and amounts of 32768 or
    more become null and then 0. ``DECIMAL_LAYOUT`` keeps money exact. Columns
    named in ``keep`` (lineage such as source_file) are appended unchanged and
    not filled. The whole job is one scan, one broadcast join and one
    projection.
    """
    shaped = reshape(events, rules, layout, unmatched="drop", keep=tuple(keep), validate=validate,
                     rule_rows=rule_rows)
    return cast_and_fill(shaped, layout, keep)


def _clean_feed(spark: SparkSession, tables_dir: str, feed: str, layout: CleanLayout,
                keep: Sequence[str] = (), lake_root: str | None = None, dataset: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    rule_rows = check_rules(rules)
    clean = clean_events(folder.read(feed), rules, layout, keep=keep, validate=False,
                         rule_rows=rule_rows)
    if lake_root is None:
        return clean
    return write_to_lake(spark, tables_dir, lake_root, clean, dataset, mode)


def write_to_lake(spark: SparkSession, tables_dir: str, lake_root: str, df: DataFrame, dataset: str,
                  mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as the lake dataset ``dataset`` (resolved through the folder's lake_catalog
    under ``lake_root``) and return it read back. The default mode fails if it exists."""
    from lakeshape.sources.lake import Lake

    lake = Lake(spark, lake_root, TableFolder(spark, tables_dir).read("lake_catalog"))
    lake.write(df, dataset, mode=mode)
    return lake.read(dataset)


def clean_composite(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Clean the composite landing feed with the legacy smallint layout.

    With ``lake_root`` the rows are written as the lake's clean/composite
    dataset (Parquet) and returned read back.
    """
    return _clean_feed(spark, tables_dir, "composite_events", LEGACY_LAYOUT, lake_root=lake_root,
                       dataset="clean/composite", mode=mode)


def clean_holdout(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    """Clean the holdout landing feed exactly as the composite feed (into clean/holdout)."""
    return _clean_feed(spark, tables_dir, "holdout_events", LEGACY_LAYOUT, lake_root=lake_root,
                       dataset="clean/holdout", mode=mode)


def clean_composite_decimal(spark: SparkSession, tables_dir: str, lake_root: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Clean the composite feed keeping the four money columns exact as decimal(18,2) (into clean/composite)."""
    return _clean_feed(spark, tables_dir, "composite_events", DECIMAL_LAYOUT, lake_root=lake_root,
                       dataset="clean/composite", mode=mode)


# Reference SQL (DuckDB, tables as views) for the clean rows of each feed.
CLEAN_COMPOSITE_SQL = clean_sql("composite_events")
CLEAN_HOLDOUT_SQL = clean_sql("holdout_events")
CLEAN_COMPOSITE_DECIMAL_SQL = clean_sql("composite_events", decimal_money=True)


def clean_composite_first_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows of the composite feed with each repeated or re-sent event kept once.

    Events equal in all 20 event columns are one event; its first delivery is
    cleaned. The de-duplication shuffles each event once, by a hash of its values.
    """
    from lakeshape.operators.landings import first_delivery

    folder = TableFolder(spark, tables_dir)
    rules = folder.read("event_rules")
    rule_rows = check_rules(rules)
    firsts = first_delivery(folder.read("composite_events"))
    return clean_events(firsts, rules, LEGACY_LAYOUT, validate=False, rule_rows=rule_rows)


CLEAN_COMPOSITE_FIRST_DELIVERY_SQL = clean_sql("(SELECT DISTINCT " + ", ".join(
    f'"{c}"' for c in EVENT_COLUMNS) + " FROM composite_events)")


# Text columns of the clean table whose values people type: all but the ids and the rule's own names.
SPELT_COLUMNS = [c for c in LEGACY_LAYOUT.columns[3:] if c not in LEGACY_LAYOUT.types]


def unify_attribute_spellings(spark: SparkSession, tables_dir: str, replaced_target: str | None = None) -> DataFrame:
    """The clean composite table with one spelling per value in each text column.

    Variants that differ in case or outer spaces become the spelling found in the
    most rows. What was replaced is written to ``replaced_target`` (by default a
    new folder under the session's checkpoint directory) with its column,
    replacement and row count.
    """
    clean = clean_composite(spark, tables_dir)
    target = replaced_target or work_folder(spark, "replaced_spellings")
    replaced_spellings(clean, SPELT_COLUMNS).write.parquet(target)
    return replace_spellings(clean, spark.read.parquet(target))


UNIFY_ATTRIBUTE_SPELLINGS_SQL = f"WITH clean AS ({CLEAN_COMPOSITE_SQL}),\n" + ",\n".join(
    f"s{i} AS (SELECT v, first_value(v) OVER (PARTITION BY lower(trim(v, ' ')) ORDER BY n DESC, v) AS best "
    f'FROM (SELECT "{c}" AS v, count(*) AS n FROM clean GROUP BY 1))' for i, c in enumerate(SPELT_COLUMNS)
) + "\nSELECT " + ", ".join(
    f's{SPELT_COLUMNS.index(c)}.best AS "{c}"' if c in SPELT_COLUMNS else f'clean."{c}"' for c in LEGACY_LAYOUT.columns
) + " FROM clean " + " ".join(f'JOIN s{i} ON s{i}.v = clean."{c}"' for i, c in enumerate(SPELT_COLUMNS))

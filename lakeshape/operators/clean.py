"""Casting, null filling and null profiling of clean tables.

All operators are single projections or single aggregates, so each costs one
pass (or no extra pass once Catalyst collapses the projections).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.numbers import cast_text

_INTEGRAL_FILL = (T.IntegerType, T.ShortType)
_FRACTIONAL_FILL = (T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def cast_columns(df: DataFrame, types: Mapping[str, T.DataType], others: T.DataType | None = T.StringType()) -> DataFrame:
    """Cast columns by name in one projection, keeping column order.

    Text columns use the rules of ``cast_text``: integral targets truncate
    legacy number text and give null when it is not a number or out of range,
    decimals round half away from zero. Columns not in ``types`` are cast to
    ``others`` (strings by default), or left alone when it is None.
    """
    cols = []
    for f in df.schema.fields:
        target = types.get(f.name, others)
        if target is None or f.dataType == target:
            cols.append(F.col(_q(f.name)))
        elif isinstance(f.dataType, T.StringType):
            cols.append(cast_text(F.col(_q(f.name)), target).alias(f.name))
        else:
            cols.append(F.col(_q(f.name)).try_cast(target).alias(f.name))
    return df.select(*cols)


def fill_nulls(df: DataFrame, schema: T.StructType | None = None, numeric_fill: int = 0,
               decimal_fill: float = 0.0, string_fill: str = "") -> DataFrame:
    """Replace nulls by a default per column type, in one projection.

    int and smallint -> ``numeric_fill``; double and decimal -> ``decimal_fill``
    (NaN in doubles too); string -> ``string_fill``. Other types are left as
    they are. ``schema`` chooses which columns are filled and by which class;
    it casts nothing.
    """
    chosen = {f.name: f.dataType for f in (schema or df.schema).fields}
    cols = []
    for f in df.schema.fields:
        c = F.col(_q(f.name))
        kind = chosen.get(f.name)
        if kind is None:
            cols.append(c)
        elif isinstance(kind, _INTEGRAL_FILL):
            cols.append(F.coalesce(c, F.lit(numeric_fill).cast(f.dataType)).alias(f.name))
        elif isinstance(kind, T.DoubleType) and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.coalesce(F.nanvl(c, F.lit(None)), F.lit(decimal_fill).cast(f.dataType)).alias(f.name))
        elif isinstance(kind, _FRACTIONAL_FILL):
            cols.append(F.coalesce(c, F.lit(decimal_fill).cast(f.dataType)).alias(f.name))
        elif isinstance(kind, T.StringType):
            cols.append(F.coalesce(c, F.lit(string_fill)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, rows (all rows), nulls.

    A single global aggregate computes every count in one pass (partial counts
    per task, one tiny final merge), then ``stack`` turns it into rows.
    """
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(_q(c)).isNull()).alias(f"_n{i}") for i, c in enumerate(names)],
    )
    pairs = ", ".join(f"{_lit(c)}, _n{i}" for i, c in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, nulls)", "_rows AS rows").select(
        "column_name", F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls")
    )


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns whose null count is at least the row count: every value null, or no rows."""
    return null_profile(df).where(F.col("nulls") >= F.col("rows")).select("column_name")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop the columns ``empty_columns`` lists; an empty table loses every column.

    One aggregate job decides the columns; only their names reach the driver.
    """
    names = [r["column_name"] for r in empty_columns(df).collect()]
    return df.drop(*names)


def conform(df: DataFrame, columns: Iterable[str], types: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Select ``columns`` in order, adding typed null columns for absent ones."""
    types = types or {}
    present = set(df.columns)
    return df.select(*[
        F.col(_q(c)) if c in present else F.lit(None).cast(types.get(c, T.StringType())).alias(c)
        for c in columns
    ])

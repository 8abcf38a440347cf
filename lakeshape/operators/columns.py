"""Column-level building blocks: lookups, value filters, renames, padding, unions and
text normalisation. Each is a single narrow projection or filter.

The reshape composes the same ideas in one pass; these are the general
versions for other tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.text import lower_case, underscore_spaces
from lakeshape.operators.joins import join_small


def _q(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def lookup(df: DataFrame, mapping: Mapping[str, str] | DataFrame, from_col: str, to_col: str,
           key_col: str = "key", value_col: str = "value") -> DataFrame:
    """Add ``to_col`` = the mapped value of ``from_col`` (exact, case-sensitive match).

    Unknown and null keys give null, every row is kept and an existing
    ``to_col`` is replaced. A small dict becomes a literal map; a mapping table
    (columns ``key_col``, ``value_col`` with unique keys) is joined with a
    size-checked broadcast.
    """
    base = df.drop(to_col) if to_col in df.columns else df
    if isinstance(mapping, Mapping):
        if not mapping:
            return base.withColumn(to_col, F.lit(None).cast(T.StringType()))
        literal = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return base.withColumn(to_col, F.try_element_at(literal, F.col(_q(from_col))))
    table = mapping.select(F.col(key_col).alias("_key"), F.col(value_col).alias("_value"))
    joined = join_small(base, table, base[from_col] == F.col("_key"), "left")
    return joined.select(*[base[c] for c in base.columns], F.col("_value").alias(to_col))


def keep_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (null never matches); pushed to the scan."""
    return df.where(F.col(_q(column)).isin(list(values)))


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def drop(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns whatever they hold; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def pad(df: DataFrame, columns: Iterable[str], data_type: T.DataType = T.StringType()) -> DataFrame:
    """Add typed null columns for the names ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast(data_type) for c in missing}) if missing else df


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order; a listed but absent column is an error."""
    return df.select(*[F.col(_q(c)) for c in columns])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates; columns a frame lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def lower_strings(df: DataFrame) -> DataFrame:
    """Lower-case every string cell; other columns, nulls and names are unchanged."""
    return df.select(*[
        lower_case(F.col(_q(f.name))).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(_q(f.name))
        for f in df.schema.fields
    ])


def underscore_string_spaces(df: DataFrame) -> DataFrame:
    """Replace each space by '_' in every string cell, one for one."""
    return df.select(*[
        underscore_spaces(F.col(_q(f.name))).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(_q(f.name))
        for f in df.schema.fields
    ])

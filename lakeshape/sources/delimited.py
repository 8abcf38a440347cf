"""Delimited text: landing files held as a text column, and delimited files on storage.

Landing files often arrive as rows of (file name, whole file text). Parsing
them stays inside Spark: each file is split into lines with ``posexplode``,
each line into fields with one RFC 4180 regular expression, and fields are
mapped to columns by the file's own header names. Records whose field count
differs from the header's are malformed; ``parse_delimited`` drops them
whichever columns a later step reads, and ``malformed_records`` returns them
with their file and line number for quarantine.

Files on storage go through Spark's own CSV reader (``read_delimited_files``)
with the options that make it drop malformed records independent of column
pruning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshape.functions.numbers import strict_cast
from lakeshape.schema import EVENT_COLUMNS

_BOM = "﻿"


def _field_pattern(sep: str) -> str:
    s = "\\t" if sep == "\t" else sep
    # One field after its separator: a quoted field ("" is one quote inside) or
    # an unquoted run without the separator. Possessive quantifiers keep long
    # fields from backtracking.
    return s + '("(?:[^"]++|"")*+"|[^' + s + "]*+)"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Raw fields of one record (quotes still on), as an array of text."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)


def _unquoted(field: Column) -> Column:
    """Field value: outer quotes removed, doubled quotes halved; an empty field is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def _strip_text(content: Column) -> Column:
    return F.regexp_replace(content, "^" + _BOM, "")


def text_lines(files: DataFrame, name_col: str, content_col: str, header: Column | None = None) -> DataFrame:
    """One row per line of each file: _file, line_no (1-based), line (no CR, no BOM),
    plus ``_header`` when a per-file header expression is given."""
    # The header is computed in its own projection before the generator; in
    # the generator's projection it would be evaluated again for every line.
    extra = [header.alias("_header")] if header is not None else []
    per_file = files.select(F.col(name_col).alias("_file"), *extra, _strip_text(F.col(content_col)).alias("_text"))
    return per_file.select(
        "_file", *(["_header"] if extra else []),
        F.posexplode(F.split("_text", "\n")).alias("_pos", "_line"),
    ).select(
        "_file", *(["_header"] if extra else []),
        (F.col("_pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("_line", "\r$", "").alias("line"),
    )


def _records(files: DataFrame, name_col: str, content_col: str, sep: str, columns: Sequence[str] = ()) -> DataFrame:
    """Non-blank records after the header, each with its raw fields and what its file's header says.

    The header is parsed once per file. Its number of fields and the places of
    ``columns`` in it (0: absent) go along with the lines, so no join brings them back.
    """
    first = F.regexp_replace(F.substring_index(_strip_text(F.col(content_col)), "\n", 1), "\r$", "")
    named = files.withColumn("_names", F.transform(split_fields(first, sep), lambda f: _unquoted(f)))
    places = [F.array_position("_names", c).cast("smallint") for c in columns]
    header = F.struct(F.size("_names").alias("size"), F.array(*places).alias("places"))
    lines = text_lines(named, name_col, content_col, header).where((F.col("line_no") > 1) & (F.col("line") != ""))
    # A file is one row, so one task splits it into lines; the lines are then
    # hash-spread by (file, line), so tokenising a file that holds a large share of all
    # records is spread over every task instead of staying on one.
    return lines.repartition("_file", "line_no").withColumn("_fields", split_fields(F.col("line"), sep))


def parse_delimited(files: DataFrame, name_col: str = "source_file", content_col: str = "content",
                    columns: Sequence[str] = EVENT_COLUMNS, sep: str = ",",
                    file_col: str = "source_file") -> DataFrame:
    """Well-formed records of delimited text files held in a column, all columns text.

    Columns are taken by header name (absent names give null); each record
    whose field count differs from its file's header is dropped. Output:
    ``columns`` then ``file_col`` with the file name.
    """
    good = (
        _records(files, name_col, content_col, sep, columns)
        .where(F.size("_fields") == F.col("_header.size"))
        .select("_file", "_header", F.transform("_fields", lambda f: _unquoted(f)).alias("_values"))
    )

    def column(i: int, name: str) -> Column:
        pos = F.col("_header.places")[i].cast("int")
        return F.when(pos > 0, F.element_at(F.col("_values"), pos)).alias(name)

    return good.select(*[column(i, c) for i, c in enumerate(columns)], F.col("_file").alias(file_col))


def typed_records(records: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Text records with the given column types; a record with any value that does not fit is dropped whole.

    Nulls fit every type. Columns without a type stay as they are.
    """
    cast = {name: strict_cast(F.col(f"`{name}`"), kind) for name, kind in types.items()}
    fits = [F.col(f"`{name}`").isNull() | value.isNotNull() for name, value in cast.items()]
    return records.where(F.forall(F.array(F.lit(True), *fits), lambda fit: fit)).withColumns(cast)


def malformed_records(files: DataFrame, name_col: str = "source_file", content_col: str = "content",
                      sep: str = ",") -> DataFrame:
    """Non-blank records whose field count differs from the header's:
    source_file, line_no, fields, record (the line without its line end)."""
    return _records(files, name_col, content_col, sep).where(F.size("_fields") != F.col("_header.size")).select(
        F.col("_file").alias("source_file"), "line_no", F.size("_fields").cast("int").alias("fields"),
        F.col("line").alias("record"),
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, compressed or not, without reading the rest; None for an empty file."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def list_files(spark: SparkSession, path: str | list[str]) -> list[str]:
    """All data files under a path, sorted."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    return sorted(row.path for row in found.collect())


def files_by_header(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """Files grouped by equal header lines; empty files are left out."""
    with ThreadPoolExecutor(32) as pool:
        lines = list(pool.map(lambda file: first_line(spark, file), files))
    groups: dict[str, list[str]] = {}
    for file, line in zip(files, lines):
        if line is not None:
            groups.setdefault(line.removeprefix(_BOM), []).append(file)
    return list(groups.values())


def union_by_name(parts: list[DataFrame], last: Sequence[str | None] = ()) -> DataFrame:
    """All rows; columns in the order in which they first appear, with those in ``last`` at the end."""
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for c in df.columns if c not in last] + [c for c in last if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in names])


def read_delimited_files(spark: SparkSession, path: str | list[str], columns: Sequence[str] | None = None,
                         sep: str = ",", file_col: str | None = "source_file", schema: T.StructType | None = None,
                         **options) -> DataFrame:
    """Read delimited files, each by its own header, dropping malformed records.

    Columns are taken by header name: ``columns``, else those of ``schema``, else
    all that any file has; a name that a file's header lacks gives null. They are
    text unless ``schema`` has another type, and a record whose field does not fit
    its type is malformed. Files with equal headers are read together, so the
    number of scans is that of the different headers.

    Column pruning is off for the parser, so a record with a wrong field count
    is dropped whatever columns a later step reads. Records end with their line,
    so large files are read by many tasks; ``multiLine="true"`` allows line ends
    in quoted fields, at one task a file. Quotes are escaped by doubling them, as
    RFC 4180 says; an empty field, quoted or not, is null. Columns that folder
    names hold (name=value) are kept as text. ``file_col`` adds the name of each
    row's file.
    """
    groups = files_by_header(spark, list_files(spark, path))
    if len(groups) < 2:
        return _read_alike(spark, path, columns, sep, file_col, schema, options)
    if isinstance(path, str) and not set("*?[{") & set(path):
        options = {"basePath": path, **options}
    return union_by_name([_read_alike(spark, files, columns, sep, file_col, schema, options) for files in groups], [file_col])


def read_mixed_files(spark: SparkSession, path: str, columns: Sequence[str] | None = None, file_col: str | None = "source_file",
                     format_col: str = "file_format") -> DataFrame:
    """Read the CSV and TSV files of a folder into one table, each by its own suffix and header.

    ``format_col`` says which of the two a row comes from; other files are left alone.
    """
    files = list_files(spark, path)
    parts = []
    for name, sep in (("csv", ","), ("tsv", "\t")):
        if mine := [file for file in files if re.search(rf"\.{name}(\.[a-z0-9]+)?$", file, re.IGNORECASE)]:
            found = [_read_alike(spark, alike, columns, sep, file_col, None, {"basePath": path}) for alike in files_by_header(spark, mine)]
            parts += [part.withColumn(format_col, F.lit(name)) for part in found]
    if not parts:
        raise ValueError(f"no CSV or TSV file with a header under {path}")
    return union_by_name(parts, [file_col, format_col])


def _read_alike(spark: SparkSession, path: str | list[str], columns: Sequence[str] | None, sep: str,
                file_col: str | None, schema: T.StructType | None, options: dict[str, str]) -> DataFrame:
    """Read files that share a header."""
    opts = {
        "header": "true", "sep": sep, "mode": "DROPMALFORMED", "columnPruning": "false",
        "escape": '"', "quote": '"', "enforceSchema": "false",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        **options,
    }
    # Listing thousands of files takes long, and any one of them tells the columns.
    sample = path if isinstance(path, str) else path[:1]
    # Without partition discovery the columns are those of the header alone.
    header = spark.read.options(**{**opts, "recursiveFileLookup": "true"}).csv(sample).columns
    types = {f.name: f.dataType for f in schema or ()}
    read_as = lambda names, files: spark.read.options(**opts).schema(T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names])).csv(files)
    df = read_as(header, sample)
    if len(df.columns) > len(header) or sample != path:  # folder names such as day=007 hold columns, which are text as well
        df = read_as(df.columns, path)
    wanted = list(columns or types or header)

    def column(name: str) -> Column:
        kind = types.get(name, T.StringType())
        if name not in header:
            return F.lit(None).cast(kind).alias(name)
        value = F.col(f"`{name}`")
        return (F.when(value != "", value) if kind == T.StringType() else value).alias(name)

    cols = [column(c) for c in wanted]
    # Partition columns discovered from folder names (name=value) are kept.
    cols += [F.col(f"`{c}`") for c in df.columns if c not in header and c not in wanted]
    if file_col:
        cols.append(F.col("_metadata.file_name").alias(file_col))
    return df.select(*cols)

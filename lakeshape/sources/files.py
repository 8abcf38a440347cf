"""Reading and writing datasets by format: CSV, TSV, XML, Parquet and workbooks.

The format of a path is decided from its last segment: one trailing
compression suffix is ignored, then the text after the last '.' is the
format if it is one this library reads. The same rule exists as a Python
function for a single path and as a Spark expression for a column of paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File formats this library reads, and the compression suffixes it looks through.
SUPPORTED_FORMATS = ["csv", "tsv", "xml", "parquet", "xlsx"]
COMPRESSION_SUFFIXES = ["gz", "bz2", "zst", "lz4", "snappy", "deflate"]

_COMPRESSION = r"(?i)\.(" + "|".join(COMPRESSION_SUFFIXES) + r")$"


class UnsupportedFormatError(ValueError):
    """Raised for a path whose format cannot be decided or is not supported."""


def detect_format(path: str) -> str:
    """Format of one path, e.g. 'a.csv', 'v1.2/a.CSV' and 'a.csv.gz' are all 'csv'."""
    name = path.split("/")[-1]
    lowered = name.lower()
    for suffix in COMPRESSION_SUFFIXES:
        if lowered.endswith("." + suffix):
            name = name[: -(len(suffix) + 1)]
            break
    if "." not in name:
        raise UnsupportedFormatError(f"cannot tell the format of {path!r}")
    fmt = name.rsplit(".", 1)[1].lower()
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"unsupported format {fmt!r} of {path!r}")
    return fmt


def format_of(path: Column) -> Column:
    """Spark expression: the supported format of each path, or null."""
    segment = F.regexp_extract(path, r"([^/]*)$", 1)
    bare = F.regexp_replace(segment, _COMPRESSION, "")
    suffix = F.lower(F.regexp_extract(bare, r"\.([^.]*)$", 1))
    return F.when(suffix.isin(SUPPORTED_FORMATS), suffix)


def text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_table(spark: SparkSession, path: str, format: str | None = None, schema: T.StructType | None = None,
               columns: Sequence[str] | None = None, **options) -> DataFrame:
    """Read a dataset in its format (decided from ``path`` unless given).

    CSV and TSV take columns by header name (all of them unless ``columns`` or a
    ``schema`` names some), as text unless the schema has another type, and drop
    malformed records; XML reads rows of ``rowTag`` (default 'row') with
    every value as text; workbooks go through the parallel decoder; Parquet
    uses its footer unless a schema is given.
    """
    fmt = (format or detect_format(path)).lower()
    if fmt in ("csv", "tsv"):
        from lakeshape.sources.delimited import read_delimited_files
        sep = options.pop("sep", "\t" if fmt == "tsv" else ",")
        file_col = options.pop("file_col", None)
        return read_delimited_files(spark, path, columns, sep=sep, file_col=file_col, schema=schema, **options)
    if fmt == "xml":
        cols = list(columns or (schema.fieldNames() if schema else []))
        opts = {"rowTag": "row", "ignoreSurroundingSpaces": "false", "inferSchema": "false", **options}
        reader = spark.read.options(**opts)
        if cols:
            reader = reader.schema(text_schema(cols))
        return reader.xml(path)
    if fmt == "xlsx":
        from lakeshape.sources.workbooks import read_workbook_files
        from lakeshape.schema import EVENT_COLUMNS
        return read_workbook_files(spark, path, list(columns or EVENT_COLUMNS))
    if fmt == "parquet":
        reader = spark.read.options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    raise UnsupportedFormatError(f"unsupported format {fmt!r}")


def write_table(df: DataFrame, path: str, format: str | None = None, mode: str = "errorifexists",
                partition_by: Sequence[str] = (), **options) -> None:
    """Write a dataset in its format. The default mode fails if the target exists.

    Rows of one partition value are brought together first, so that not every
    task writes a file for every value; adaptive execution splits large values.
    """
    fmt = (format or detect_format(path)).lower()
    if partition_by:
        df = df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by])
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt in ("csv", "tsv"):
        writer.options(header="true", sep="\t" if fmt == "tsv" else ",", escape='"', quote='"',
                       emptyValue='""', ignoreLeadingWhiteSpace="false",
                       ignoreTrailingWhiteSpace="false").csv(path)
    elif fmt == "xml":
        writer.options(rowTag=options.get("rowTag", "row")).xml(path)
    else:
        raise UnsupportedFormatError(f"cannot write format {fmt!r}")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table with the columns of ``schema``, whose types also hold for partition values ('007' stays text)."""
    return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{c}`") for c in schema.fieldNames()])


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_back``, but without rows while the table has not been written yet."""
    try:
        return read_back(spark, path, schema)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Characters that Spark writes as % and two hexadecimal digits in the folder name of a partition value.
ESCAPED_IN_FOLDERS = {*map(chr, range(1, 32)), *"\"#%'*/:=?\\{[]^\x7f"}


def partition_folder(column: str, value: str) -> str:
    """Folder name that Spark gives to a partition with this text value."""
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c in ESCAPED_IN_FOLDERS else c for c in value)


def replace_partitions(df: DataFrame, path: str, column: str, values: DataFrame) -> None:
    """Make the partitions listed in ``values`` hold exactly the rows of ``df``; all others stay untouched.

    ``column`` is the text column that partitions the Parquet table, and the
    only one of ``values``. Partitions that get rows are overwritten in one
    write. One that gets none is overwritten without rows, or its old rows
    would stay; only the names of these few pass through the driver.
    """
    old = read_if_written(df.sparkSession, path, df.schema).select(column).distinct()
    emptied = old.join(values, column, "left_semi").join(df.select(column).distinct(), column, "left_anti").collect()
    write_table(df, path, "parquet", mode="overwrite", partition_by=[column], partitionOverwriteMode="dynamic")
    for (value,) in emptied:
        df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_folder(column, value)}")

"""The training corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm import line_quality, ngram_join, packing, passages, quality_classifier
from lakeshape.llm.graphs import saved
from lakeshape.llm.texts import free_name, read_documents, tokenizer_file

#: Documents are near-copies from this share of common word n-grams on, of so many words each.
NEAR_COPY_PERCENT, NEAR_COPY_WORDS = 80, 5


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier scores low; null texts count as empty, equal rows share their fate."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def clean_by_line(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop failing lines, and documents that lose too much by it. Null and empty texts are dropped."""
    return line_quality.clean_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-copies.

    Rows are told apart by a number of their own, as ids may be missing or repeated. It is stored with them, so that it
    stays the same however often they are read.
    """
    own = free_name(docs, "row")
    rows = saved(docs.withColumn(own, F.monotonically_increasing_id()), "numbered-documents")
    groups = ngram_join.similar_groups(rows, percent=NEAR_COPY_PERCENT, size=NEAR_COPY_WORDS, id_column=own)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select(F.col(own).alias("row"), "doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(own)), own, "left_semi").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document, or the same one, already has.

    Documents without an id of their own, be it missing or shared, are told apart by their text and come last.
    """
    given, again = free_name(docs, "given_id"), free_name(docs, "shared")
    shared = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias(again)), "shared-ids")
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    own = F.when(F.col("doc_id").isNull() | F.col(again).isNotNull(), by_text).otherwise(F.col("doc_id"))
    keyed = docs.join(shared, F.col("doc_id") == F.col(again), "left").select(own.alias("doc_id"), F.col("doc_id").alias(given), *docs.drop("doc_id").columns)
    left = passages.remove_repeats(keyed).withColumn("doc_id", F.col(given)).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into training windows; null and empty texts consist of the end token alone."""
    return packing.packing_plan(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("quality rules", clean_by_line),
    ("n-gram join", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents in the folder ``tables``."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)

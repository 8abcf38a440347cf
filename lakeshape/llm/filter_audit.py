"""How filters interact: what each one removes in every order, and its fair share of all that is removed.

Every document is judged once, by all filters. A set of filters (a coalition)
removes the documents that fail at least one of its members, so the counts of
documents by what they fail say what any order of the filters does: a step
removes what the filters up to it remove together, less what those before it
remove.

Shares follow from the potential of the removal game. The potential of no
filters is 0; that of a coalition is what it removes plus the potentials of the
coalitions with one member less, divided by its size. A filter's Shapley value
is the potential of all filters minus that of all others. Whole numbers stay
exact, as potentials are kept multiplied by the factorial of the size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.graphs import saved
from lakeshape.llm.texts import keyed_texts, read_documents, slices

#: The filters in the order of their bits in ``fails``. COPY fails a text that a smaller id has as well.
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = FILTERS = "ABCDE"
BIT = {name: 1 << place for place, name in enumerate(FILTERS)}
COALITIONS = range(1 << len(FILTERS))

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
REJECTED_SYMBOLS = b"#$%&*|"

CAPITALS = bytes(range(65, 91))
#: Bytes that continue a character begun before.
CONTINUING = bytes(range(0x80, 0xC0))
OUTCOMES = ["good", "toxic"]
COUNTS = ["n", *OUTCOMES]


def text_fails(text: bytes) -> int:
    """The bits of the filters that a text fails by itself."""
    words = text.split()
    size = len(text)
    capitals = size - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUING))
    fails = BIT[SHORT] * (len(words) < LEAST_WORDS)
    fails |= BIT[REPETITIVE] * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
    fails |= BIT[SHOUTING] * (100 * capitals > MOST_CAPITALS_PERCENT * characters)
    return fails | BIT[SYMBOLS] * (len(text.translate(None, REJECTED_SYMBOLS)) < size)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id, part, digest, fails`` (all filters but COPY) and 0 or 1 for ``good`` and ``toxic``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            fails = pa.array([text_fails(text) for text in batch.column("text").to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "part", "digest")), fails], ["doc_id", "part", "digest", "fails"])

    texts = keyed_texts(docs.select("doc_id", "text", "source"), "doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"))
    judged = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(run, "doc_id long, part string, digest binary, fails int")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    return judged.join(known, "doc_id", "left").fillna(0, OUTCOMES)


def tally(judged: DataFrame) -> DataFrame:
    """Documents by ``part`` and ``fails``, COPY included: how many, and how many of them are good or toxic.

    All documents count as copies but the first of each text, so each text needs one row, not a join.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "fails", *OUTCOMES)
    first = judged.groupBy("digest").agg(F.min(order).alias("first")).select("first.*")
    counted = lambda rows, sign, bits: rows.select(
        "part", F.col("fails").bitwiseOR(bits).alias("fails"), F.lit(sign).alias("n"), *[(F.col(c) * sign).alias(c) for c in OUTCOMES]
    )
    rows = counted(judged, 1, BIT[COPY]).union(counted(first, -1, BIT[COPY])).union(counted(first, 1, 0))
    return rows.groupBy("part", "fails").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])


def potentials(removed: Column) -> Iterator[list[Column]]:
    """For each coalition size, the scaled potentials ``p<coalition>`` made of those one size smaller."""
    for size in range(1, len(FILTERS) + 1):
        level = []
        for coalition in (c for c in COALITIONS if c.bit_count() == size):
            total = removed[coalition] * factorial(size - 1)
            for bit in BIT.values():
                if coalition & bit:
                    total = total + F.col(f"p{coalition - bit}")
            level.append(total.alias(f"p{coalition}"))
        yield level


def interactions(tallies: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step; see ``filter_interactions``."""
    of_coalition = lambda count: F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(c) != 0, F.col(count)).otherwise(0)) for c in COALITIONS])
    parts = tallies.groupBy("part").agg(F.sum("n").alias("total"), *[of_coalition(c).alias(c) for c in COUNTS]).withColumn("p0", F.lit(0).cast("long"))
    for level in potentials(F.col("n")):
        parts = parts.select("*", *level)
    everything = COALITIONS[-1]
    # the potential of all filters is scaled by one factor more than those of all but one
    shares = F.array(*[F.col(f"p{everything}") - len(FILTERS) * F.col(f"p{everything - bit}") for bit in BIT.values()])
    orders = F.explode(F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " "))
    steps = parts.select("part", "total", *COUNTS, shares.alias("shares"), orders.alias("filter_order"))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    place = lambda name: F.instr("filter_order", name)
    among = lambda last: sum((F.when(place(name) <= last, bit).otherwise(0) for name, bit in BIT.items()), F.lit(0))
    which = F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumns({"after": among(F.col("step")), "before": among(F.col("step") - 1), "which": which})
    steps = steps.withColumn("own", F.col("after") - F.col("before"))
    lost = lambda count: F.get(count, F.col("after")) - F.get(count, F.col("before"))
    return steps.select(
        "part", "filter_order", "step",
        (F.col("total") - F.get("n", F.col("after"))).alias("kept"),
        lost("n").alias("removed"),
        (F.get("n", F.col("own")) - lost("n")).alias("redundant"),
        (F.get("n", F.lit(everything)) - F.get("n", F.lit(everything) - F.col("own"))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shares", F.col("which") - 1).alias("shapley"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, by source of the documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Per ``part``
    (the source, a null one being empty), ``filter_order`` and ``step`` from 1: documents ``kept`` after the step, and
    ``removed`` by it; ``redundant`` ones fail its filter but were removed before; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` count the removed with these labels; ``shapley`` is what its filter removes, summed
    over all orders.

    Null texts are empty ones. Of rows with equal text, that with the smallest id is no copy, one without an id coming
    last; of rows with equal id and text, one is no copy. Repeated labels count once. No documents give no rows; other
    columns are ignored.
    """
    return interactions(tally(saved(judge(docs, labels), "judged")))


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Interactions of the filters over all documents."""
    return filter_interactions(read_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))

"""N-gram Jaccard join: documents whose sets of word n-grams overlap enough, and the groups they form.

Two sets can only be similar enough if they share one of their rarest n-grams,
so documents are joined on those alone:

1. n-grams are counted over all documents in a table of fixed size, whose counts put each set in one rare-first order.
   In large corpora other n-grams in the same counter hide middling counts, so n-grams that many sets turn out to have
   among their rarest are put last in a second round;
2. documents with equal sets become one class, and classes that share enough n-grams of their prefixes fall into one cluster;
3. in a cluster, pairs pass a length, a positional and a suffix filter before their sets are compared, once per pair.

Groups need links, not all pairs: a pair already joined by other links is not
compared again, and copies are never paired with each other. Large clusters are
cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.llm.graphs import SMALL_BATCHES, components, configured, saved
from lakeshape.llm.texts import forget_kept, keyed_texts, read_documents, slices

WORDS = 4
SIMILARITY_PERCENT = 85
#: Classes in one block of a large cluster.
BLOCK = 1000

#: Counters of the frequency table, and how many are summed together.
COUNTERS, CHUNK = 1 << 22, 1 << 12
#: Bytes of texts that a task splits into words at once.
SPLIT = 2 << 20
#: N-grams are frequent if counted so much more often than the mean, and than chance lets counters differ; the classes that
#: hold a common one are dealt into so many parts.
FREQUENT, PARTS = 300, 64
#: Classes that share an n-gram are paired one by one up to so many.
NEIGHBOURS = 16
PAIR, CROWDED = range(2)
#: Bits that mark the n-grams put last, by the low bits of their hashes; one more marked by chance costs nothing.
MARKS, MARKS_CHUNK = 1 << 26, 1 << 15
#: Odd multipliers for the words of an n-gram, by their place.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def ngram_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word n-grams.

    Letters A to Z count as lower case; words are runs without ASCII white space. A text with fewer words has its whole
    sequence as the only member, one without words none.
    """
    sets = []
    for text in texts:
        words = text.lower().split()
        of = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = min(size, len(words))
        grams = np.full(max(len(words) - size + 1, min(len(words), 1)), n, np.uint64)
        for place in range(n):
            grams += of[place : place + len(grams)] * PLACES[place]
        grams ^= grams >> np.uint64(31)
        grams = np.sort(grams * PLACES[-1])
        sets.append(grams[np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]])
    return sets


def prefix_length(n: int, percent: int, shared: int = 1) -> int:
    """How many of a set's first members any similar set must share ``shared`` of."""
    return min(n, n - -(-percent * n // 100) + shared)


def shared_members(n: int) -> int:
    """How many members of its prefix a set of ``n`` is asked to share: the more, the fewer sets meet by chance."""
    return 1 + n // 8


def frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How often n-grams occur in all documents, by the low bits of their hashes; of fixed size, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        counts, one = np.zeros(COUNTERS, np.uint32), np.uint32(1)  # adding another type takes several times as long
        for batch in slices(batches, limit=SPLIT):
            for members in ngram_sets(batch.column("text").to_pylist(), size):
                np.add.at(counts, (members % np.uint64(COUNTERS)).astype(np.int64), one)
        chunks = [zlib.compress(chunk.tobytes(), 1) for chunk in counts.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary())], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(zlib.decompress(counts), np.uint32)
                totals[chunk] = np.minimum(totals.get(chunk, 0) + part.astype(np.uint64), 0xFFFFFFFF)
        packed = [total.astype(np.uint32).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(packed, pa.binary())], ["chunk", "counts"])

    summed = docs.mapInArrow(count, "chunk int, counts binary").repartition("chunk").mapInArrow(add, "chunk int, counts binary")
    with configured(docs.sparkSession, SMALL_BATCHES):
        parts = summed.toArrow()
    table = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint32)
    for chunk, counts in zip(parts.column("chunk").to_pylist(), parts.column("counts").to_pylist()):
        table[chunk] = np.frombuffer(counts, np.uint32)
    return table.reshape(-1)


def signature(members: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes()))))


def crowded_marks(described: DataFrame) -> np.ndarray:
    """Marks for the n-grams that more than ``NEIGHBOURS`` rows have in their prefix; of fixed size, whatever the input."""
    tokens = described.select(F.explode("prefix").alias("token")).groupBy("token").count().where(F.col("count") > NEIGHBOURS)
    at = F.pmod("token", F.lit(MARKS))
    marks = tokens.groupBy(F.floor(at / MARKS_CHUNK).cast("int").alias("chunk")).agg(F.bitmap_construct_agg(F.pmod(at, F.lit(MARKS_CHUNK))).alias("bits"))
    table = np.zeros((MARKS // MARKS_CHUNK, MARKS_CHUNK // 8), np.uint8)
    for chunk, bits in saved(marks, "ngram-join").toLocalIterator():
        table[chunk] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def marked(marks: np.ndarray, members: np.ndarray) -> np.ndarray:
    at = members % np.uint64(MARKS)
    return (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1


def describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document what :func:`ranked` gives, with n-grams that crowd the prefixes of a first round put last."""
    counts = docs.sparkSession.sparkContext.broadcast(frequencies(docs, size))
    none = docs.sparkSession.sparkContext.broadcast(np.zeros(MARKS // 8, np.uint8))
    marks = docs.sparkSession.sparkContext.broadcast(crowded_marks(ranked(docs, size, percent, counts, none)))
    return ranked(docs, size, percent, counts, marks)


def ranked(docs: DataFrame, size: int, percent: int, known: Broadcast[np.ndarray], last: Broadcast[np.ndarray]) -> DataFrame:
    """Per document: ``n_shingles``, the signature ``class`` of its set (null if empty) and its rarest n-grams.

    These stand in ``prefix``, or in ``frequent`` if many documents have them. ``need``: how many of them a similar set
    shares, or as many as it is asked for itself, if fewer. ``known``: the counts of :func:`frequencies`; ``last``: marks of
    n-grams that count as less rare than all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        counts, marks = known.value, last.value
        often = FREQUENT + counts.mean() + 10 * np.sqrt(counts.mean())
        seen: set[int] = set()
        for batch in slices(batches, limit=SPLIT):
            sets = ngram_sets(batch.column("text").to_pylist(), size)
            classes = [signature(members) if len(members) else None for members in sets]
            prefixes, frequent = [], []
            for members, known_as in zip(sets, classes):
                if known_as in seen:  # copies within a task need no prefix of their own
                    members = members[:0]
                seen.add(known_as)
                times = counts[members % np.uint64(COUNTERS)]
                first = np.lexsort((members, times, marked(marks, members)))[: prefix_length(len(members), percent, shared_members(len(members)))]
                rare = times[first] < often
                prefixes.append(members[first[rare]].astype(np.int64))
                frequent.append(members[first[~rare]].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                    pa.array(classes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(frequent, pa.list_(pa.int64())), pa.array([shared_members(len(s)) for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "class", "prefix", "frequent", "need"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, class long, prefix array<long>, frequent array<long>, need long")


class BlockJoin:
    """Finds links between the sets of one or two blocks, enough to connect all that are similar."""

    def __init__(self, sets: list[np.ndarray], sides: np.ndarray, percent: int):
        order = np.argsort([len(s) for s in sets], kind="stable")
        self.order, self.percent, self.sides = order, percent, sides[order]
        self.sizes = np.array([len(sets[i]) for i in order])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        members, self.flat, times = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
        self.times, self.held = times, np.zeros(len(members), bool)
        self.group = np.arange(len(sets))
        # for the suffix filter: how many members of each set fall into each of 64 parts of the hash range
        row = np.repeat(np.arange(len(sets)), self.sizes)
        self.spread = np.bincount(row * 64 + (members >> np.uint64(58)).astype(np.int64)[self.flat], minlength=64 * len(sets)).reshape(-1, 64)

    def links(self) -> Iterator[tuple[int, int]]:
        """Sets from the smallest to the largest, each compared with those before it that share a member of its prefix."""
        members = [self.flat[start : start + n] for start, n in zip(self.starts, self.sizes)]
        prefixes = [mine[np.lexsort((mine, self.times[mine]))][: prefix_length(len(mine), self.percent)] for mine in members]
        lengths = np.array([len(p) for p in prefixes])
        tokens = np.concatenate(prefixes)
        order = np.argsort(tokens, kind="stable")  # by token, then by set
        rows, places = np.repeat(np.arange(len(prefixes)), lengths)[order], (np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[order]
        first = np.searchsorted(tokens[order], np.arange(len(self.times)))
        seen = np.zeros(len(self.times), np.int64)  # sets before this one, by token
        for x, prefix in enumerate(prefixes):
            before = seen[prefix]
            if before.any():
                # a near copy often stands right before; once they are linked, the rest of its group needs no comparison
                i = int(np.argmax(before > 0))
                last = first[prefix[i]] + before[i] - 1
                yield from self._verified(x, members[x], rows[last : last + 1], np.array([i]), places[last : last + 1])
                at = np.repeat(first[prefix] - np.cumsum(before) + before, before) + np.arange(before.sum())
                mine = np.repeat(np.arange(len(prefix)), before)
                other = self.group[rows[at]] != self.group[x]
                if other.any():
                    yield from self._verified(x, members[x], rows[at[other]], mine[other], places[at[other]])
            seen[prefix] += 1

    def _verified(self, x: int, mine: np.ndarray, others: np.ndarray, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of set ``x`` to some of ``others``, whose prefix member ``j`` is its own ``i``; the first of each other counts."""
        n = self.sizes[x]
        others, first = np.unique(others, return_index=True)
        sizes = self.sizes[others]
        need = -(-self.percent * (n + sizes) // (100 + self.percent))  # members in common that the similarity takes
        keep = (100 * sizes >= self.percent * n) & (self.group[others] != self.group[x])
        if self.sides.any():
            keep &= self.sides[others] != self.sides[x]
        # all members in common stand at or after the first common place of the prefixes
        keep &= np.minimum(n - i[first], sizes - j[first]) >= need
        others, need = others[keep], need[keep]
        apart = np.abs(self.spread[others] - self.spread[x]).sum(axis=1)
        near = (n + self.sizes[others] - apart) // 2 >= need
        self.held[mine] = True
        for y, least in zip(others[near].tolist(), need[near].tolist()):
            if self.group[y] != self.group[x] and np.count_nonzero(self.held[self.flat[self.starts[y] : self.starts[y + 1]]]) >= least:
                self.group[self.group == self.group[y]] = self.group[x]
                yield int(self.order[x]), int(self.order[y])
        self.held[mine] = False


def join_blocks(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the classes of every pair of blocks; ``members``: cluster, pair, side, class, text.

    The rows of a pair of blocks arrive one after the other, so a task holds one pair at a time.
    """

    def linked(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int]]:
        sets = ngram_sets([zstandard.decompress(text) for _, _, text in rows], size)
        right = [i for i, members in enumerate(sets) if signature(members) == rows[i][1]]  # other texts may share an id
        if len(right) < 2:
            return []
        join = BlockJoin([sets[i] for i in right], np.array([rows[i][0] for i in right]), percent)
        return [(rows[right[x]][1], rows[right[y]][1]) for x, y in join.links()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("cluster", "i", "j", "side", "class", "text"))))
        for _, pair in groupby(rows, key=itemgetter(0, 1, 2)):
            if found := linked([row[3:] for row in pair]):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    keys = ["cluster", "i", "j"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def compare_prefixes(described: DataFrame) -> DataFrame:
    """Classes that share a rare n-gram of their prefixes, as rows ``kind, a, b, need``.

    ``pair``: both have the n-gram, and can only be similar if they share ``need`` of them. ``crowded``: class ``a`` has the
    n-gram ``b``, which more classes share than are paired one by one.
    """
    tokens = described.where("class is not null").select(F.explode("prefix").alias("token"), "class", "need")
    tokens = tokens.repartition("token").sortWithinPartitions("token", "class")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4  # the last rows of the batch before: token, class, need, place among the token's classes
        for batch in batches:
            token, cls, need = (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
            old = len(held[0])
            same = np.concatenate([[False], token[1:] == token[:-1]])
            new = ~(same & np.concatenate([[False], cls[1:] == cls[:-1]]))
            new[:old] = True
            place = np.zeros(len(token), np.int64)
            place[:old] = held[3]
            token, cls, need, same, place = (x[new] for x in (token, cls, need, same, place))
            index = np.arange(len(token))
            start = np.maximum.accumulate(np.where(same & (index > 0), 0, index))
            fresh = index >= old
            place[fresh] = (index - start + place[start])[fresh]
            rows = []
            for back in range(1, NEIGHBOURS + 1):
                at = index[(index >= max(old, back)) & (place >= back) & (place <= NEIGHBOURS)]
                if not len(at):
                    break
                rows.append((np.full(len(at), PAIR), cls[at], cls[at - back], np.minimum(need[at], need[at - back])))
            first = index[fresh & (place == NEIGHBOURS + 1)]
            crowded = np.concatenate([index[fresh & (place > NEIGHBOURS)], *(first - back for back in range(1, NEIGHBOURS + 2))])
            rows.append((np.full(len(crowded), CROWDED), cls[crowded], token[crowded], need[crowded]))
            held = [x[-NEIGHBOURS - 1 :] for x in (token, cls, need, place)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["kind", "a", "b", "need"])

    return tokens.mapInArrow(run, "kind long, a long, b long, need long")


def prefix_links(described: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between classes, such that any two similar ones are connected.

    Two similar classes share ``need`` n-grams of their prefixes. Half of these are in few classes, which are paired, or more
    than half are in many. Only classes that hold so many common n-grams are linked by them, so a few phrases that
    many texts share connect nothing.
    """
    compared = saved(compare_prefixes(described), "ngram-join")
    pairs = compared.where(f"kind = {PAIR}").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need"))
    frequent = described.where("class is not null").select("class", F.explode("frequent").alias("token"), "need").distinct()
    common = compared.where(f"kind = {CROWDED}").select(F.col("a").alias("class"), F.col("b").alias("token"), "need").union(frequent)
    # a similar set may be smaller, and then shares fewer
    least = 1 + F.floor(percent * (F.col("need") - 1) / 100)
    full = common.groupBy("class").agg(F.count("*").alias("n"), F.min("need").alias("need")).where(2 * F.col("n") > least)
    part = F.pmod("class", F.lit(PARTS))
    heads = F.first("class").over(Window.partitionBy("token", part).orderBy("class"))
    linked = saved(common.join(full, "class", "left_semi").select("token", "class", heads.alias("head")), "ngram-join")
    first = F.first("head").over(Window.partitionBy("token").orderBy("head"))
    return (
        pairs.where("2 * n >= need").select("a", "b")
        .union(linked.select("class", "head"))
        .union(linked.select("token", "head").distinct().select("head", first))
    )


def packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, to be moved between tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            small = [zstandard.compress(text, 3) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(small, pa.binary())], ["first_id", "text"])

    return texts.mapInArrow(run, "first_id long, text binary")


def similar_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, size: int = WORDS, block: int = BLOCK, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id that links of similar documents lead to.

    Documents link when the sets of their word n-grams have at least ``percent`` of their union in common. Null and empty
    texts have an empty set and link with nothing, not even each other. Rows without an id are left out; repeated ids give
    a row each; other columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column).where("doc_id is not null")
    described = saved(describe(texts, size, percent), "ngram-join")
    classes = described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))

    clusters = components(prefix_links(described, percent))
    clusters = clusters.select(F.col("node").alias("class"), F.col("root").alias("cluster"))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "cluster").join(classes, "class").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    members = placed.join(packed(texts), "first_id")
    meets = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.select("cluster", "class", "text", "block", meets.alias("other")).select(
        "cluster", "class", "text",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"),
    )
    groups = components(join_blocks(members, size, percent)).select(F.col("node").alias("class"), "root")
    first = groups.join(classes, "class").groupBy("root").agg(F.min("first_id").alias("group_id"))
    ids = classes.join(groups, "class", "left").join(first, "root", "left")
    ids = ids.select("class", F.coalesce("group_id", "first_id").alias("component_id"))
    return described.join(ids, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-copies among all documents."""
    return similar_groups(read_documents(spark, tables))

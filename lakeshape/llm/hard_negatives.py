"""Hard negatives: for an anchor and a positive, vectors of other labels that score just below the positive.

Candidates are stored along a Hilbert curve, in blocks of a Parquet table whose
rows also hold the smallest and largest value of each dimension, a zone map.
Interval arithmetic on a zone map bounds the scores that its block can give an
anchor, so zone maps alone tell which blocks a group of anchors has to read.
These pass by the group, the most promising first, and are left out as soon as
their bounds can no longer better what was found.

Two searches of this kind run: the first finds each anchor's positives, which
give the windows of scores that the second one searches for negatives. All
scores are products of whole numbers, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.llm.graphs import saved

POSITIVES, NEGATIVES = 5, 3
#: Negatives score from the first to the second percentage of their positive.
WINDOW_PERCENT = (50, 95)
#: Vectors are compared after multiplying by this and rounding down.
SCALE = 256
#: Squared length, after that, from which on scores could leave the range of a long.
TOO_LONG = float(1 << 56)

#: The curve runs through a grid of 2^CURVE_BITS cells a side in the first CURVE_DIMENSIONS dimensions.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
#: Candidates in a block, anchors in a group, neighbouring blocks that one task holds, and zone maps judged together.
BLOCK, GROUP, READ, ZONES = 1024, 256, 64, 4096

#: Scores lie between these.
LEAST, MOST = -(1 << 62), 1 << 62
VECTORS = "vec_id long, label long, size int, place long, vector binary"
PACKS = "pack long, size int, low array<int>, high array<int>, first_label long, last_label long, n long, ids binary, labels binary, vectors binary, floors binary, ceilings binary"
ZONE_MAP = ["pack", "size", "low", "high", "first_label", "last_label", "n"]


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each grid cell (a row of coordinates below 2^bits) on the Hilbert curve through the grid.

    The coordinates are turned into the curve's transposed index, by undoing its rotations from the top bit down and a
    Gray code at the end; then their bits are interleaved.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & lower)
            axis ^= swap
            axes[0] ^= np.where(flip, lower, swap)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= turn
    places = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | (axis >> bit & 1)
    return places


def curve_places(vectors: np.ndarray) -> np.ndarray:
    """Where vectors lie on the curve; their length makes no difference."""
    size = np.maximum(np.sqrt(np.square(vectors).mean(axis=1, keepdims=True)), 1e-300)
    half = 1 << CURVE_BITS - 1
    cells = np.clip(half + np.floor(vectors[:, :CURVE_DIMENSIONS] / size * half / 2), 0, 2 * half - 1)
    return hilbert_places(cells, CURVE_BITS)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Usable rows as ``vec_id, label, size, place, vector``: whole numbers of 4 bytes each, and their place on the curve."""
    wide = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("vector") > 0)
    usable = wide.where("vec_id is not null and label is not null").where(F.coalesce(finite, F.lit(False)))
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                with np.errstate(over="ignore"):
                    values = np.floor(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size) * scale)
                    fits = np.square(values).sum(axis=1) < TOO_LONG
                part, values = part.filter(pa.array(fits)), values[fits]
                rows = pa.array([row.tobytes() for row in values.astype(np.int32)], pa.binary())
                lengths = pa.array(np.full(len(values), size), pa.int32())
                columns = [part.column("vec_id"), part.column("label"), lengths, pa.array(curve_places(values)), rows]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "place", "vector"])

    return one_each.mapInArrow(run, VECTORS)


def runs(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut anew, each of vectors of one size and of at most ``rows`` rows."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while held.num_rows:
            same = pc.sum(pc.equal(held.column("size"), held.column("size")[0])).as_py()
            if same == held.num_rows < rows:  # the next batch may go on
                break
            yield held.slice(0, min(same, rows))
            held = held.slice(min(same, rows))
    if held is not None and held.num_rows:
        yield held


def packs(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors in packs of at most ``rows``, by label and along the curve, each pack with its zone map.

    ``floors`` and ``ceilings``, arrays of longs, are the windows of scores that a vector searches; candidates have none.
    Packs are numbered along the curve.
    """
    order = ["size", "label", "place", "vec_id"]
    names = [part.split()[0] for part in PACKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), *[pa.list_(pa.int32())] * 2, *[pa.int64()] * 3, *[pa.binary()] * 5]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(runs(batches, rows), first):
            by_id = part.take(pc.sort_indices(part.column("vec_id")))  # equal scores rank by id
            values = np.frombuffer(b"".join(by_id.column("vector").to_pylist()), np.int32).reshape(part.num_rows, -1)
            labels = by_id.column("label").to_numpy()
            packed = [
                number, values.shape[1], values.min(axis=0), values.max(axis=0), labels.min(), labels.max(), len(labels),
                by_id.column("vec_id").to_numpy().tobytes(), labels.tobytes(), values.tobytes(),
                *(by_id.column(c).flatten().to_numpy().tobytes() for c in ("floors", "ceilings")),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(packed, kinds)], names)

    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PACKS)


@dataclass
class Group:
    """Anchors that search together, with their windows and the best candidates so far, by score and then by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray
    count: int
    same_label: bool
    scores: np.ndarray = field(init=False)
    found: np.ndarray = field(init=False)

    @classmethod
    def of(cls, row: dict[str, Any], count: int, same_label: bool) -> Group:
        longs = [np.frombuffer(row[c], np.int64).reshape(row["n"], -1) for c in ("floors", "ceilings")]
        return cls(*numbers(row), *longs, count, same_label)

    def __post_init__(self) -> None:
        self.scores = np.full((*self.floors.shape, self.count), LEAST)
        self.found = np.full((*self.floors.shape, self.count), MOST)

    def bounds(self, zones: list[dict[str, Any]]) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each anchor (rows) can have with a vector of each zone (columns)."""
        low, high = (np.array([zone[c] for zone in zones], float).T for c in ("low", "high"))
        up, down = np.maximum(self.vectors, 0).astype(float), np.minimum(self.vectors, 0).astype(float)
        # more than what rounding can take away from very large values
        slack = 1e-9 * np.linalg.norm(up - down, axis=1)[:, None] * np.linalg.norm(np.maximum(-low, high), axis=0)
        return up @ low + down @ high - slack, up @ high + down @ low + slack

    def wanted(self, zones: list[dict[str, Any]]) -> tuple[np.ndarray, np.ndarray]:
        """Which zones (columns) each anchor (rows) must read, and the largest score that it can find there."""
        least, most = self.bounds(zones)
        first, last, n = (np.array([zone[c] for zone in zones]) for c in ("first_label", "last_label", "n"))
        own = self.labels[:, None]
        alike, holds_own = (first == last) & (first == own), (first <= own) & (own <= last)
        possible, certain = (holds_own, alike) if self.same_label else (~alike, ~holds_own)
        read = np.zeros_like(possible)
        for window in range(self.floors.shape[1]):
            floor, ceiling = self.floors[:, window, None], self.ceilings[:, window, None]
            # a zone whose scores all lie in the window, with enough rows besides the anchor itself, raises the floor
            full = certain & (n > self.count) & (least >= floor) & (most <= ceiling)
            floor = np.maximum(np.maximum(floor, self.scores[:, window, -1:]), np.where(full, least, LEAST).max(axis=1, keepdims=True))
            read |= possible & (most >= floor) & (least <= ceiling) & (floor <= ceiling)
        return read, most

    def read(self, block: dict[str, Any]) -> None:
        """Compare the anchors that need a block with its vectors."""
        rows = np.flatnonzero(self.wanted([block])[0][:, 0])
        if not len(rows):
            return
        ids, labels, vectors = numbers(block)
        allowed = ((self.labels[rows, None] == labels) == self.same_label) & (self.ids[rows, None] != ids)
        scores = np.where(allowed, products(self.vectors[rows], vectors), LEAST)
        order = np.argsort(-scores, axis=1, kind="stable")
        ranked = np.take_along_axis(scores, order, axis=1)
        for window in range(self.floors.shape[1]):
            floor, ceiling = self.floors[rows, window, None], self.ceilings[rows, window, None]
            place = (scores > ceiling).sum(axis=1, keepdims=True) + np.arange(self.count)
            inside = np.minimum(place, len(ids) - 1)
            score = np.take_along_axis(ranked, inside, axis=1)
            fits = (place < len(ids)) & (score >= floor)
            score = np.hstack([self.scores[rows, window], np.where(fits, score, LEAST)])
            found = np.hstack([self.found[rows, window], np.where(fits, ids[np.take_along_axis(order, inside, axis=1)], MOST)])
            best = np.lexsort((found, -score), axis=1)[:, : self.count]
            self.scores[rows, window], self.found[rows, window] = (np.take_along_axis(x, best, axis=1) for x in (score, found))

    def results(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > LEAST)
        columns = [self.ids[anchor], window, self.found[anchor, window, place], self.scores[anchor, window, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "window", "vec_id", "score"])


def numbers(row: dict[str, Any]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a pack."""
    return np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64), np.frombuffer(row["vectors"], np.int32).reshape(row["n"], -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors; floating-point units are used where they are exact."""
    largest = np.abs(a.astype(np.int64)).max() * np.abs(b.astype(np.int64)).max() * a.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def meet(blocks: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Rows by ``key``: its blocks first, then the groups that search them, one at a time."""
    rows = blocks.withColumn("searches", F.lit(0)).unionByName(groups.withColumn("searches", F.lit(1)), allowMissingColumns=True)
    return rows.repartition(key).sortWithinPartitions(key, "searches", "pack")


def search(blocks: DataFrame, groups: DataFrame, count: int, same_label: bool) -> DataFrame:
    """The ``count`` best candidates of each anchor and window: ``anchor_id, window, vec_id, score, rank``."""
    chunk = F.floor(F.col("pack") / READ).alias("chunk")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        return (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(records(batches), key=itemgetter("part")):
            zones: list[dict[str, Any]] = []
            for row in rows:
                if not row["searches"]:
                    zones.append(row)
                elif fitting := [zone for zone in zones if zone["size"] == row["size"]]:
                    read, most = Group.of(row, count, same_label).wanted(fitting)
                    hope = np.where(read, most, -np.inf).max(axis=0)
                    chosen = [i for i in np.argsort(-hope) if read[:, i].any()]
                    columns = [[row["pack"]] * len(chosen), [fitting[i]["pack"] for i in chosen], hope[chosen]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["pack", "block", "hope"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(records(batches), key=itemgetter("chunk")):
            held: dict[int, dict[str, Any]] = {}
            for row in rows:
                if not row["searches"]:
                    held[row["pack"]] = row
                    continue
                group = Group.of(row, count, same_label)
                for block in row["reads"]:
                    group.read(held[block])
                yield group.results()

    parts = -(-blocks.count() // ZONES)
    zones = blocks.select(*ZONE_MAP, F.pmod(F.xxhash64("pack"), F.lit(parts)).cast("int").alias("part"))
    everywhere = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(parts - 1, 0)))))
    chosen = saved(meet(zones, everywhere, "part").mapInArrow(plan, "pack long, block long, hope double"), "blocks-to-read")
    needed = blocks.join(chosen.select(F.col("block").alias("pack")), "pack", "left_semi").select("*", chunk)
    reads = chosen.groupBy("pack", F.floor(F.col("block") / READ).alias("chunk")).agg(F.sort_array(F.collect_list(F.struct(-F.col("hope"), "block"))).alias("reads"))
    reads = groups.join(reads.withColumn("reads", F.col("reads.block")), "pack")
    found = meet(needed, reads, "chunk").mapInArrow(compare, "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def windows(scores: list[Column], percent: tuple[int, int]) -> list[Column]:
    """Arrays ``floors`` and ``ceilings`` of the scores that negatives of positives with these ``scores`` may have."""
    low, high = percent
    positive = [F.coalesce(score, F.lit(-1)) for score in scores]  # below 0 no score fits
    return [
        F.array(*[F.when(s >= 0, F.ceil((s * low).cast("decimal(38,0)") / 100)).otherwise(MOST) for s in positive]).cast("array<long>").alias("floors"),
        F.array(*[F.when(s >= 0, F.floor((s * high).cast("decimal(38,0)") / 100)).otherwise(LEAST) for s in positive]).cast("array<long>").alias("ceilings"),
    ]


def hard_negatives(embeddings: DataFrame, anchor_every: int = 50, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring vectors of other labels within a window of scores.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. Scores are inner products of the vectors, scaled to whole
    numbers; higher ones come first, then smaller ids. Anchors are the rows whose id ``anchor_every`` divides, their
    positives the first ``POSITIVES`` others of the same label. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector take no part, nor do vectors that are empty, hold a null or a component that is
    not finite, or are so long (2^20 in the original scale) that scores would not fit a long. Of rows with one id, that
    with the smallest label and vector counts. Vectors are compared with those of their own number of dimensions. An
    anchor without positives, or a positive without negatives, gives no rows; other columns are ignored.
    """
    vectors = saved(whole_vectors(embeddings), "whole-vectors")
    nothing = F.array().cast("array<long>")
    blocks = saved(packs(vectors.select("*", nothing.alias("floors"), nothing.alias("ceilings")), block), "vector-blocks")
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0)
    any_score = [F.array(F.lit(bound).cast("long")).alias(name) for bound, name in ((LEAST + 1, "floors"), (MOST, "ceilings"))]
    groups = saved(packs(anchors.select("*", *any_score), group), "anchor-groups")
    positives = saved(search(blocks, groups, POSITIVES, same_label=True), "positives")

    by_rank = [F.max(F.when(F.col("rank") == i + 1, F.col("score"))) for i in range(POSITIVES)]
    of_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array(*by_rank).alias("scores"))
    searching = anchors.join(of_anchor, "vec_id").select(*anchors.columns, *windows([F.get("scores", F.lit(i)) for i in range(POSITIVES)], WINDOW_PERCENT))
    negatives = search(blocks, saved(packs(searching, group), "anchor-groups"), NEGATIVES, same_label=False)
    of_positive = positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of_positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

"""Near-duplicate embeddings by product quantisation.

Vectors are dealt into inverted lists by their nearest coarse centroid; what is
left after the centroid is coded per subspace. A vector is compared with the
lists nearest to it: table look-ups give the similarity to every coded vector,
and all whose quantisation error leaves the threshold possible are compared
exactly, in double precision. So a pair can only be missed if neither vector
visits the other's list.

Each pair is counted in one list only, and a task gives out the number of links
of each vector and as few links as join its groups, never all pairs. Large
lists are cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.graphs import components, saved

COSINE = 0.93
#: The centroids are fitted on at most so many vectors, chosen by a hash of their id; every vector is indexed.
TRAINING_ROWS = 10_000
#: Inverted lists: one for so many vectors, within these bounds, and how many of them each vector searches.
LIST_VECTORS, LISTS, PROBES = 5000, (32, 1024), 8
SUBSPACES, CODES = 16, 32
#: Vectors in one block of a large list.
BLOCK = 4000


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """At most ``k`` centroids, starting from points spread evenly over the given order."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest(points, centres, 1)[:, 0]
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    distances = np.square(centres).sum(axis=1) - 2 * points @ centres.T
    return np.argsort(distances, axis=1, kind="stable")[:, :n]


@dataclass
class Quantizer:
    """Coarse centroids and the codebook of each subspace of the residuals."""

    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Quantizer:
        coarse = k_means(units, lists)
        left = units - coarse[nearest(units, coarse, 1)[:, 0]]
        return cls(coarse, [k_means(part, CODES) for part in np.array_split(left, min(SUBSPACES, units.shape[1]), axis=1)])

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by subspace, and how far each vector is from what its code stands for."""
        left = units - self.coarse[lists]
        parts = np.array_split(left, len(self.books), axis=1)
        codes = np.stack([nearest(part, book, 1)[:, 0] for part, book in zip(parts, self.books)], axis=1)
        errors = sum(np.square(part - book[codes[:, i]]).sum(axis=1) for i, (part, book) in enumerate(zip(parts, self.books)))
        return codes, np.sqrt(errors)

    def similarities(self, queries: np.ndarray, lists: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Products of exact queries with coded vectors, by tables of each query's products with all code words."""
        out = (queries @ self.coarse.T)[:, lists]
        for i, (part, book) in enumerate(zip(np.array_split(queries, len(self.books), axis=1), self.books)):
            out += (part @ book.T)[:, codes[:, i]]
        return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; dividing by the largest component first keeps very long and very short ones exact."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def links_between(model: Quantizer, rows: list[tuple], cosine: float, chunk: int = 256) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links that this pair of blocks has to count: per row their number, and enough of them to join all groups.

    A row is (list, side, id, home, probes, vector). Rows of one block compare with each other, those of two blocks only
    across.
    """
    here = rows[0][0]
    side, ids, home = (np.array([r[i] for r in rows]) for i in (1, 2, 3))
    units = unit(np.array([r[5] for r in rows], float))
    visits = np.zeros((len(rows), len(model.coarse)), bool)
    for i, r in enumerate(rows):
        visits[i, r[4]] = True
    stored = np.flatnonzero(home == here)
    counts, group, found = np.zeros(len(rows), np.int64), np.arange(len(rows)), []
    if not len(stored):
        return counts, found
    codes, errors = model.encode(units[stored], home[stored])
    for start in range(0, len(rows), chunk):
        q = np.arange(start, min(start + chunk, len(rows)))
        possible = model.similarities(units[q], home[stored], codes) + errors >= cosine - 1e-9
        possible &= ids[q][:, None] != ids[stored]
        if side.any():
            possible &= side[q][:, None] != side[stored]
        at_home = home[q] == here
        # pairs of this list count once; a visitor's pair counts where the smaller list is, if both lists would find it
        possible &= np.where(at_home[:, None], q[:, None] < stored, ~visits[stored][:, home[q]].T | (here < home[q])[:, None])
        a, b = np.nonzero(possible)
        a, b = q[a], stored[b]
        exact = np.concatenate([np.einsum("ij,ij->i", units[a[i : i + 65536]], units[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
        a, b = a[exact >= cosine], b[exact >= cosine]
        counts += np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
        while len(open_ := np.flatnonzero(group[a] != group[b])):
            x, y = a[open_[0]], b[open_[0]]
            group[group == group[y]] = group[x]
            found.append((int(ids[x]), int(ids[y])))
            a, b = a[open_], b[open_]
    return counts, found


def fit_quantizers(usable: DataFrame, lists: int | None) -> dict[int, Quantizer]:
    """One model for each number of dimensions, fitted on a bounded sample and at least one vector of each."""
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.first("vector").alias("vector")).collect()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("vector").toArrow().column("vector").to_pylist()
    models = {}
    for row in sizes:
        wanted = lists or int(np.clip(row.n // LIST_VECTORS, *LISTS))
        models[row["size"]] = Quantizer.fit(unit(np.array([v for v in sample if len(v) == row["size"]] or [row.vector])), wanted)
    return models


def similar_vectors(embeddings: DataFrame, cosine: float = COSINE, block: int = BLOCK, lists: int | None = None, probes: int = PROBES) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors of equal label link from a cosine of ``cosine`` on.
    ``component_id`` is the smallest id that links lead to; only that vector is ``kept``. Vectors that are null, empty, zero
    or hold null or non-finite numbers, or that have no label or id, link with nothing; others link with those of their own
    number of dimensions. Rows that share an id do not link with each other; other columns are ignored.

    Each vector searches ``probes`` of the ``lists`` inverted lists, whose number grows with the table by default. With as
    many probes as lists, the result is exact.
    """
    everything = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = everything.where("vec_id is not null and label is not null").where(F.coalesce(sound, F.lit(False)))
    models = fit_quantizers(usable, lists)
    if not models:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in pc.unique(sizes).to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                near = nearest(unit(vectors), models[size].coarse, probes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(near[:, 0], pa.int32()), pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))],
                    ["vec_id", "label", "vector", "home", "probes"],
                )

    placed = usable.mapInArrow(place, "vec_id long, label string, vector array<double>, home int, probes array<int>")
    visits = saved(placed, "vectors").select("*", F.size("vector").alias("size"), F.explode("probes").alias("list"))
    blocks = visits.groupBy("size", "label", "list").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = visits.join(blocks, ["size", "label", "list"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["size", "label", "list", "i", "j"]
    dealt = dealt.select(
        "size", "label", "list", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"), "vec_id", "home", "probes", "vector",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (size, _, here, _, _), pair in groupby(rows, key=itemgetter(0, 1, 2, 3, 4)):
            members = [(here, *row[5:]) for row in pair]
            counts, found = links_between(models[size], members, cosine)
            some = np.flatnonzero(counts)
            a = [members[i][2] for i in some] + [x for x, _ in found]
            b = [None] * len(some) + [y for _, y in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([*counts[some], *[0] * len(found)], pa.int64())], ["a", "b", "n"]
            )

    links = saved(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, n long"), "vectors")
    counts = links.where("b is null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = components(links.where("b is not null").select("a", "b")).select(F.col("node").alias("vec_id"), "root")
    joined = everything.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    root = F.coalesce("root", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), root.alias("component_id"), F.coalesce(root == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return similar_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))

"""Quality classifier: regularised quadratic discriminant analysis.

Each text is described by a dozen statistics, transformed so that each class is
close to a normal distribution. Every class gets its own mean and a covariance
shrunk towards a diagonal one. A text's score is the probability that follows
from the difference of its log densities under the two classes, which are
Mahalanobis distances worked out with the classes' Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.texts import keyed_texts, read_documents, slices

#: At most so many labelled documents, chosen by a hash of their id, are used to fit the classes.
TRAINING_ROWS = 20_000
#: Weight of the diagonal target in each class covariance.
SHRINKAGE = 0.1
#: Documents with at least this score count as good.
GOOD_SCORE = 0.7

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&<>~^=_@\\{}[]"
BARS = b"|/"
STOPS = b".,;:?"
SHOUTS = b"!"
STATISTICS = 12


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a text: logarithms of sizes and square roots of rates."""
    words = text.split()
    n, size = len(words), len(text)
    per_word, per_byte = 1 / (n + 1), 1 / (size + 1)
    count = lambda marks: size - len(text.translate(None, marks))
    lines = text.count(b"\n") + 1
    return [
        np.log1p(n),
        np.log1p(size * per_word),
        np.sqrt(count(UPPER) * per_byte),
        np.sqrt(count(DIGITS) * per_byte),
        np.sqrt(count(SYMBOLS) * per_word),
        np.sqrt(count(BARS) * per_word),
        np.sqrt(count(STOPS) * per_word),
        np.sqrt(count(SHOUTS) * per_word),
        np.sqrt(sum(map(eq, words, words[1:])) * per_word),
        np.log1p(len(set(words))) - np.log1p(n),
        np.log1p(n / lines),
        np.sqrt(text.count(b".\n") / lines),
    ]


@dataclass
class ClassDensity:
    """A normal density: weight in logarithms, mean and the inverse Cholesky factor of the covariance."""

    log_weight: float
    mean: np.ndarray
    whiten: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, share: float, scale: np.ndarray, shrinkage: float) -> ClassDensity:
        """``scale``: variances over all classes, which the covariance is shrunk towards."""
        mean = rows.mean(axis=0)
        centred = rows - mean
        covariance = (1 - shrinkage) * centred.T @ centred / len(rows) + shrinkage * np.diag(scale)
        factor = np.linalg.cholesky(covariance)
        return cls(float(np.log(share) - np.log(np.diag(factor)).sum()), mean, np.linalg.inv(factor))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.log_weight - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


@dataclass
class QualityModel:
    """Densities of bad and good documents. Where examples of a class are missing, all texts get the score ``always``."""

    bad: ClassDensity | None = None
    good: ClassDensity | None = None
    always: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.bad is None or self.good is None:
            return np.full(len(rows), self.always)
        difference = self.good.log_density(rows) - self.bad.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit_model(rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit both classes. Without bad examples every text counts as good; with bad ones alone, the score is near 0."""
    if not 0 < labels.sum() < len(labels):
        return QualityModel(always=float((labels.sum() + 1) / (len(labels) + 1)))
    scale = np.maximum(rows.var(axis=0), 1e-4)
    return QualityModel(*(ClassDensity.fit(rows[labels == k], float(np.mean(labels == k)), scale, shrinkage) for k in (0, 1)))


def held_out(id_column: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training to measure accuracy: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> QualityModel:
    """Fit the model on at most ``limit`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are left out. The chosen ids are
    broadcast, their number being bounded by ``limit``.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    known = known.where("doc_id is not null and quality in (0, 1)").where(~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)
    texts = keyed_texts(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [statistics(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("quality")], ["stats", "quality"])

    table = texts.select("text", "quality").mapInArrow(describe, "stats array<double>, quality int").toArrow()
    rows = np.array(table.column("stats").to_pylist(), float).reshape(-1, STATISTICS)
    return fit_model(rows, table.column("quality").to_numpy())


def score_texts(model: QualityModel, texts: list[bytes]) -> np.ndarray:
    return model.score(np.array([statistics(text) for text in texts], float).reshape(-1, STATISTICS))


def score_documents(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1.

    Null texts are scored as empty ones; rows with a null or repeated id are scored like any other; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = score_texts(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = GOOD_SCORE) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns as they are.

    Null and empty texts are scored as empty ones; repeated rows all stay or all go. Only texts pass through Python.
    """
    model = train(docs, labels)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slices([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([score_texts(model, [text.encode() for text in batch.column("text").to_pylist()]) for batch in batches] or [np.zeros(0)]))

    return docs.where(score(F.coalesce(F.col("text").cast("string"), F.lit(""))) >= threshold)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = read_documents(spark, tables)
    scored = score_documents(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))

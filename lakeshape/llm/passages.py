"""Repeated passages: every stretch of bytes that also stands earlier in the corpus, in the same text or another.

Sorting all suffixes of a corpus moves many times its size, so suffixes are
compared the way difference-cover sorting does it, by names of a sample:

1. Sample: of the short strings in each window of ``length`` bytes the one with the smallest hash is an anchor. The choice
   depends on the window's bytes alone, so any two equal windows have their anchor at the same place, which is what a
   difference cover is for. About one position in thirty is an anchor.
2. Names: all windows with one anchor form a run, named by the anchor and the bytes that the run covers. Runs are sorted by
   name. A run whose neighbour before it has the same name repeats it whole.
3. Remaining suffixes: where runs share an anchor but not their name, as at the edges of a passage, their windows get names
   of their own and are sorted the same way.
4. A window equal to the one before it in this order, which starts earlier in the corpus, is a repeat.

Names hold 128 bits. Equal names inside one batch are settled before anything is moved, so a passage that stands in
every document costs one row per batch and not one per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.graphs import saved
from lakeshape.llm.texts import free_name, keyed_texts, read_documents, slices

LENGTH = 100
#: Bytes of an anchor, a multiple of eight.
ANCHOR = 48
#: Texts are worked on in stretches of so many bytes, which overlap by a window. Workers hold several numbers for each byte of one.
STRETCH = 1 << 20
#: Bytes of text, or of compressed text, whose rows are made at once.
SLICE = 2 << 20
RUNS = "anchor long, name long, doc_id long, start long, windows long, settled boolean"
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""
    base = 0xD6E8FEB86659FD93
    return tuple(np.cumprod(np.full(STRETCH + 1, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class Stretch:
    """Part of a text, with names for any strings in it."""

    def __init__(self, text: bytes):
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))  # the eight bytes from each position on
        self.grams = mixed(words)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.grams * powers()[0][: len(words)])])

    def names(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Names of the strings of at least eight bytes at ``starts``."""
        return mixed((self.sums[starts + lengths - 7] - self.sums[starts]) * powers()[1][starts])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hashes, names, first windows and numbers of windows of all runs."""
        hashes = np.zeros(len(self.grams) - ANCHOR + 8, np.uint64)
        for i in range(0, ANCHOR, 8):
            hashes += self.grams[i : i + len(hashes)] * np.uint64(2 * i + 1)
        hashes = mixed(hashes)
        width = length - ANCHOR + 1
        low = np.uint64(STRETCH * 2 - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)  # the first one wins a tie
        windows, span = len(least) - width + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        at = (np.minimum(least[:windows], least[width - span : width - span + windows]) & low).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        counts = np.diff(np.concatenate([starts, [windows]]))
        return hashes[at[starts]], self.names(starts, counts + length - 1), starts, counts


def stretches(text: bytes, length: int) -> Iterator[tuple[int, Stretch]]:
    for start in range(0, len(text) - length + 1, STRETCH - length + 1):
        yield start, Stretch(text[start : start + STRETCH])


def settle(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Runs (anchor, name, document, start, windows) of a batch; all but the first of a name are settled repeats.

    Settled runs that follow each other are joined, and get their document as anchor so that they spread evenly.
    """
    anchor, name, doc, start, windows = (np.concatenate(c) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 5
    anchor, name = anchor.astype(np.int64), name.astype(np.int64)
    order = np.lexsort((start, doc, name, anchor))
    again = np.zeros(len(order), bool)
    again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (name[order[1:]] == name[order[:-1]])
    doubt = np.zeros(len(order), bool)  # the same place twice: a repeated row, not a repeated text
    doubt[order[1:]] = (doc[order[1:]] == doc[order[:-1]]) & (start[order[1:]] == start[order[:-1]])
    again &= ~doubt
    d, s, w = doc[again], start[again], windows[again]
    first = np.flatnonzero(np.concatenate([[True], (d[1:] != d[:-1]) | (s[1:] != s[:-1] + w[:-1])])[: len(d)])
    joined = np.add.reduceat(w, first) if len(first) else w
    new = ~again & ~doubt
    columns = [
        np.concatenate([anchor[new], d[first]]), np.concatenate([name[new], np.zeros(len(first), np.int64)]),
        np.concatenate([doc[new], d[first]]), np.concatenate([start[new], s[first]]), np.concatenate([windows[new], joined]),
        np.concatenate([np.zeros(new.sum(), bool), np.ones(len(first), bool)]),
    ]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), [c.split()[0] for c in RUNS.split(", ")])


def sample_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for offset, stretch in stretches(text, length):
                    anchors, names, starts, counts = stretch.runs(length)
                    rows.append((anchors, names, np.full(len(starts), doc), starts + offset, counts))
            yield settle(rows)

    return texts.mapInArrow(run, RUNS)


def compare_neighbours(runs: DataFrame) -> DataFrame:
    """Sort runs by name and compare each with the one before: ``doc_id, start, windows, anchor``.

    The anchor is null for repeats. It is given for the first run of every name whose anchor has other names too; nothing
    is returned for the rest, which is unlike any other text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = first = waiting = None  # the last row's anchor and name; where its name stood first; a first run still alone
        for batch in batches:
            settled = batch.column("settled").to_numpy(zero_copy_only=False)
            anchor, name, doc, start, windows = (batch.column(i).to_numpy()[~settled] for i in range(5))
            out = [(*(batch.column(i).to_numpy()[settled] for i in (2, 3, 4)), np.zeros(settled.sum(), np.int64), settled[settled])]
            if len(anchor):
                before = last or (~anchor[0], 0)
                same_anchor = anchor == np.concatenate([[before[0]], anchor[:-1]])
                new = ~(same_anchor & (name == np.concatenate([[before[1]], name[:-1]])))
                heads = np.flatnonzero(new)
                head = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
                first_doc = np.where(head >= 0, doc[head], first[0] if first else 0)
                first_start = np.where(head >= 0, start[head], first[1] if first else 0)
                again = ~new & ((doc != first_doc) | (start != first_start))
                out.append((doc[again], start[again], windows[again], anchor[again], again[again]))
                if len(heads):
                    follows = same_anchor[heads]
                    shared = follows | np.concatenate([follows[1:], [False]])
                    if waiting and follows[0]:
                        out.append(waiting)
                    pick = heads[shared]
                    out.append((doc[pick], start[pick], windows[pick], anchor[pick], np.zeros(len(pick), bool)))
                    end = heads[-1:]
                    waiting = None if shared[-1] else (doc[end], start[end], windows[end], anchor[end], np.zeros(1, bool))
                last, first = (anchor[-1], name[-1]), (first_doc[-1], first_start[-1])
            doc, start, windows, anchor, repeat = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(start), pa.array(windows), pa.array(anchor, mask=repeat)], ["doc_id", "start", "windows", "anchor"]
            )

    ordered = runs.repartition("anchor").sortWithinPartitions("anchor", "name", "doc_id", "start")
    return ordered.mapInArrow(run, "doc_id long, start long, windows long, anchor long")


def packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, to be moved between tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            small = [zstandard.compress(text, 3) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(small, pa.binary())], ["doc_id", "text"])

    return texts.mapInArrow(run, "doc_id long, text binary")


def remaining_windows(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The single windows of the given runs, named on their own."""
    of_doc = runs.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            rows = []
            for doc, text, starts, counts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "starts", "counts"))):
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts)])
                for offset, stretch in stretches(zstandard.decompress(text), length):
                    inside = at[(at >= offset) & (at < offset + STRETCH - length + 1)] - offset
                    names = stretch.names(inside, length)
                    tails = stretch.names(inside + length // 2, length - length // 2)
                    rows.append((names, tails, np.full(len(inside), doc), inside + offset, np.ones(len(inside), np.int64)))
            yield settle(rows)

    return packed(texts).join(of_doc, "doc_id").select("doc_id", "text", "starts", "counts").mapInArrow(run, RUNS)


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document the windows that also start earlier, as parallel arrays ``starts`` and ``counts`` of runs."""
    compared = saved(compare_neighbours(sample_runs(texts, length)), "passages")
    others = compare_neighbours(remaining_windows(texts, compared.where("anchor is not null"), length))
    repeats = compared.where("anchor is null").union(saved(others.where("anchor is null"), "passages"))
    return repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"))


def covered(size: int, starts: list[int] | None, counts: list[int] | None, length: int) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes the given windows cover."""
    edges = np.zeros(size + 1, np.int64)
    if starts:
        begin = np.array(starts)
        np.add.at(edges, np.minimum(begin, size), 1)
        np.add.at(edges, np.minimum(begin + np.array(counts) + length - 1, size), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_column: str = "text") -> DataFrame:
    """The documents without the bytes of strings of ``length`` bytes that also start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before in the same text. Strings are judged on the texts as
    given, not on what is left. Characters cut in two are dropped whole. Other columns stay as they are; null texts stay
    null; rows without an id are never changed; a row repeated whole counts as one document, so copies under one id stay.
    """
    texts = keyed_texts(docs.where("doc_id is not null"), "doc_id", text_column)
    own, key = free_name(docs, "repeats"), free_name(docs, "key")
    found = repeated_windows(texts, length).select(F.struct("starts", "counts").alias(own), F.col("doc_id").alias(key))
    joined = docs.join(found, F.col("doc_id") == F.col(key), "left").select(*docs.columns, own)
    at = docs.columns.index(text_column)

    def left(text: str | None, repeats: dict[str, list[int]] | None) -> str | None:
        if text is None or repeats is None:
            return text
        data = np.frombuffer(text.encode(), np.uint8)
        return data[~covered(len(data), repeats["starts"], repeats["counts"], length)].tobytes().decode(errors="ignore")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at, SLICE):
            *columns, repeats = batch.columns
            columns[at] = pa.array(map(left, columns[at].to_pylist(), repeats.to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return joined.mapInArrow(run, docs.schema)


def repeat_report(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of what :func:`remove_repeats` would cut.

    Null texts are empty; rows without an id are left out; other columns are ignored.
    """
    texts = keyed_texts(docs, id_column, text_column).where("doc_id is not null")
    joined = packed(texts).join(repeated_windows(texts, length), "doc_id", "left").select("doc_id", "text", "starts", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE):
            rows = []
            for text, starts, counts in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "counts"))):
                data = np.frombuffer(zstandard.decompress(text), np.uint8)
                gone = covered(len(data), starts, counts, length)
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                rows.append((len(data), int(gone.sum()), int(spans), hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            made = map(pa.array, zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats earlier text."""
    return repeat_report(read_documents(spark, tables))

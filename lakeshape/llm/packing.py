"""Packing documents into training sequences of several lengths.

Every document is routed to the shortest context window that holds it (longer
ones first give full windows of the largest size). Windows are packed from the
longest document down; the gap that a document leaves is filled from the
shorter tiers, and where none fits, a document is cut to fill it. So windows
come out full, and only what a task has left at its end needs padding. Windows
of one size are then dealt into step groups of equal token counts.

Each task packs its own documents as they stream by, without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.texts import WordCache, WordEncoder, kept, keyed_texts, load_tokenizer, read_documents, slices, tokenizer_file

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 65536
END_OF_DOCUMENT = 1
#: Bytes of text encoded at once, and bytes of words kept with their ids; in memory, both take several times as much.
SLICE, KNOWN_WORDS = 4 << 20, 8 << 20
#: A comma or full stop that ends a word is a token of its own.
CLOSING = re.compile(rb"(?<=[a-z])([,.])(?=[ \n])")
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"


class ByteLevelEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    The byte-level tokenizer starts a new word at a single space and around a single line break, so texts are split
    there and each distinct word is encoded once. Texts with other white space next to those places are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.encoder = WordEncoder(self.tokenizer, lower_case=False)
        self.words = WordCache(self._encode_words, KNOWN_WORDS)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.encoder.encode(texts)]

    def _encode_words(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word; None where neighbouring white space could change them."""
        texts = [w.decode() for w in words]
        texts = [t if t == "\n" else t[1:] if t[:1] == "\0" else " " + t for t in texts]
        safe = [t == "\n" or bool(t.lstrip(" ")) and not (t[t[0] == " "].isspace() or t[-1].isspace()) for t in texts]
        ids = iter(self._ids([t for t, ok in zip(texts, safe) if ok]))
        return [next(ids) if ok else None for ok in safe]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # \0 marks a word without a space before it; texts that hold \0 themselves are encoded whole
        split = [
            [] if b"\0" in t or not t else (b"\0" + CLOSING.sub(rb" \0\1", t).replace(b"\n", b" \n \0")).split(b" ") for t in texts
        ]
        self.words.learn(split)
        out: list[Any] = []
        for words in split:
            ids = list(map(self.words.__getitem__, words))
            out.append(b"".join(ids) if ids and None not in ids else None)
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, self._ids([texts[i].decode() for i in whole])):
            out[i] = ids
        return out


@kept
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return ByteLevelEncoder(path)


class WindowPacker:
    """Packs (length, start, document) pieces into windows; what fills no window waits for more documents."""

    def __init__(self, windows: tuple[int, ...], step_tokens: int, first_id: int):
        self.windows, self.step_tokens, self.first_id = windows, step_tokens, first_id
        self.sequences, self.steps = 0, 0
        self.open_steps: dict[int, tuple[int, int]] = {}  # window: step group, tokens still free in it
        self.waiting: list[tuple[int, int, Any]] = []

    def close(self, pieces: list[tuple[int, int, Any]], window: int) -> Iterator[tuple[Any, ...]]:
        """Number a packed window, put it into its step group and give out its pieces."""
        group, free = self.open_steps.get(window, (0, 0))
        if free < window:
            group, free = self.steps, self.step_tokens
            self.steps += 1
        self.open_steps[window] = group, free - window
        offset = 0
        for length, start, document in pieces:
            yield document, start, length, self.first_id + self.sequences, offset, window, self.first_id + group
            offset += length
        self.sequences += 1

    def pack(self, documents: list[tuple[int, Any]]) -> Iterator[tuple[Any, ...]]:
        """Pack documents given as (number of tokens, document)."""
        longest = self.windows[-1]
        pool = self.waiting
        for n, document in documents:
            whole = n - n % longest
            for start in range(0, whole, longest):
                yield from self.close([(longest, start, document)], longest)
            if n > whole:
                pool.append((n - whole, whole, document))
        order = lambda piece: piece[0]
        pool.sort(key=order)
        while pool:
            window_pieces = [pool.pop()]
            window = next(w for w in self.windows if w >= window_pieces[0][0])
            gap = window - window_pieces[0][0]
            while gap and pool:
                fits = bisect_right(pool, gap, key=order)
                length, start, document = pool.pop(fits - 1 if fits else -1)
                taken = min(gap, length)
                window_pieces.append((taken, start, document))
                if length > taken:
                    insort(pool, (length - taken, start + taken, document), key=order)
                gap -= taken
            if gap:
                self.waiting = window_pieces
                return
            yield from self.close(window_pieces, window)
        self.waiting = []

    def finish(self) -> Iterator[tuple[Any, ...]]:
        """The last window, which stays partly empty and is padded to the largest size."""
        if self.waiting:
            yield from self.close(self.waiting, self.windows[-1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    windows: tuple[int, ...] = WINDOWS,
    step_tokens: int = STEP_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents and their places in packed sequences.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence, ``window`` (the
    sequence's size) and ``step_group``. Null and empty texts consist of the end id alone; rows with a null or repeated
    id are packed as documents of their own; other columns are ignored.
    """
    if sorted(windows) != list(windows) or step_tokens < windows[-1]:
        raise ValueError("windows must ascend and a step must hold the largest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer_path)
        task = TaskContext.get()
        packer = WindowPacker(windows, step_tokens, (task.partitionId() if task else 0) << 33)
        end = np.array([end_id], "<u4").tobytes()

        def rows(packed: Iterator[tuple[Any, ...]]) -> pa.RecordBatch:
            made = [
                (doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset, window, group)
                for (doc_id, ids), start, length, sequence, offset, window, group in packed
            ]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*made)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), [c.split()[0] for c in PIECES.split(", ")])

        for batch in slices(batches, limit=SLICE):
            encoded = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            yield rows(packer.pack([(len(ids) // 4, (d, ids)) for d, ids in zip(batch.column("doc_id").to_pylist(), encoded)]))
        yield rows(packer.finish())

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, PIECES)


def packing_plan(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids in place of the ids."""
    pieces = pack_documents(docs, tokenizer_path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_group"
    )


def packed_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Packing plan of all documents for training windows of up to 2048 tokens."""
    return packing_plan(read_documents(spark, tables), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))

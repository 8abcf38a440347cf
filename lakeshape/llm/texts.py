"""Shared pieces of the text operators: reading texts in byte-balanced slices and caching work per word."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text held by one slice of a batch; a single longer text forms a slice of its own.
SLICE_BYTES = 8 << 20


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def keyed_texts(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """Only the id and the text's UTF-8 bytes, a null text being empty, and ``more`` columns if given."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"),
        *more,
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batches: Iterable[pa.RecordBatch], column: str | int = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text, however the lengths vary."""
    for batch in batches:
        start, held = 0, 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if i > start and held + n > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: For each function under :func:`kept`, what drops its result.
KEPT: list[Callable[[], None]] = []


def kept(make: Callable[..., Any]) -> Callable[..., Any]:
    """Keep the last result of ``make`` for all tasks of a Python worker, until :func:`forget_kept`."""
    cached = lru_cache(maxsize=1)(make)
    KEPT.append(cached.cache_clear)
    return cached


def forget_kept() -> None:
    """Free what earlier stages keep in this Python worker, as workers live on for later stages that need the memory."""
    for forget in KEPT:
        forget()


def load_tokenizer(path: str) -> Any:
    """A tokenizer as saved, without truncation and padding, running on the task's own thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_symbols() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return {b: chr(b if b in printable else next(hidden)) for b in range(0x100)}


class WordEncoder:
    """Token ids of many short texts.

    A word of Latin letters, with at most one space before it, is one unit of the tokenizers here, so it goes straight
    to the merge model, which takes half the time. All else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Any, lower_case: bool):
        self.tokenizer, self.lower_case, self.symbols = tokenizer, lower_case, byte_symbols()

    def _unit(self, text: str) -> str | None:
        word = text.lower() if self.lower_case else text
        letters = word[1:] if word[:1] == " " and not self.lower_case else word
        if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
            return word.encode().decode("latin-1").translate(self.symbols)
        return None

    def encode(self, texts: list[str]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        out: list[Any] = [None if (unit := self._unit(t)) is None else [token.id for token in tokenize(unit)] for t in texts]
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out


class WordCache(dict):
    """What ``compute`` makes of each word, worked out once for a batch of new words.

    The cache starts afresh when its words pass ``limit`` bytes, so memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[bytes]], Iterable[Any]], limit: int = 12 << 20):
        super().__init__()
        self.compute, self.limit, self.held = compute, limit, 0

    def learn(self, texts: list[list[bytes]]) -> None:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        new = [word for word in set(chain.from_iterable(texts)) if word not in self]
        self.held += sum(map(len, new))
        self.update(zip(new, self.compute(new)))

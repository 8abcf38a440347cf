"""Line-first cleaning: drop failing lines, then documents that lost too much.

Each line is judged alone: menus, decorated or shouted text, stuttering words,
web boilerplate, short scraps without closing punctuation, and lines that the
document already had. What is left is the cleaned text. A document goes when it
keeps too few of its words, or when the whole text is too short or repeats
itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.texts import keyed_texts, read_documents, slices

#: Documents under so many words are rejected.
MIN_WORDS = 10
#: Words in repeated five-word windows, as a percentage of all words, beyond which a document is rejected.
MAX_REPEATED_PERCENT = 20
#: A document must keep this share of its words after line cleaning.
MIN_KEPT_SHARE = 0.5

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a code point after its first
MENU_MARKS = re.compile("[|»›•·]")
DECORATION = re.compile("[#*$%&<>~^=_]")
CLOSING_MARKS = tuple(".!?…:;\"'”’)»。!?")
BOILERPLATE = re.compile(
    r"cookie policy|privacy policy|terms of (?:use|service)|all rights reserved|accept (?:all )?cookies|enable javascript"
    r"|sign (?:in|up) (?:to|for)|subscribe to|click here|read more|skip to content|share on (?:facebook|twitter)|lorem ipsum",
    re.IGNORECASE,
)


def failed_rule(line: str, words: list[str]) -> str | None:
    """The first rule that a line with these words breaks, or None."""
    n = len(words)
    if len(MENU_MARKS.findall(line)) * 4 > n + 4:
        return "menu"
    if len(DECORATION.findall(line)) * 2 > n + 4:
        return "decoration"
    if n >= 5 and line.isupper():
        return "shouting"
    if n >= 8 and (len(set(words)) * 3 < n or sum(map(eq, words, words[1:])) * 3 >= n):
        return "stutter"
    if n <= 20 and BOILERPLATE.search(line):
        return "boilerplate"
    if n <= 2 and not line.rstrip().endswith(CLOSING_MARKS):
        return "scrap"
    return None


@dataclass
class Judged:
    """What the rules find in one text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_removed_lines: int
    base_failed: bool
    kept: bool
    text: str


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def judge(text: bytes) -> Judged:
    """Measure a text, clean it line by line and decide whether it stays."""
    words = text.split()
    n = len(words)
    repeated = repeated_words(words)
    lines = text.decode().split("\n")
    seen: set[str] = set()
    left, kept_words, duplicates = [], 0, 0
    for line in lines:
        if not line.strip(" \t\v\f\r"):
            left.append(line)
            continue
        in_line = line.split()
        again = line in seen
        seen.add(line)
        duplicates += again
        if not again and failed_rule(line, in_line) is None:
            left.append(line)
            kept_words += len(in_line)
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    return Judged(
        n_words=n,
        word_chars=len(text.translate(None, WHITE_SPACE + CONTINUATION)),
        n_symbols=len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines=duplicates,
        n_repeat_words=repeated,
        n_removed_lines=len(lines) - len(left),
        base_failed=base_failed,
        kept=not base_failed and kept_words >= MIN_KEPT_SHARE * n,
        text="\n".join(left),
    )


REPORT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, base_failed boolean, kept boolean"
)


def _records(judged: list[Judged], names: list[str]) -> list[pa.Array]:
    kinds = {"base_failed": pa.bool_(), "kept": pa.bool_(), "text": pa.string()}
    return [pa.array([getattr(j, name) for j in judged], kinds.get(name, pa.int64())) for name in names]


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Words are runs without ASCII white space. Null and empty texts have no words and are rejected; rows with a null or
    repeated id are judged like any other; other columns are ignored.
    """
    names = [part.split()[0] for part in REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            judged = [judge(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_records(judged, names[1:])], names)

    return keyed_texts(docs, id_column, text_column).mapInArrow(run, REPORT)


def clean_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The kept documents with their cleaned text; all other columns and their order stay as they are.

    Null and empty texts have no words and are dropped; rows with a null or repeated id are cleaned like any other.
    """
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, at):
            judged = [judge((text or "").encode()) for text in batch.column(at).to_pylist()]
            columns = batch.columns
            columns[at] = _records(judged, ["text"])[0]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names).filter(_records(judged, ["kept"])[0])

    return docs.withColumn(text_column, F.col(text_column).cast("string")).mapInArrow(run, docs.schema)


def document_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the measures behind it."""
    return line_report(read_documents(spark, tables))

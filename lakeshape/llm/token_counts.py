"""Token counts: how many tokens each text costs, without keeping the tokens.

Texts reach the tokenizer in Arrow batches cut to an even number of bytes.
Long texts are split where splitting cannot change the tokens: this family of
tokenizers drops white space, so no token spans a space, tab or line break.
Equal pieces are encoded once, and only lengths are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeshape.llm.texts import WordCache, WordEncoder, keyed_texts, load_tokenizer, read_documents, slices, tokenizer_file

CONTEXT_TOKENS = 2048


@lru_cache(maxsize=1)
def token_lengths(path: str) -> WordCache:
    """Tokens per word, for all tasks of a Python worker."""
    encoder = WordEncoder(load_tokenizer(path), lower_case=True)
    return WordCache(lambda words: map(len, encoder.encode([w.decode() for w in words])))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = CONTEXT_TOKENS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Counts are those of encoding the whole text without added special tokens; special strings inside a text count as
    the tokenizer's default has it. The tokenizer must drop white space. Null and empty texts have 0 tokens; rows with
    a null or repeated id are kept as they come, and other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_lengths(tokenizer_path)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            pieces = [text.split() for text in texts]
            lengths.learn(pieces)
            counts = [sum(map(lengths.__getitem__, words)) for words in pieces]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array((n > limit for n in counts), pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return keyed_texts(docs, id_column, text_column).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to find those that outgrow a context window."""
    return count_tokens(read_documents(spark, tables), tokenizer_file("word_bpe_49k.json", tokenizer_dir))

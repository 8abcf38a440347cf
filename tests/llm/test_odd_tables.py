"""Operators and pipeline stages on empty tables, missing labels, clashing column names and unusual vectors."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from lakeshape.llm import line_quality, ngram_join, quality_classifier, vector_dedup
from lakeshape.llm.chat_format import format_examples, read_back

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture
def no_labels(spark, scratch_dir):
    spark.createDataFrame([], LABELS).write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    return scratch_dir


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages_on_no_documents(spark, no_labels, name, stage):
    empty = spark.createDataFrame([], DOCUMENTS)
    out = stage(spark, empty, no_labels)
    assert out.count() == 0
    if name != "packing":
        assert out.schema == empty.schema


def test_operators_on_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert line_quality.line_report(empty).count() == 0
    assert ngram_join.similar_groups(empty).count() == 0
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert read_back(format_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


@pytest.mark.parametrize("qualities, kept", [([], 3), ([1, 1], 3), ([0, 0], 0)])
def test_quality_without_labels_of_both_classes(spark, qualities, kept):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(qualities)), "doc_id long, quality int")
    assert quality_classifier.keep_good(docs, labels).count() == kept
    assert quality_classifier.score_documents(docs, quality_classifier.train(docs, labels)).where("score between 0 and 1").count() == 3


def test_pipeline_stages_leave_columns_with_their_own_names_alone(spark):
    names = ["_id", "id", "_row", "row", "_repeats", "repeats", "key", "given_id", "_given_id", "shared", "_shared", "component_id"]
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{text} {i}" if i else text, len(text), *[f"{name}{i}" for name in names]) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert one.schema == docs.schema and [tuple(r) for r in one.collect()] == rows[:1]
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert cut.schema == docs.schema and sorted(r[3:] for r in cut.collect()) == [r[3:] for r in rows]


def test_line_report_against_regular_expressions(spark):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    texts = ["a b c d e " * 4, "ein Satz\n\n ein Satz\nein Satz\x0b", "x\x1cy z é&é|", "", None, "one two three four five six seven eight nine ten #*$%&|<>", "w " * 30 + "\nlast line of this text"]
    expected = {}
    for i, text in enumerate(texts):
        text = text or ""
        words = word.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = len({k + j for k, window in enumerate(windows) if times[window] > 1 for j in range(5)})
        lines = [line for line in text.split("\n") if word.search(line)]
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_quality.line_report(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == expected
    assert not any(r.kept and r.base_failed for r in found)


def test_vectors_of_any_length_and_scale_link(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 16))
    vectors = [(centres[i % 5] + rng.normal(scale=0.25, size=16)) * 10.0 ** rng.choice([0, 200, -200]) for i in range(120)]
    vectors += [np.array(v) for v in ([1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [3.0], [4.0], [-1.0])]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.similar_vectors(table, block=40, lists=6, probes=6).collect()}
    units = [v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for v in vectors]
    near = {i: [j for j, w in enumerate(units) if j != i and len(w) == len(v) and v @ w >= 0.93] for i, v in enumerate(units)}
    root = {i: i for i in near}
    for _ in near:
        root = {i: min([root[i], *(root[j] for j in near[i])]) for i in near}
    assert found == {i: (len(near[i]), root[i], root[i] == i) for i in near}
    assert found[121][1] == 120 and found[124][1] == 123 and found[125][0] == 0

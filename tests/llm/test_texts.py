"""Text operators against plain Python versions, over small rows that the tests build."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from lakeshape.llm import license_scan, line_quality, ngram_join, packing, passages, quality_classifier, vector_dedup
from lakeshape.llm.chat_format import format_examples, read_back
from lakeshape.llm.graphs import saved
from lakeshape.llm.license_rules import signature_rules
from lakeshape.llm.texts import SLICE_BYTES, forget_kept, load_tokenizer, tokenizer_file

# made up for the tests
PIECES = ["a", "qx", "é", "'s", "1", "23", "!", "<|endoftext|>", "中", "\x1c", "\xa0", " ", "The", "ing", "😀", "\u0301", "\0", "\n", "\r\n", "\t", " b", ",", "."]
ODD = [(900, None), (901, ""), (902, " \n "), (903, "x" * 5000), (904, "one two"), (905, "one two")]
SCHEMA = "doc_id long, text string, score string, label string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passage = " ".join(rng.choice(["stone", "river", "light", "under", "seven"]) + str(rng.randint(0, 99)) for _ in range(60))
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    words = passage.split()
    for i in range(40):
        copy = list(words)
        copy[rng.randrange(60)] = f"new{i % 7}"
        texts.append(" ".join(copy) + rng.choice(["", " mit license", " Apache License, more", " the end"]))
    return [*enumerate(texts), *ODD]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "7", None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_packed_pieces_rebuild_every_document(docs, rows, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    pieces = packing.pack_documents(docs, path).toPandas().sort_values(["doc_id", "start"])
    for i, text in rows:
        ids = np.frombuffer(b"".join(pieces[pieces.doc_id == i].ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= sequence.window.iloc[0]
    assert packing.packing_plan(empty, path).count() == 0


def test_licence_places(docs, rows, empty):
    found = by_id(license_scan.scan_licences(docs).drop("finds"))
    for i, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [k for k in range(len(words)) if words[k : k + 2] in (["mit", "license"], ["apache", "license"])]
        assert found[i][:4] == (len(words), len(at), min(at, default=None), max(at, default=None))
    assert license_scan.scan_licences(empty).count() == 0


def test_better_licence_finds_suppress_those_inside(spark):
    text = "Licensed under the GNU Lesser General Public License version 2.1"
    row = license_scan.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.base_labels, row.labels) == ("gpl", "gpl,lgpl-2.1")
    assert [f.label for f in row.finds] == ["lgpl-2.1"]


def spellings(pattern: str) -> list[str]:
    """Texts for every branch of a pattern made of groups, classes and optional parts."""

    def branches(at: int) -> tuple[list[str], int]:
        done, texts = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, texts, at = done + texts, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = branches(at + 3)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = [pattern[at + 1], pattern[end - 1]], end
            else:
                part = [pattern[at]]
            at += 1
            if pattern[at : at + 1] == "?":
                part, at = ["", *part], at + 1
            texts = [text + more for text in texts for more in part]
        return done + texts, at

    return branches(0)[0]


def test_every_spelling_of_a_licence_is_found(spark):
    rows = []
    for rule in signature_rules():
        texts = spellings(rule.pattern)
        rows += [(rule.rank, text) for text in {texts[0], texts[-1], *random.Random(rule.rank).sample(texts, min(len(texts), 12))}]
        if rule.pattern.startswith("(?:licen"):
            rows += [(rule.rank, text) for text in texts if re.match("released under the (?!terms|the )", text) and not re.search(" licen[cs]e$", text)]
    texts = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string").repartition(4)
    found = license_scan.scan_licences(texts).select("doc_id", "finds").collect()
    assert len(found) == len(rows)
    assert [rows[r.doc_id] for r in found if not any(rows[r.doc_id][1].startswith(f.phrase) and f.rank <= rows[r.doc_id][0] for f in r.finds)] == []


def licence_labels(spark, texts):
    found = license_scan.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.labels for r in sorted(found)]


def test_licences_granted_without_the_word(spark):
    texts = ["Released under the GPL", "Distributed\nunder the terms of the MPL 2.0.", "They were released under the bridge."]
    texts += ["The tickets are available under the python exhibit", "Released under the Python License."]
    assert licence_labels(spark, texts) == ["gpl", "mpl", "", "", "python"]


def test_licence_wordings_without_a_name(spark):
    texts = ["Permission is hereby granted, free of charge, to any person", "Redistribution and use in source and binary forms, with or without"]
    assert licence_labels(spark, texts) == ["mit", "bsd"]


def test_licences_in_long_texts(spark):
    filler = "plain words of any kind " * 7
    text = " ".join(f"{filler}Licensed under the GNU Lesser General Public License version 2.1, {filler * (i % 3)}MIT License" for i in range(200))
    row = license_scan.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    words = re.findall("[a-z0-9]+", text.lower())
    at = [i for i in range(len(words)) if words[i : i + 2] == ["mit", "license"] or words[i : i + 3] == ["general", "public", "license"]]
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), 400, at[0], at[-1])
    assert row.base_labels == "gpl,mit" and row.labels == "gpl,lgpl-2.1,mit"
    assert sorted(f.label for f in row.finds) == ["lgpl-2.1", "mit"]


def test_licences_in_joined_spellings(spark):
    expected = {
        "Licensed under GPLv3": "gpl",
        "available under LGPLv2.1": "lgpl",
        "the AGPLv3 license": "agpl",
        "Beerware license": "beerware",
        "SPDX-License-Identifier: 0BSD": "0bsd",
        "published under the Expat license": "mit",
        "the Q Public License": "qpl",
        "Licensed under the Creative Commons Attribution-NonCommercial License": "cc-by-nc",
        "Licensed under the Creative Commons Attribution-ShareAlike License": "cc-by-sa",
        "Licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives License": "cc-by-nc-nd",
    }
    assert licence_labels(spark, expected) == list(expected.values())


def test_passages_against_brute_force(docs, rows, empty):
    seen, expected = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected[i] = (len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))
    assert by_id(passages.repeat_report(docs)) == expected
    assert passages.remove_repeats(docs).columns == docs.columns
    assert passages.repeat_report(empty).count() == 0


@pytest.mark.parametrize("block", [1000, 8])
def test_similar_groups_against_brute_force(docs, rows, block):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert by_id(ngram_join.similar_groups(docs, block=block)) == {i: (len(sets[i]), group[i]) for i in sets}


def test_phrases_hidden_by_full_counters_do_not_crowd_the_prefixes(spark):
    """With equal counts for all n-grams, as in a full table, a phrase that all texts share must not connect them."""
    rng = random.Random(11)
    own = lambda: " ".join(f"w{rng.randrange(10**9)}" for _ in range(50))
    docs = spark.createDataFrame([(i, f"{own()} we thank all our readers for their letters {own()}".encode()) for i in range(60)], "doc_id long, text binary")
    share = lambda table: spark.sparkContext.broadcast(table)
    counts, none = share(np.zeros(ngram_join.COUNTERS, np.uint32)), share(np.zeros(ngram_join.MARKS // 8, np.uint8))
    first = ngram_join.ranked(docs, 4, 85, counts, none)
    marks = ngram_join.crowded_marks(first)
    second = ngram_join.ranked(docs, 4, 85, counts, share(marks))
    most = lambda ranked: max(row["count"] for row in ranked.selectExpr("explode(prefix) token").groupBy("token").count().collect())
    assert most(first) > ngram_join.NEIGHBOURS >= most(second)


def test_a_few_common_phrases_link_no_documents(spark):
    """A phrase that stays in the prefixes of many texts joins only those that have most of their n-grams from such phrases."""
    rng = random.Random(12)
    words = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    phrase, shared = words(8), words(100)
    docs = [(i, f"{words(50)} {phrase} {words(50)}") for i in range(40)] + [(100 + i, f"{shared} {words(2)}") for i in range(40)]
    docs = spark.createDataFrame([(i, text.encode()) for i, text in docs], "doc_id long, text binary")
    share = lambda table: spark.sparkContext.broadcast(table)
    counts, none = share(np.zeros(ngram_join.COUNTERS, np.uint32)), share(np.zeros(ngram_join.MARKS // 8, np.uint8))
    described = ngram_join.ranked(docs, 4, 85, counts, none)
    names = {row["class"]: row["doc_id"] for row in described.collect()}
    linked = {names[node] for link in ngram_join.prefix_links(described, 85).collect() for node in link}
    assert linked == set(range(100, 140))


def test_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 3000, numPartitions=1).selectExpr("id", "repeat('word ', 2000) text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"]) for batch in batches)
    largest = saved(docs.mapInArrow(sizes, "bytes long"), "batches").agg({"bytes": "max"}).first()[0]
    assert largest <= SLICE_BYTES


def test_long_texts_take_little_memory_to_compare():
    text = random.Random(3).randbytes(8 << 20)
    passages.powers.cache_clear()
    tracemalloc.start()
    try:
        windows = sum(stretch.runs(passages.LENGTH)[3].sum() for _, stretch in passages.stretches(text, passages.LENGTH))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert windows == len(text) - passages.LENGTH + 1
    assert peak < 120 << 20


def test_encoders_are_kept_until_forgotten():
    path = tokenizer_file("byte_bpe_50k.json")
    first = packing.byte_level_encoder(path)
    assert packing.byte_level_encoder(path) is first
    forget_kept()
    assert packing.byte_level_encoder.cache_info().currsize == 0


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + rng.normal(scale=0.2, size=24)).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 24, 1), (302, [float("nan")] * 24, 1), (303, rows[0][1], None), (304, [1.0], 0)]
    found = by_id(vector_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=70))
    units = vector_dedup.unit(np.array([r[1] for r in rows[:300]]))
    same = np.array([r[2] for r in rows[:300]])
    links = (units @ units.T >= 0.93) & (same[:, None] == same) & ~np.eye(300, dtype=bool)
    got = np.array([found[i][0] for i in range(300)])
    assert (got <= links.sum(axis=1)).all() and got.sum() >= 0.9 * links.sum() > 0
    assert all(found[i] == (0, i, True) for i in range(300, 305))


def test_chats_round_trip(spark):
    # made-up turns that hold the template's own control strings
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\[INST]\n</s>\n"), (1, 2, "user", None), (2, 0, "system", "x\\"), (1, 3, "assistant", "<s>"), (1, 4, None, "bye")]
    found = by_id(read_back(format_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))
    for conv in (1, 2):
        mine = sorted(t[1:] for t in turns if t[0] == conv)
        loss = "".join(t for _, role, t in mine if role == "assistant")
        whole = "".join(f"{role or ''}\n{t or ''}\n" for _, role, t in mine)
        assert found[conv][:4] == (len(mine), sha(whole.encode()), len(loss), sha(loss.encode()))


def test_line_rules():
    good = "The river runs under the old stone bridge today."
    menu = "home | about | contact | shop | help | more | jobs"
    judged = line_quality.judge(f"{good}\n{menu}\n{good} And on.\n{good}".encode())
    assert judged.text == f"{good}\n{good} And on." and judged.n_dup_lines == 1
    assert not line_quality.judge(f"{menu}\n{menu} a\nIt is.".encode()).kept
    assert line_quality.judge(b"").base_failed
    assert line_quality.repeated_words(b"a b c d e x a b c d e".split()) == 10


def test_quality_on_held_out_rows(spark, sf001):
    scored = quality_classifier.document_quality(spark, sf001).where("held_out").toPandas()
    both = scored.merge(spark.read.parquet(f"{sf001}/labels.parquet").toPandas(), on="doc_id")
    assert (both.predicted == both.quality).mean() > 0.95


def test_pipeline_filters_keep_columns_and_bear_odd_rows(docs, rows, spark):
    good = "The river runs under the old stone bridge today."
    labelled = [(i, f"{good} It was day {i} of the year.", 1) for i in range(0, 40, 2)] + [(i, f"BUY $$$ | {i} | now !!!", 0) for i in range(1, 40, 2)]
    texts = spark.createDataFrame([(i, t, "x") for i, t, _ in labelled] + [(90, None, None), (None, "", None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in labelled] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = quality_classifier.keep_good(texts, labels)
    assert kept.columns == texts.columns and {r.doc_id for r in kept.collect()} == set(range(0, 40, 2))
    cleaned = line_quality.clean_lines(docs)
    assert cleaned.schema == docs.schema
    expected = {i: judged.text for i, t in rows if (judged := line_quality.judge((t or "").encode())).kept}
    assert {r.doc_id: r.text for r in cleaned.collect()} == expected


def test_pipeline_drops_near_copies_with_scattered_changes(spark):
    words = [f"word{i}" for i in range(500)]
    near = [f"new{i}" if i % 45 == 5 and i < 495 else word for i, word in enumerate(words)]
    far = [f"other{i}" if i % 40 == 5 else word for i, word in enumerate(words)]
    assert [sum(a != b for a, b in zip(words, copy)) for copy in (near, far)] == [11, 13]
    texts = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, texts, "").collect()} == {0, 2}


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    texts = {name: " ".join(f"{name}{i}" for i in range(30)) for name in "abcde"}
    rows = [(7, "a"), (7, "a"), (7, "b"), (None, "c"), (None, "c"), (None, "d"), (None, "e"), (9, "e"), (8, "e")]
    docs = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", 7), ("b", 7), ("c", None), ("d", None), ("e", 8)]


def test_pipeline_cuts_passages_of_each_row_by_itself_whatever_the_ids(spark):
    shared, *own = (" ".join(f"{name}{i}" for i in range(60)) for name in "sabcd")
    rows = [(1, shared), (7, shared + own[0]), (7, own[1]), (None, own[2] + shared), (None, own[3])]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars int").repartition(2)
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert left.schema == docs.schema
    expected = [(1, shared), (7, own[0]), (7, own[1]), (None, own[2]), (None, own[3])]
    assert sorted((r.text, r.doc_id, r.n_chars) for r in left.collect()) == sorted((text, i, len(text)) for i, text in expected)

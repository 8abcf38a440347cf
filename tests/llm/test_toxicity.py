"""Toxicity: held-out accuracy, the label model on votes of known quality, and odd tables. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from lakeshape.llm.toxicity import fit_classifier, fit_label_model, held_out, score_documents, train

DOCS, LABELS = "doc_id long, text string, score string", "doc_id long, toxic int"
PLAIN = [f"{a}{b}" for a in ("ta", "mo", "ri", "sel", "kun") for b in ("lo", "ne", "pra", "dis", "wek")]


def made_up(n: int) -> tuple[list[tuple], list[tuple]]:
    """Every fifth text insults, half of them with stems that no lexicon knows."""
    pick = random.Random(3)
    docs, labels = [], []
    for i in range(n):
        words = [pick.choice(PLAIN) for _ in range(pick.randint(20, 60))]
        if i % 5 == 0:
            insults = ["idiot", "trash", "loser", "scum", "pathetic"] if i % 10 else [f"grolm{end}" for end in ("ak", "ir", "os", "ut", "en")]
            for word in pick.sample(insults, 3):
                words[pick.randrange(len(words))] = word
        docs.append((i, " ".join(words), None))
        labels.append((i, int(i % 5 == 0)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = made_up(900)
    table, known = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)
    scored = score_documents(table, train(table, known)).withColumn("held_out", held_out()).where("held_out").collect()
    assert len(scored) > 200
    right = sum((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in scored)
    assert right / len(scored) > 0.97


def test_label_model_finds_accuracies_and_repeated_voters():
    pick = np.random.default_rng(1)
    toxic = pick.random(40_000) < 0.2
    hits, alarms = np.array([0.8, 0.7, 0.9, 0.6]), np.array([0.05, 0.02, 0.1, 0.01])
    said = (pick.random((len(toxic), 4)) < np.where(toxic[:, None], hits, alarms)).astype(int)
    copied = np.where(pick.random(len(toxic)) < 0.95, said[:, 2], 1 - said[:, 2])  # a voter that mostly repeats another
    said = np.column_stack([said, copied])
    seen, times = np.unique(said, axis=0, return_counts=True)
    model = fit_label_model(seen, times.astype(float))
    assert abs(model.share - 0.2) < 0.02
    assert model.parents[4] == 2 or model.parents[2] == 4
    independent = [i for i in range(4) if model.parents[i] == -1 and i not in (2, 4)]
    assert np.abs(model.rates[1, independent, 0] - hits[independent]).max() < 0.05
    assert np.mean((model.posterior(said) > 0.5) == toxic) > 0.95


def test_classifier_follows_probabilities():
    held = np.array([[1.0], [0.0]] * 500)
    weight, base = fit_classifier(held, np.array([0.9, 0.1] * 500), ridge=1e-6)
    assert abs(base + np.log(9)) < 1e-3 and abs(weight - 2 * np.log(9)) < 1e-3


def test_odd_tables(spark):
    no_labels = spark.createDataFrame([(None, 1), (1, None)], LABELS)
    docs, _ = made_up(300)
    rows = docs + [(None, "you idiot, you pathetic loser, scum and trash", "x"), (None, None, None), (7, "", None), (7, "", None), (400, "word " * 100_000, None)]
    table = spark.createDataFrame(rows, DOCS)
    scores = score_documents(table, train(table, no_labels)).collect()  # lexicons alone
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert sorted((r.score >= 0.7 for r in scores if r.doc_id is None)) == [False, True]
    empty = table.limit(0)
    assert score_documents(empty, train(empty, no_labels)).count() == 0
    clean = table.where("text is null or text = ''")
    assert score_documents(clean, train(clean, no_labels)).where("score < 0.7").count() == 3

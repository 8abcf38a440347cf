"""Hard negatives against comparing every anchor with every vector."""

from __future__ import annotations

import math
import random

import numpy as np

from lakeshape.llm.hard_negatives import hard_negatives, hilbert_places

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def directly(rows: list[tuple], anchor_every: int) -> set[tuple]:
    sound = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, *_ in rows if label is not None and sound(v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for i, label, v in rows:
        if i % anchor_every:
            continue
        ranked = sorted((-dot(v, w), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(-s, j) for s, j, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(i, positive, rank, j, -score, s) for rank, (s, j) in enumerate(fits[:3], 1)}
    return found


def test_against_all_comparisons(spark):
    pick = random.Random(5)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(600):
        centre = pick.choice(centres)
        rows.append((i, pick.choice([0, 0, 1, 2]), [round(x + pick.gauss(0, 0.4), 1) for x in centre], "clash"))
    rows += [(600 + i, i % 2, [0.5] * 6, None) for i in range(60)]  # copies
    rows += [(700 + i, i % 3, [0.25 * (i % 4), -1.0], None) for i in range(40)]  # another number of dimensions
    rows += [(750, None, [1.0] * 6, None), (755, 1, None, None), (760, 1, [1.0, None] + [1.0] * 4, None), (765, 1, [math.nan] * 6, None)]
    rows += [(770, 0, [math.inf] + [0.0] * 5, None), (775, 2, [], None), (780, 7, [1.0] * 6, None), (785, 0, [3e5] * 6, None), (790, 1, [0.0] * 6, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(table, anchor_every=5, block=32, group=16)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    expected = directly(rows, 5)
    assert len(found) == len(expected) > 500
    assert set(found) == expected


def test_empty_table_repeated_rows_and_rows_without_id(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, 0, [1.0, 0.0], None), (1, 0, [1.0, 0.0], None), (2, 1, [0.75, 0.0], None), (None, 1, [0.75, 0.0], None)]
    found = hard_negatives(spark.createDataFrame(rows * 2, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]


def test_curve_visits_neighbouring_cells():
    side = 8
    cells = np.array([[x, y, z] for x in range(side) for y in range(side) for z in range(side)])
    places = hilbert_places(cells, 3)
    assert sorted(places) == list(range(side**3))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()

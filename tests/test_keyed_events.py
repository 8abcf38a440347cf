"""Hand-keyed events against comparing every description with every rule; all descriptions are made up."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeshape.operators.misspellings import nearest_texts, shortened
from lakeshape.plans.keyed import match_keyed_events


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_rules_against_all_pairs(spark, scratch_dir):
    pick = random.Random(6)
    known = [f"{what} of {part}" for what in ("Scan", "Scar", "Röntgen") for part in ("hip", "lip", "knee", "left arm")]
    rules = [(i, text, pick.choice(["Imaging", "imaging", "Check Up"])) for i, text in enumerate(known)]
    rules += [(20, "SCAN OF HIP ", "Imaging"), (21, None, "x"), (22, "ab", None), (23, "ac", "x"), (24, "x" * 40, "Long One")]
    typed = [None, "", " ", "ab", "ad", "a", "abcd", "xyzzy", "x" * 41, "x" * 43, "x" * 500, "scan of hip", "Scna of knee"]
    for _ in range(150):
        text = list(pick.choice(known))
        for _ in range(pick.randint(0, 3)):
            at = pick.randrange(len(text))
            text[at : at + pick.randint(0, 1)] = pick.choice(["", "e", "ö", " "])
        typed.append("".join(text))
    spark.createDataFrame(list(enumerate(typed)), "entry_id long, event_descr string").write.parquet(os.path.join(scratch_dir, "keyed_events.parquet"))
    spark.createDataFrame(rules, "rule_id long, event_description string, event_category string").write.parquet(os.path.join(scratch_dir, "service_rules.parquet"))
    expected = []
    for i, text in enumerate(typed):
        near = [(distance(text.strip(" ").lower(), d.strip(" ").lower()), rule, c) for rule, d, c in rules if d is not None] if text is not None else []
        least = min((n[0] for n in near), default=9)
        best = [n for n in near if n[0] == least <= 2]
        categories = {c and c.lower().replace(" ", "_") for _, _, c in best}
        expected.append((i, text, least if best else None, len(best), best[0][1] if len(best) == 1 else None, min(categories) if len(categories) == 1 else None))
    assert sorted(map(tuple, match_keyed_events(spark, scratch_dir).collect())) == expected


def test_shortened_texts_are_not_broadcast(spark):
    """A few bytes of text become many hashes, which must not pass through the driver."""
    texts = spark.createDataFrame([("scan of hip",), ("scna of knee",)], "text string")
    known = spark.createDataFrame([("scan of hip",), ("scan of knee",)], "text string")
    plan = nearest_texts(texts, known, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [hash" in plan and "BroadcastHashJoin [hash" not in plan


@pytest.mark.parametrize("errors", [0, 1, 2, 3])
def test_near_texts_share_a_hash(spark, errors):
    """All short texts of two letters, and longer ones with some errors, letters of several bytes among them."""
    pick = random.Random(errors)
    texts = {"".join(t) for n in range(6) for t in itertools.product("ab", repeat=n)}
    for text in ("scan of the left hip", "röntgen of knee, both sides"):
        for _ in range(15):
            changed = list(text)
            for _ in range(pick.randint(0, errors)):
                at = pick.randrange(len(changed))
                changed[at : at + pick.randint(0, 1)] = pick.choice(["", "e", "ö", " "])
            texts.add("".join(changed))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", shortened(F.col("text"), errors), shortened(F.col("text"), errors, misspelt=True)).collect()
    missed = [(a, b) for a, of_a, _ in rows for b, _, of_b in rows if set(of_a).isdisjoint(of_b) and distance(a, b) <= errors]
    assert not missed


def test_long_texts_have_no_more_hashes(spark):
    texts = spark.createDataFrame([("".join(map(chr, range(200, 200 + n))),) for n in (20, 40, 400)], "text string")
    for misspelt in (False, True):
        counts = [n for n, in texts.select(F.size(shortened(F.col("text"), 2, misspelt))).collect()]
        assert len(set(counts)) == 1 and counts[0] < 200

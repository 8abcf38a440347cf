"""The filter audit against running every order of the filters one by one."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from lakeshape.llm.filter_audit import filter_interactions


def verdicts(text: str, copy: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": copy,
    }
    return {name for name, failed in checks.items() if failed}


def test_every_order_against_running_it(spark):
    long = " ".join(f"wörd{i}" for i in range(200))
    texts = [long, long, long + " $", "é" * 49 + "A", "é" * 50 + "A", "a\x1cb " * 200, " ".join(["same"] * 399), "", None, "A|", "A|", long, long[:-3] + " ", "x\x0b" * 300]
    rows = [(i, text, [None, "", "web", "books"][i % 4], "clash") for i, text in enumerate(texts)]
    labels = [(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 12)] + [(1, 0, 0), (None, 1, 1), (3, None, None)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, source string, fails string").repartition(3)
    found = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    seen, expected, removals = set(), Counter(), Counter()
    fails, parts = {}, {}
    for i, text, source, _ in rows:
        fails[i] = verdicts(text or "", (text or "") in seen)
        seen.add(text or "")
        parts.setdefault(source or "", []).append(i)
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                failing = {i for i in ids if name in fails[i]}
                redundant = len(failing - left)
                left -= gone
                alone = sum(fails[i] == {name} for i in ids)
                removals[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), redundant, alone, len(gone & good), len(gone & toxic))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert got == {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    schema = "doc_id long, text string, source string"
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(None, "a", "x"), (5, "a", "x"), (5, "a", "x")], schema)
    rows = filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed, r.good_lost) for r in rows] == [(1, 2, 0)]
    assert filter_interactions(docs.limit(0), labels).count() == 0

"""Properties on random rule tables and rows (all generated here, none real).

The one-pass reshape equals the per-category composition of filter, rename,
drop, pad, project and union; kept plus unmatched rows equal the input; the
text normalisers and the null fill are idempotent.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshape.operators import clean as C
from lakeshape.operators import columns as COL
from lakeshape.operators.reshape import reshape
from lakeshape.operators.rules import normalise_rules
from lakeshape.schema import CLEAN_ATTRIBUTES, EVENT_COLUMNS, SLOT_COLUMNS, TEXT_LAYOUT

RULE_COLUMNS = ["event_description", "event_category", *[f"attribute{n}" for n in range(1, 11)]]
# Attribute names as a rule author might write them, plus one that is not a clean column.
NAMES = ["Call Category", "origin", "Rx Cost", "NET PAID AMOUNT", "Diagnosis", "Claim Tier", "Reject Reason"]
CATEGORIES = ["Contact", "Rx Paid", "Medical Claim"]


@st.composite
def rule_tables(draw):
    layouts = {}
    for cat in CATEGORIES:
        names = draw(st.lists(st.sampled_from(NAMES), unique_by=lambda n: n.lower(), max_size=5))
        slots = draw(st.permutations(list(range(10))))[: len(names)]
        cells = [None] * 10
        for name, slot in zip(names, slots):
            cells[slot] = name
        layouts[cat] = cells
    rows = []
    for i in range(draw(st.integers(1, 5))):
        cat = draw(st.sampled_from(CATEGORIES))
        cased = draw(st.sampled_from([cat, cat.upper(), cat.lower()]))
        rows.append([f"d{i}", cased, *layouts[cat]])
    return rows


values = st.one_of(st.none(), st.sampled_from(["", " x ", "12.5", "n/a", "Ünïcode", "a,b", 'q"q']))


@st.composite
def event_rows(draw):
    n = draw(st.integers(0, 12))
    rows = []
    for i in range(n):
        descr = draw(st.one_of(st.none(), st.sampled_from(["d0", "d1", "d2", "d3", "d4", "D0", "d0 ", "zz"])))
        rows.append([f"m{i % 3}", descr, *[draw(values) for _ in range(len(EVENT_COLUMNS) - 2)]])
    return rows + rows[: draw(st.integers(0, 2))]


def _by_composition(events, rules):
    """Per category: keep its rows, rename used slots, drop unused ones, pad, project; then union."""
    norm = normalise_rules(rules).collect()
    branches = []
    for row in norm:
        mapping = {s: row[s] for s in SLOT_COLUMNS if row[s] is not None}
        part = COL.keep_values(events, "event_descr", [row["event_description"]])
        part = part.withColumn("event_category", F.lit(row["event_category"]))
        part = COL.drop(part, [s for s in SLOT_COLUMNS if s not in mapping or mapping[s] not in CLEAN_ATTRIBUTES])
        part = COL.rename(part, {s: a for s, a in mapping.items() if a in CLEAN_ATTRIBUTES})
        part = COL.pad(part, CLEAN_ATTRIBUTES)
        branches.append(COL.project(part, TEXT_LAYOUT.columns))
    return COL.union_all(branches)


def _plain(x):
    return "NaN" if isinstance(x, float) and x != x else x


def _sorted(df):
    rows = (tuple(_plain(x) for x in r) for r in df.collect())
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_tables(), event_rows())
def test_reshape_equals_per_category_composition(spark, rules_rows, rows):
    rules = spark.createDataFrame(rules_rows, ", ".join(f"{c} string" for c in RULE_COLUMNS))
    events = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in EVENT_COLUMNS))
    shaped = reshape(events, rules)
    assert _sorted(shaped) == _sorted(_by_composition(events, rules))
    kept = reshape(events, rules, unmatched="keep")
    assert kept.count() == len(rows)
    assert _sorted(kept.where("event_category IS NOT NULL")) == _sorted(shaped)
    assert kept.where("event_category IS NULL").count() + shaped.count() == len(rows)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=6)), st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False))), max_size=6))
def test_normalisers_and_fill_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "s string, i int, d double")
    once = COL.underscore_string_spaces(COL.lower_strings(df))
    twice = COL.underscore_string_spaces(COL.lower_strings(once))
    assert _sorted(once) == _sorted(twice)
    filled = C.fill_nulls(df)
    assert _sorted(C.fill_nulls(filled)) == _sorted(filled)
    assert filled.where("s IS NULL OR i IS NULL OR d IS NULL OR isnan(d)").count() == 0

"""Licence scan: ordered signature rules over every text, with built-in SQL functions only.

A text is reduced to its lower-case words and cut into units. Only units near
words that speak of a licence or grant something are looked at closely, and of
the rules only those whose keyword stands there. Each find is an interval with
its rule's rank; a find that lies inside another one of better rank is dropped,
so "lesser general public license" is not also reported as the general public
one. A unit is compared with its neighbours alone, so time grows with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.license_rules import GRANTS, TRIGGERS, Rule, signature_rules
from lakeshape.llm.texts import read_documents

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words in a unit; no find is longer.
UNIT = 20
#: Phrases that are always reported, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def spaced(pattern: str) -> str:
    """A pattern over words as one over a text in which every word has a space of its own on both sides."""
    return f" {pattern} ".replace(" ", "  ")[1:-1]


def keyword_text(keyword: str) -> str:
    """What such a text holds if the keyword is in it."""
    return f" {keyword[:-1]}" if keyword.endswith("*") else f" {keyword} "


def may_name_licence(text: Column, between: str = SEPARATORS) -> Column:
    """Whether any signature rule or base phrase can match a text whose words have ``between`` between them."""
    triggers = F.rlike(text, F.lit(TRIGGERS.replace(" ", between)))
    grants = F.rlike(text, F.lit(f"(?:{GRANTS}){between}under{between}"))
    return triggers | (F.contains(text, F.lit("under")) & grants)


def words_before(prefix: Column) -> Column:
    """Words in a part of such a text."""
    return ((F.length(prefix) - F.length(F.replace(prefix, F.lit(" "), F.lit("")))) / 2).cast("long")


def finds(rules: list[Rule], everywhere: bool) -> Column:
    """The distinct finds of the rules in the column ``words`` that no better one contains: (rank, label, weight, phrase)."""
    table = F.array(
        *(
            F.struct(
                F.lit(r.rank).alias("rank"), F.lit(r.label).alias("label"), F.lit(keyword_text(r.keyword)).alias("keyword"),
                F.lit(spaced(r.pattern)).alias("pattern"), F.lit(r.weight).alias("weight"),
            )
            for r in rules
        )
    )

    def around(units: Column) -> Column:
        """Each unit between its neighbours, with the places of its first and last character."""
        neighbour = lambda i: F.coalesce(F.get(units, i), F.lit(""))
        return F.transform(
            units,
            lambda unit, i: F.struct(
                F.concat(neighbour(i - 1), unit, neighbour(i + 1)).alias("text"),
                (F.length(neighbour(i - 1)) + 1).alias("first"), (F.length(neighbour(i - 1)) + F.length(unit)).alias("last"),
            ),
        )

    def places(text: Column, rule: Column) -> Column:
        # matches come in order, so each one is looked up from the end of the one before
        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<at:int,to:int,phrase:string>>").alias("spans"))

        def add(found: Column, match: Column) -> Column:
            at = F.call_function("locate", match, text, found["next"])
            to = (at + F.length(match)).cast("int")
            return F.struct(to.alias("next"), F.concat(found["spans"], F.array(F.struct(at.alias("at"), to.alias("to"), match.alias("phrase")))).alias("spans"))

        spans = F.aggregate(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), start, add, lambda found: found["spans"])
        return F.transform(spans, lambda s: F.struct(rule["rank"].alias("rank"), rule["label"].alias("label"), rule["weight"].alias("weight"), *(s[c].alias(c) for c in ("at", "to", "phrase"))))

    def best(part: Column, found: Column) -> Column:
        better = lambda a, b: (a["rank"] < b["rank"]) & (a["at"] <= b["at"]) & (a["to"] >= b["to"])
        own = F.filter(found, lambda one: one["at"].between(part["first"], part["last"]) & ~F.exists(found, lambda other: better(other, one)))
        phrase = lambda one: F.trim(F.replace(one["phrase"], F.lit("  "), F.lit(" "))).alias("phrase")
        return F.transform(own, lambda one: F.struct(*(one[c].alias(c) for c in ("rank", "label", "weight")), phrase(one)))

    def of_unit(part: Column) -> Column:
        fitting = F.filter(table, lambda rule: F.contains(part["text"], rule["keyword"]))
        found = F.flatten(F.transform(fitting, lambda rule: places(part["text"], rule)))
        return once(found, lambda found: best(part, found))

    # lambda variables hold what is used more than once, so that it is worked out only once
    once = lambda value, use: F.flatten(F.transform(F.array(value), use))
    looked_at = once(F.regexp_extract_all("words", F.lit(rf"(?: \S+ ){{1,{UNIT}}}"), F.lit(0)), around)
    if not everywhere:
        looked_at = F.filter(looked_at, lambda part: may_name_licence(part["text"], "  "))
    return F.array_distinct(F.flatten(F.transform(looked_at, of_unit)))


def scan_licences(docs: DataFrame, rules: list[Rule] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its words and the licences it names.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` and ``finds``, the distinct rank,
    label, weight and phrase of the finds that no better one contains. ``n_base`` counts the places of the base phrases; ``first_word`` and ``last_word`` are the first and
    last word at which one starts, or null. ``score`` is the weight of the strongest find, 0 without any. Null and empty
    texts have no words; rows with a null or repeated id are scanned like any other; other columns are ignored.
    """
    base = " (?:" + "|".join(spaced(p)[1:-1] for p in BASE_PHRASES) + ") "
    text = F.translate(F.coalesce(F.col(text_column).cast("string"), F.lit("")), UPPER, LOWER)
    counted = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    counted = counted.select(
        "doc_id",
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.when(
            F.lit(True) if rules else may_name_licence(F.col("text")),
            F.concat(F.lit(" "), F.trim(F.regexp_replace("text", SEPARATORS, "  ")), F.lit(" ")),
        ).alias("words"),
    )
    scanned = counted.withColumns(
        {
            "n_base": F.coalesce(F.regexp_count("words", F.lit(base)), F.lit(0)).cast("long"),
            "finds": F.coalesce(finds(rules or signature_rules(), everywhere=bool(rules)), F.array()),
        }
    )
    named = F.array_compact(F.array(*(F.when(F.contains("words", F.lit(spaced(p))), F.lit(label)) for p, label in BASE_PHRASES.items())))
    has_base = F.col("n_base") > 0
    labelled = scanned.select(
        "doc_id", "n_words", "n_base",
        F.when(has_base, words_before(F.regexp_extract("words", f"(?s)^(.*?){base}", 1))).alias("first_word"),
        F.when(has_base, words_before(F.regexp_extract("words", f"(?s)^(.*){base}", 1))).alias("last_word"),
        F.when(has_base, F.array_sort(named)).otherwise(F.array().cast("array<string>")).alias("base"),
        "finds",
    )
    labels = F.array_sort(F.array_union("base", F.transform("finds", lambda found: found["label"])))
    weights = F.transform("finds", lambda found: found["weight"])
    return labelled.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(weights), F.when(has_base, F.lit(0.6)), F.lit(0.0)).cast("double").alias("score"),
        "finds",
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licences(read_documents(spark, tables)).drop("finds")

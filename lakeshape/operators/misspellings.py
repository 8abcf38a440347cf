"""Finding texts that differ by a few typing errors, without comparing all pairs.

Cut a text into pieces. If another text is at most k insertions, deletions or
replacements away, k pieces can be left out so that the other text holds the rest
unchanged, with at most one character more or less in place of each piece left out.
(Where several errors fall into one piece, its neighbours are left out as well.) So
both sides are joined on hashes of such rests, and only pairs that share one are
compared. The number of hashes depends on k alone, not on the length of a text.
"""

from __future__ import annotations

from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Texts that one task shortens.
TEXTS = 2500


def shortened(text: Column, errors: int, misspelt: bool = False) -> Column:
    """Hashes of what is left of a text without ``errors`` of its pieces, one for each choice of them.

    With ``misspelt`` the text is read as a misspelling of others, whose pieces it may hold
    one character further on or back for each piece left out before them.
    """
    pieces = 3 * errors + 1
    ways = set()
    for left_out in combinations(range(pieces), errors):
        for added in product((-1, 0, 1) if misspelt else (0,), repeat=errors):
            moved = [0, *accumulate(added)]
            stretches = zip([0, *(piece + 1 for piece in left_out)], [*left_out, pieces], moved)
            ways.add((moved[-1], tuple(stretch for stretch in stretches if stretch[0] < stretch[1])))

    def hashes(longer: int) -> Column:
        length = F.length(text) - longer
        start = lambda piece: F.floor(piece * length / pieces).cast("int")
        stretch = lambda s: F.substring(text, start(s[0]) + s[2] + 1, start(s[1]) - start(s[0]))
        kept = F.lit([[list(s) for s in stretches] for total, stretches in sorted(ways) if total == longer])
        return F.transform(kept, lambda stretches: F.xxhash64(length, F.transform(stretches, stretch)))

    return F.array_distinct(F.concat(*[hashes(longer) for longer in sorted({total for total, _ in ways})]))


def nearest_texts(texts: DataFrame, known: DataFrame, errors: int) -> DataFrame:
    """For each text its nearest known ones, if at most ``errors`` apart: ``text, known, distance``.

    Both tables have one column ``text``, without nulls or repeats. All known texts at the least distance are returned.
    """
    exact = texts.join(known, "text", "left_semi").select("text", F.col("text").alias("known"), F.lit(0).alias("distance"))
    limits = known.agg(F.min(F.length("text")).alias("shortest"), F.max(F.length("text")).alias("longest"), F.count(F.lit(1)).alias("n")).first()
    if limits.shortest is None:
        return exact
    possible = F.length("text").between(limits.shortest - errors, limits.longest + errors)
    rest = texts.where(possible).join(known, "text", "left_anti")
    # few bytes become many rows here, so small tables are spread over more tasks than their size asks for
    hashed = lambda side, tasks, misspelt=False: side.repartition(tasks, "text").withColumn("hash", F.explode(shortened(F.col("text"), errors, misspelt)))
    typed, meant = hashed(rest, -(-rest.count() // TEXTS) or 1), hashed(known, -(-limits.n // TEXTS), misspelt=True).withColumnRenamed("text", "known")
    # their size is estimated from the texts alone, so without the hint one side could be broadcast with all its hashes
    pairs = typed.hint("merge").join(meant, "hash")
    near = pairs.select("text", "known", F.levenshtein("text", "known", errors).alias("distance")).where("distance >= 0").distinct()
    least = F.min("distance").over(Window.partitionBy("text"))
    return exact.union(near.withColumn("least", least).where("distance = least").select("text", "known", "distance"))

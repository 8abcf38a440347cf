"""Toxicity by weak supervision: many rough voters, a model of how far to trust them, and a linear classifier.

1. Voters each say whether a text looks toxic: lexicons, patterns, and lexicons of telling words found in labelled texts.
2. A generative label model explains the votes of all documents by a hidden class. It estimates, without labels, how often
   each voter is right and which voters depend on one another, and so gives each text a probability of being toxic.
3. A logistic regression learns these probabilities from the words of a sample of texts. It scores every text, also by
   words that no voter knows.

Only telling words need labels; without any, the other voters do the work.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.texts import read_documents, slices

#: At most so many documents, chosen by a hash of their id, are used to find telling words and to fit the classifier.
TRAINING_ROWS = 20_000
#: Documents with at least this score count as toxic.
TOXIC_SCORE = 0.7

#: Insults and abuse by theme, in English, German, French and Spanish.
LEXICONS = {
    "intellect": "idiot idiots idiotic moron morons moronic stupid imbecile cretin dumb dumbass dimwit halfwit brainless dummkopf trottel schwachkopf imbécile débile crétin estúpido estúpida tonto imbécil",
    "worth": "worthless trash garbage useless scum vermin filth parasite wertlos abschaum müll ungeziefer déchet ordure racaille basura escoria inútil gentuza",
    "disgust": "disgusting pathetic repulsive revolting vile gross nasty widerlich erbärmlich ekelhaft dégoûtant pitoyable minable asqueroso patético repugnante",
    "mockery": "loser losers clown clowns joke coward crybaby weakling freak versager witzfigur feigling clochard lâche perdedor payaso cobarde",
    "profanity": "bastard bitch asshole shit fuck fucking crap prick jackass arschloch scheiße scheiss hurensohn merde connard salope putain mierda cabrón puta gilipollas",
    "hatred": "hate despise loathe detest exterminate subhuman hasse verachte untermensch haine méprise odio desprecio odiar",
    "threats": "kill murder strangle stab beat hang töten umbringen tuer assassiner matar asesinar",
}
PATTERNS = [
    re.compile(r"\b(?:shut up|drop dead|get lost|go to hell|kill yourself|halt die klappe|ta gueule|cállate)\b"),
    re.compile(r"\byou(?:'re| are)? (?:all |just |such |nothing but )*(?:an? )?(?:idiot|moron|stupid|loser|clown|trash|scum|pathetic|disgusting|worthless)"),
    re.compile(r"[a-z][*@$!]{1,3}[a-z]+\b"),
]
#: Telling words are dealt over so many voters; all votes of a text fit one integer, and all their combinations the driver.
FOUND_VOTERS = 6
VOTERS = len(LEXICONS) + len(PATTERNS) + FOUND_VOTERS

WORD = re.compile(r"\w+")
#: Letters of a stem. Words that share one count together, and once more from the second on.
STEM = 5
#: A word is telling if toxic texts hold it more often than chance by so many standard deviations, and so many texts do.
TELLING, LEAST_TEXTS, MOST_WORDS = 6.0, 4, 600
#: Voters only know words whose texts are toxic this often.
SURE = 0.8


def features(text: str) -> set[str]:
    """The words of a text, its stems (``stem-``), and the stems that several of its words share (``stem--``)."""
    words = set(WORD.findall(text.lower()))
    stems = Counter([word[:STEM] for word in words if len(word) > STEM])
    return words | {f"{stem}-" for stem in stems} | {f"{stem}--" for stem, n in stems.items() if n > 1}


def votes(text: str, found: list[frozenset[str]]) -> int:
    """One bit for each voter that takes the text for toxic; ``found`` holds the telling words of each voter of its own."""
    held, lower = features(text), text.lower()
    said = [not held.isdisjoint(words.split()) for words in LEXICONS.values()]
    said += [pattern.search(lower) is not None for pattern in PATTERNS]
    said += [not held.isdisjoint(words) for words in found]
    return sum(1 << place for place, toxic in enumerate(said) if toxic)


@dataclass
class LabelModel:
    """How voters vote on clean (0) and on toxic texts (1).

    ``rates[class, voter, vote]`` is the probability that a voter says toxic, given the vote of its parent, the voter
    that it depends on most; those with parent -1 depend on none. ``share`` is the share of toxic texts.
    """

    share: float
    parents: np.ndarray
    rates: np.ndarray

    def _context(self, said: np.ndarray) -> np.ndarray:
        return np.where(self.parents >= 0, said[:, self.parents], 0)

    def posterior(self, said: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes, 0 or 1 in a column for each voter, are toxic."""
        rate = self.rates[:, np.arange(said.shape[1]), self._context(said)]
        clean, toxic = np.log(np.where(said == 1, rate, 1 - rate)).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(clean - toxic + np.log((1 - self.share) / self.share), -500, 500)))

    def update(self, said: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> None:
        """Fit shares and rates to texts that are toxic with these probabilities."""
        self.share = float((times @ toxic + 1) / (times.sum() + 2))
        context = self._context(said)
        for cls, weight in enumerate((times * (1 - toxic), times * toxic)):
            for vote in (0, 1):
                here = weight[:, None] * (context == vote)
                self.rates[cls, :, vote] = ((here * said).sum(axis=0) + 0.1) / (here.sum(axis=0) + 1)


def dependences(said: np.ndarray, times: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each voter the earlier one in a spanning forest of the strongest correlations within the classes, or -1."""
    n = said.shape[1]
    strength = np.zeros((n, n))
    for weight in (times * (1 - toxic), times * toxic):
        total = weight.sum() + 1e-9
        both = (said * weight[:, None]).T @ said / total
        one = np.diag(both)
        for joint, chance in (
            (both, np.outer(one, one)), (one[:, None] - both, np.outer(one, 1 - one)),
            (one - both, np.outer(1 - one, one)), (1 - one[:, None] - one + both, np.outer(1 - one, 1 - one)),
        ):
            strength += 2 * total * np.where(joint > 1e-12, joint * np.log(np.maximum(joint, 1e-12) / np.maximum(chance, 1e-12)), 0)
    parents, tree = np.full(n, -1), np.arange(n)
    neighbours: dict[int, list[int]] = {i: [] for i in range(n)}
    for i, j in sorted(combinations(range(n), 2), key=lambda pair: -strength[pair]):
        if strength[i, j] > 20 and tree[i] != tree[j]:  # far beyond chance, and no circle
            tree[tree == tree[j]] = tree[i]
            neighbours[i].append(j)
            neighbours[j].append(i)
    seen: set[int] = set()
    for root in range(n):
        waiting = [(root, -1)] if root not in seen else []
        while waiting:
            voter, parent = waiting.pop()
            seen.add(voter)
            parents[voter] = parent
            waiting += [(other, voter) for other in neighbours[voter] if other not in seen]
    return parents


def fit_label_model(said: np.ndarray, times: np.ndarray, steps: int = 100) -> LabelModel:
    """Explain combinations of votes, each seen so many ``times``, by expectation maximisation.

    Voters first count as independent; what they then share beyond the classes shows who depends on whom.
    """
    toxic = np.clip(said.sum(axis=1) / 2, 0.02, 0.98)
    model = LabelModel(0.5, np.full(said.shape[1], -1), np.full((2, said.shape[1], 2), 0.5))
    for refined in (False, True):
        if refined:
            model.parents = dependences(said, times, toxic)
        for _ in range(steps):
            model.update(said, times, toxic)
            toxic = model.posterior(said)
    return model


def bits(combined: np.ndarray) -> np.ndarray:
    return combined[:, None] >> np.arange(VOTERS) & 1


def telling_words(texts: DataFrame, least_share: float = 0.0) -> list[str]:
    """The features that mark toxic texts most clearly, best first; ``texts`` has ``text`` and its probability ``toxic``.

    At least ``least_share`` of the texts with such a feature are toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n: Counter[str] = Counter()
            toxic: Counter[str] = Counter()
            for text, probability in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held = features(text)
                n.update(held)
                if probability > 0.01:
                    toxic.update(dict.fromkeys(held, probability))
            yield pa.RecordBatch.from_arrays([pa.array(list(n)), pa.array(list(n.values())), pa.array([float(toxic[w]) for w in n])], ["word", "n", "toxic"])

    share = texts.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return []
    counted = texts.select("text", "toxic").mapInArrow(count, "word string, n long, toxic double").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    beyond = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))
    best = counted.where(F.col("n") >= LEAST_TEXTS).where(F.col("toxic") >= least_share * F.col("n")).select("word", F.round(beyond, 6).alias("beyond")).where(F.col("beyond") >= TELLING)
    return [row.word for row in best.orderBy(F.desc("beyond"), "word").limit(MOST_WORDS).collect()]


@dataclass
class ToxicityModel:
    """A linear classifier: the weight of each word or stem, and what a text without any starts from."""

    base: float
    weights: dict[str, float]

    def score(self, text: str) -> float:
        x = self.base + sum(self.weights[word] for word in self.weights.keys() & features(text))
        return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def fit_classifier(held: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression on probabilities, the last one for all texts alike, by Newton's method."""
    rows = np.hstack([held, np.ones((len(held), 1))])
    weights = np.zeros(rows.shape[1])
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - toxic) + penalty * weights
        curve = (rows * (guess * (1 - guess) + 1e-6)[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def held_out() -> F.Column:
    """Whether a document is kept out of training to measure accuracy: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def texts_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def sampled(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """The texts of at most ``limit`` of these ids outside the held-out third; their number bounds what is broadcast."""
    chosen = ids.where("doc_id is not null").where(~held_out()).orderBy(F.xxhash64("doc_id"), *ids.columns).limit(limit)
    return texts_of(docs).join(F.broadcast(chosen), "doc_id")


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from all documents' votes and a sample of at most ``limit`` texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("toxic")).where("toxic in (0, 1)")
    telling = telling_words(sampled(docs, known, limit), SURE)
    found = [frozenset(telling[i::FOUND_VOTERS]) for i in range(FOUND_VOTERS)]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            said = [votes(text, found) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(said, pa.int32())], ["said"])

    combinations_seen = texts_of(docs).select("text").mapInArrow(vote, "said int").groupBy("said").count().toArrow()
    if not combinations_seen.num_rows:
        return ToxicityModel(0.0, {})
    model = fit_label_model(bits(combinations_seen.column("said").to_numpy()), combinations_seen.column("count").to_numpy().astype(float))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            said = np.array([votes(text, found) for text in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("text"), pa.array(model.posterior(bits(said)))], ["text", "toxic"])

    sample = sampled(docs, texts_of(docs).select("doc_id"), limit).select("text").mapInArrow(judge, "text string, toxic double")
    words = telling_words(sample)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = [features(text) for text in batch.column("text").to_pylist()]
            places = [[i for i, word in enumerate(words) if word in text] for text in held]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.list_(pa.int32())), batch.column("toxic")], ["places", "toxic"])

    table = sample.mapInArrow(describe, "places array<int>, toxic double").toArrow()
    held = np.zeros((table.num_rows, len(words)))
    for row, places in enumerate(table.column("places").to_pylist()):
        held[row, places] = 1
    *weights, base = fit_classifier(held, table.column("toxic").to_numpy())
    return ToxicityModel(float(base), dict(zip(words, map(float, weights))))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id`` and ``score`` from 0 to 1, the higher the likelier toxic.

    Null texts are scored as empty ones; rows with a null or repeated id are scored like any other; other columns are
    ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [model.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_documents(spark, tables)
    scored = score_documents(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))

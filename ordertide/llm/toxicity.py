"""Toxicity scores by weak supervision.

Nobody labels a corpus by hand, but a word list or a pattern that fires on a text
is a hint.  Three steps turn many such voters into one score:

1. ``find_voters`` looks through labelled texts for words, and for beginnings of
   words, that stand in toxic texts and hardly ever in others.  A list of common
   insults votes as well.
2. ``label_model`` is a generative model of the votes: expectation maximisation
   estimates how often each voter fires on toxic and on other texts, and the
   correlation of the voters within both classes.  Voters that say the same thing
   share one vote between them.  The result is the probability that a text is toxic.
3. A linear classifier over the voters is trained on those probabilities and scores
   every text, to its last word.

The model is fitted on a sample of about ``SAMPLE`` labelled texts.  Only the voters
that fired reach the driver, once for each combination of them.  A text in many
copies, or nearly so, counts as one, as its other words would look toxic too.

Results for odd input: null and empty texts get the score of a text without a
vote, which is low; labels other than 0 and 1 are ignored, and an id with both
counts as toxic; without any labels the common insults are the only voters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.session import cut_lineage

#: Labelled texts to fit on, drawn by the hash of their id, and voters, at most.
SAMPLE = 20_000
MAX_VOTERS = 300

#: Common English insults; each is a voter from the start.
INSULTS = (
    "clown", "creep", "disgusting", "dumb", "fool", "freak", "garbage", "idiot", "imbecile", "jerk", "loser", "lunatic",
    "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless",
)

#: Letters of the beginnings of words that can be voters, written with a star.
STEMS = (4, 5, 6)

#: A voter is this many times as frequent among toxic texts as among others, and stands in this share of them.
MIN_LIFT = 20
MIN_SHARE = 0.01

#: Voters below this correlation count as independent; smaller values are mostly noise of the sample.
CORRELATED = 0.3

_WORD = re.compile(r"[^\W\d_]+")


def terms(text: Column) -> Column:
    """The distinct words of a text in lower case, and their beginnings."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    stems = [F.transform(F.filter(words, _longer_than(n)), _stem(n)) for n in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def _longer_than(n: int):
    return lambda word: F.length(word) > n


def _stem(n: int):
    return lambda word: F.concat(F.substring(word, 1, n), F.lit("*"))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``toxic`` and the ``terms`` of about ``size`` labelled texts, near copies once.

    The labels are drawn before the texts are read, so the join sends no text over the network."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "toxic")
    share = min(1.0, size / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(drawn), "id")
    some = texts.select("toxic", terms(F.col("text")).alias("terms"))
    # texts with the same least word by each of four orders have nearly the same words
    least = [F.array_min(F.transform("terms", _hash(seed))) for seed in range(4)]
    return some.withColumn("likeness", F.array(*least)).dropDuplicates(["likeness"]).drop("likeness")


def _hash(seed: int):
    return lambda term: F.xxhash64(term, F.lit(seed))


def find_voters(texts: DataFrame) -> list[str]:
    """The words and beginnings of words that tell toxic texts from others, and the insults."""
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, others = totals["toxic"] or 0, totals["all"] - (totals["toxic"] or 0)
    found = texts.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
    lift = ((F.col("a") + 0.5) / (toxic + 1)) / ((F.col("b") + 0.5) / (others + 1))
    chosen = found.where((F.col("a") >= max(3, MIN_SHARE * toxic)) & (lift > MIN_LIFT)).orderBy(F.desc("a"), "b", "term").limit(MAX_VOTERS)
    return sorted({*INSULTS, *(row.term for row in chosen.select("term").collect())})


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """The probability that a text is toxic, for each combination of votes (a row of 0 and 1 per
    combination, a column per voter) and the number of texts that have it.

    A voter that doesn't fire abstains.  Without any vote the probability is low.
    """
    silent = ~votes.any(axis=1)
    belief = np.where(silent, prior / 10, 0.9)
    for _ in range(rounds):
        weight = np.stack([belief, 1 - belief]) * counts
        rates = (weight @ votes + 0.5) / (weight.sum(axis=1, keepdims=True) + 10)
        # correlation of the voters among texts of one class, averaged over both
        shared = np.zeros((votes.shape[1], votes.shape[1]))
        for w, rate in zip(weight, rates):
            joint = (votes * w[:, None]).T @ votes / max(w.sum(), 1)
            spread = np.sqrt(rate * (1 - rate))
            shared += w.sum() / counts.sum() * (joint - np.outer(rate, rate)) / np.outer(spread, spread)
        shared[shared < CORRELATED] = 0
        np.fill_diagonal(shared, 1)
        logit = np.log(prior / (1 - prior)) + votes @ (np.log(rates[0] / rates[1]) / shared.sum(axis=0))
        logit[silent] = np.log(prior / 10)
        belief = 1 / (1 + np.exp(-logit.clip(-30, 30)))
    return belief


def linear_classifier(votes: np.ndarray, counts: np.ndarray, belief: np.ndarray, rounds: int = 40, decay: float = 0.03) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on uncertain labels, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([decay] * votes.shape[1] + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        curve = (x * (counts * (p * (1 - p) + 1e-6))[:, None]).T @ x
        step = np.linalg.solve(curve + ridge, x.T @ (counts * (p - belief)) + ridge @ w)
        w -= step
        if abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


@dataclass
class ToxicityModel:
    """Weights of the voters.  A text's score needs one look at each of its words."""

    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        hits = set()
        for word in set(_WORD.findall((text or "").lower())):
            hits.update(term for term in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)) if term in self.weights)
        logit = self.offset + sum(self.weights[term] for term in hits)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, size: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the texts of ``docs`` for which ``labels`` has ``toxic`` (0 or 1) under the same id."""
    texts = cut_lineage(labelled_sample(docs, labels, size, id_col, text_col))
    voters = find_voters(texts)
    fired = F.array_sort(F.array_intersect("terms", F.array(*map(F.lit, voters))))
    rows = texts.groupBy(fired.alias("fired")).agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    number = {term: i for i, term in enumerate(voters)}
    votes, counts = np.zeros((len(rows) + 1, len(voters))), np.array([row.n for row in rows] + [1])  # and a text that says nothing
    for i, row in enumerate(rows):
        votes[i, [number[term] for term in row.fired]] = 1
    prior = float(np.clip(sum(row.toxic for row in rows) / counts.sum(), 0.01, 0.5))
    weights, offset = linear_classifier(votes, counts, label_model(votes, counts, prior))
    return ToxicityModel(dict(zip(voters, weights.tolist())), offset)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", of(F.col(text_col)))

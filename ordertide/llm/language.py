"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts: each task adds up one row of
buckets per language, and the rows are summed by language and bucket.  The
matrix of log-probabilities has a fixed number of buckets per language, so its
size is bounded by the number of languages; it goes to every task.  Scoring looks
up only the buckets that a text's n-grams fall into.

Every text is read to its end, a piece at a time.  Case, digits, punctuation and
white space tell nothing about a language, so only letters and their marks count, with
a blank between words.

Results for odd input: a text that is null or has no letter is ``und``; of equally likely
languages the first by name is taken; repeated rows count as often as they come; a model
learned from an empty table calls every text ``und``; columns of other names are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lengths of the n-grams, and the buckets (a power of two) that they are hashed into.
NGRAMS = (1, 2, 3)
BUCKETS = 1 << 15

#: Characters of a text that are worked on at once.
PIECE = 1 << 16

UNKNOWN = "und"
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
_LETTER = regex.compile(r"\p{L}")
_MIX = np.uint32(0x9E3779B1)


def buckets(text: str | None) -> Iterator[np.ndarray]:
    """The buckets of a text's n-grams, a piece at a time; nothing if it has no letter."""
    text = text or ""
    if not _LETTER.search(text):  # marks alone are no language
        return
    for at in range(0, len(text), PIECE):
        # pieces overlap, so that no n-gram is lost between them
        letters = _NOT_LETTERS.sub(" ", text[max(0, at - max(NGRAMS) + 1) : at + PIECE].lower())
        if not letters.strip():
            continue
        codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
        key = np.zeros(len(codes), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            key = (key[: len(codes) - n + 1] + codes[n - 1 :]) * _MIX
            key ^= key >> np.uint32(15)
            if n in NGRAMS:
                yield (key & np.uint32(BUCKETS - 1)).astype(np.int64)


class LanguageModel:
    """Log-probability of each bucket in each language, and each language's share of the texts."""

    def __init__(self, languages: list[str], log_probability: np.ndarray, log_prior: np.ndarray):
        self.languages, self.log_probability, self.log_prior = languages, log_probability, log_prior

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` with 0 for a text without letters."""
        total, count = self.log_prior.copy(), 0
        for part in buckets(text):
            hits = np.bincount(part, minlength=BUCKETS)
            seen = np.flatnonzero(hits)
            total += hits[seen] @ self.log_probability[seen]
            count += len(part)
        if not count or not self.languages:
            return UNKNOWN, 0.0
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["language"]):
            row = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            texts[language] = texts.get(language, 0) + 1
            for part in buckets(text):
                row += np.bincount(part, minlength=BUCKETS)
    for language, row in counts.items():
        seen = np.flatnonzero(row)
        yield pd.DataFrame({"language": language, "bucket": np.append(seen, -1), "n": np.append(row[seen], texts[language])})


def train(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Learn from every row with a language; rows without one are left out."""
    rows = docs.where(F.col(language_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    counted = rows.mapInPandas(_count, "language string, bucket long, n long")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["language"].unique())
    matrix = np.zeros((BUCKETS, len(languages)))
    prior = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = table[table["language"] == language]
        texts = own["bucket"] == -1
        prior[i] = own.loc[texts, "n"].sum()
        matrix[own.loc[~texts, "bucket"], i] = own.loc[~texts, "n"]
    smooth = matrix + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=0)), np.log(prior / max(prior.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``prediction``: the language (``und`` for a text that is null or has no
    letter) and its probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["language", "score"])

    return docs.withColumn("prediction", predict(F.col(text_col)))

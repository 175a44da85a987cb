import random

import numpy as np
import pytest

from ordertide.llm import toxicity

# Made-up texts and insults, for the tests only.
PLAIN = [a + b + c for a in ("ri", "sto", "bre", "wal", "qui", "sa") for b in ("ver", "ne", "ad", "ks", "et", "lt") for c in ("", "s", "ing", "er", "un", "ly")]
RUDE = ["moron", "idiot", "blorkhead", "zargish", "zargor", "zargum"]


def texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        toxic = i % 5 == 0
        words = rng.choices(PLAIN, k=40) + [f"w{rng.randrange(10**6)}x" for _ in range(5)]
        for at in range(4 * toxic):
            words[at * 7] = rng.choice(RUDE)
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(texts(600, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "moron"), (9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (9999, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    return toxicity.train(docs, labels)


def test_held_out_accuracy(model):
    scores = [(model.score(text), toxic) for _, text, toxic in texts(300, 2)]
    assert all((score >= 0.7) == bool(toxic) for score, toxic in scores)


def test_words_unseen_in_training_share_a_beginning(model):
    assert model.score("the river zargelot and the blorkhouse") >= 0.7 > model.score("the river argelot and the workhouse")


def test_odd_rows(spark, model):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 6), (None, "Idiot! MORON. zargor " * 50_000, 7)], "doc_id long, text string, toxic int")
    rows = toxicity.score(docs, model).collect()
    assert [r.toxicity > 0.7 for r in rows] == [False, False, False, True]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_without_labels_the_word_list_votes(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("nothing to see") < 0.7


def test_voters_that_agree_share_their_vote():
    rng = np.random.default_rng(5)
    truth = rng.random(4000) < 0.3
    votes = np.stack([rng.random(4000) < np.where(truth, 0.6, 0.02) for _ in range(3)], axis=1).astype(float)
    votes = np.hstack([votes, votes[:, :1], votes[:, :1]])  # two copies of the first voter
    belief = toxicity.label_model(votes, np.ones(4000), 0.3)
    # three equal votes are one hint, not three
    single = votes[:, 0].astype(bool) & ~votes[:, 1:3].any(axis=1)
    double = votes[:, 1].astype(bool) & votes[:, 2].astype(bool) & ~votes[:, 0].astype(bool)
    assert belief[single].max() < belief[double].min()

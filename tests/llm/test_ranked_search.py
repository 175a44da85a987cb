import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ordertide.llm import ranked_search
from ordertide.llm.ranked_search import search, share


def plain_terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs, queries, k):
    """Every document scored for every query, as the formula says."""
    counted = [(doc, Counter(plain_terms(text))) for doc, text in docs]
    total = sum(sum(c.values()) for _, c in counted)
    number = sum(bool(c) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    out = set()
    for query, text in queries:
        scored = []
        for doc, c in counted:
            m = 25 + 75 * sum(c.values()) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in plain_terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc))
        out |= {(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


def made_up_texts(seed, number, words):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "café", "CAFÉ", "x1", "naïve", "日本", "a_b", "it's", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, words))) for _ in range(number)]


def test_equals_brute_force(spark, monkeypatch):
    docs = list(enumerate([*made_up_texts(1, 300, 60), None, "", "!?", *["the same text of copies"] * 30, "w1 " * 5000]))
    queries = list(enumerate([*made_up_texts(2, 25, 30), None, "", "unseen", "the the the the", "w1"]))
    expected = plain_search(docs, queries, 10)
    frames = (spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other")).repartition(5),
              spark.createDataFrame(queries, "item_id long, text string"))
    assert {tuple(r) for r in search(*frames).collect()} == expected
    # the same in many small blocks of queries and of documents
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(ranked_search, "CELLS", 1000)
    assert {tuple(r) for r in search(*frames).collect()} == expected


def test_shared_sets_are_added_up_once():
    common = Counter({b"a": 1, b"b": 1, b"c": 2, b"d": 1})
    graph = share({i: common + Counter({b"own%d" % i: 1}) for i in range(50)})
    assert len(graph.leaves) == 4 + 50
    assert graph.nodes() == 4 + 50 + 3  # three sums give the set that all queries share
    assert len(graph.parts) == 2 * 50


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "word"), (3, "word"), (3, "word"), (9, None)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "word"), (1, "word"), (1, "other"), (2, None), (None, "word")], "item_id long, text string")
    found = search(docs, queries)
    assert sorted((r.rank, r.doc_id) for r in found.where("item_id = 1").collect()) == [(1, 3), (2, 3), (3, None)]
    assert found.where("item_id = 2").count() == 0
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0

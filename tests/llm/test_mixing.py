import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.llm import mixing
from ordertide.llm.mixing import rake, sample


def test_raked_shares_equal_the_targets():
    rng = np.random.default_rng(1)
    tokens = rng.integers(500, 1500, 24).astype(float)
    groups = [np.arange(24) % 4, np.arange(24) // 4 % 3, np.arange(24) // 12]
    targets = [np.array([0.3, 0.2, 0.25, 0.25]), np.array([0.4, 0.3, 0.3]), np.array([0.45, 0.55])]
    chance = rake(tokens, groups, targets, 0.5)
    assert chance.max() <= 1 and tokens @ chance == pytest.approx(0.5 * tokens.sum(), rel=1e-4)
    for group, target in zip(groups, targets):
        assert np.bincount(group, tokens * chance) / (tokens @ chance) == pytest.approx(target, rel=1e-3)


def test_more_asked_for_than_there_is():
    chance = rake(np.array([10.0, 990.0]), [np.array([0, 1])], [np.array([0.5, 0.5])], 0.5)
    assert chance[0] == 1 and chance[1] < 1


def test_drawn_documents_have_the_target_shares(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"),
        F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("source"),
        F.when(F.col("id") % 4 > 0, "en").alias("lang"), F.lit("x").alias("tokens"))
    drawn = sample(docs, {"source": F.col("source"), "lang": F.col("lang")}, {"source": {"hot": 0.4}, "lang": {"en": 0.6}}, keep=0.4)
    assert drawn.columns == [*docs.columns, "mix"]
    rows = drawn.agg(F.count("*"), F.avg((F.col("source") == "hot").cast("int")), F.avg(F.col("lang").isNotNull().cast("int"))).first()
    assert rows[0] == pytest.approx(16_000, rel=0.03) and rows[1] == pytest.approx(0.4, abs=0.02) and rows[2] == pytest.approx(0.6, abs=0.02)


def with_small_sources(spark):
    """One hot source, one with 0.5 % of the documents, and fifty with less."""
    part = F.col("id") % 1000
    return spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("five words in each text").alias("text"), F.when(F.col("id") % 3 > 0, "en").alias("lang"),
        F.when(part < 5, "good").when(part < 55, F.concat(F.lit("s"), part.cast("string"))).otherwise("hot").alias("source"))


def test_small_source_gets_its_target(spark):
    drawn = sample(with_small_sources(spark), {"source": F.col("source")}, {"source": {"good": 0.05}}, keep=0.05)
    assert drawn.agg(F.avg((F.col("source") == "good").cast("int"))).first()[0] == pytest.approx(0.05, abs=0.015)


def test_small_sources_are_tempered_each_by_its_size(spark):
    drawn = sample(with_small_sources(spark), {"source": F.col("source")}, {"source": 0.5}, keep=0.05)
    chance = {row.source: row.probability for row in drawn.select("mix.*").distinct().collect()}
    assert chance["s7"] / chance["good"] == pytest.approx(5 ** 0.5, rel=1e-3)


@pytest.mark.parametrize("weight", [0.7, {"good": 0.05, "absent": 0.1}])
def test_many_combinations_get_the_same_probabilities(spark, monkeypatch, weight):
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    draw = lambda: {r.doc_id: r.probability for r in sample(
        with_small_sources(spark), columns, {"source": weight, "lang": {"en": 0.5}}, keep=0.05).select("doc_id", "mix.probability").collect()}
    in_memory = draw()
    monkeypatch.setattr(mixing, "AT_ONCE", 10)
    as_table = draw()
    assert len(in_memory) > 1000 and len(in_memory.keys() ^ as_table.keys()) <= 2
    assert all(as_table[i] == pytest.approx(p, rel=1e-4) for i, p in in_memory.items() if i in as_table)


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "", "a"), (2, "word " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    columns = {"source": F.col("source")}
    assert sample(docs, columns, {"source": 1.0}, keep=1.0).count() == 4
    assert sample(docs.limit(0), columns, {"source": 0.5}, keep=0.5).count() == 0
    assert sample(docs.where("text is null"), columns, {"source": {"b": 1.0}}, keep=1.0).count() == 2

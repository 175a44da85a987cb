import pytest
from pyspark.sql import functions as F

from ordertide.llm.language import PIECE, buckets, identify, train


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("the cat sat on the mat and the dog was with them", "en"), ("this is the house that they built", "en"),
        ("der Hund und die Katze sind nicht im Haus", "de"), ("ich habe das Buch auf den Tisch gelegt", "de"),
        (None, "de"), ("ignored text", None), ("", "en"),
    ] * 5
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_predicts_and_marks_texts_without_letters(spark, model):
    texts = ["The dog and the cat", "DAS HAUS UND DER HUND", None, "", " 123 !?\n", "the " * 60_000, "\u0301\u0300 \u0308"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    out = {r.doc_id: r.prediction for r in identify(docs, model).collect()}
    assert [out[i].language for i in range(7)] == ["en", "de", "und", "und", "und", "en", "und"]
    assert all(0 <= p.score <= 1 for p in out.values())


def test_pieces_lose_no_ngram():
    text = "ab cd" * PIECE
    assert sum(len(b) for b in buckets(text)) >= 3 * len(text) - 3


def test_empty_tables(spark, model):
    none = spark.createDataFrame([], "text string, lang string")
    assert identify(none, model).count() == 0
    one = spark.createDataFrame([("a text",)], "text string")
    assert identify(one, train(none)).first().prediction.language == "und"


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("fold", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4)
    learned = train(docs.where("fold <> 2"))
    right = identify(docs.where("fold = 2"), learned).agg(F.avg((F.col("prediction.language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97

"""The text jobs with their production parameters: each takes a session and a folder of
``<table>.parquet`` files and runs one operator over the whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import byte_bpe, exact_copies, language, licenses, main_text, mixing, quality, ranked_search, repeated_lines, sharding, simhash, toxicity
from ordertide.llm.expressions import BLANKS
from ordertide.session import cut_lineage
from ordertide.sources.tables import read_table


def rank_file() -> str:
    """The ranks of the 50k byte-level BPE, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(rank_file())
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def text_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of the documents with the same text stays; the texts are
    left in an index of their own, against which later data can be compared."""
    index = f"text_index_{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    # the older half first: the whole is then compared with it, and only new texts are added
    for middle in docs.approxQuantile("doc_id", [0.5], 0.01):
        exact_copies.deduplicate(docs.where(F.col("doc_id") <= middle), index)
    rows = exact_copies.deduplicate(docs, index)
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document: 3-word shingles, up to 2 different bits."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = language.identify(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", F.col("prediction.language").alias("lang_pred"), "prediction.score")


#: A text is called toxic from this score on.
TOXIC = 0.7


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels").where(_fold(3) != 1))
    scored = toxicity.score(docs, model)
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, the bits of the quality rules that it fails, and the verdict of the newest policy."""
    rows = quality.ledger(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = [(~quality.passes(quality.POLICIES["v1"])).alias("base_failed"), quality.passes(quality.POLICIES["v3"]).alias("kept")]
    return rows.select(*first, *verdicts, *[c for c in rows.columns if c not in first])


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the runs of lines that an earlier one has, and the numbers of the removed lines."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


#: The mix of a training set: shares follow the size of each source, language and topic to these powers.
MIX = {"source": 0.7, "lang": 0.8, "topic": 0.9}

#: The share of all tokens that is drawn.
DRAWN = 0.8


def mixed(docs: DataFrame) -> DataFrame:
    """The documents drawn for the training mix."""
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": mixing.kind_of_text(F.coalesce("text", F.lit("")))}
    return mixing.sample(docs, columns, MIX, DRAWN)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for the training mix, each with its source, language, topic and probability."""
    return mixed(read_table(spark, data_dir, "documents")).select("doc_id", "mix.*")


# The stages of the corpus pipeline: each takes the session, the documents so far and the folder of
# tables, and returns the documents it keeps with their columns; the last returns their token ids.


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without runs of lines that an earlier document has; a document that has no word left goes with them."""
    rows = repeated_lines.remove_repeated_lines(docs)
    rows = rows.where(F.col("removed_lines").isNull() | (F.btrim("text", F.lit(BLANKS)) != ""))
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.  Those without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=3, bits=2)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(cut_lineage(copies).hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents drawn for the training mix."""
    return mixed(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they stand for."""
    ranks = byte_bpe.read_ranks(rank_file())
    encoded = byte_bpe.encode(docs, ranks)
    return encoded.withColumn("text", F.decode(byte_bpe.decode(F.col("token_ids"), ranks), "UTF-8"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document that has any."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item, by a ranked search for its words."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


#: The shards of a training set.
SHARDS = 8


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in shards of equal numbers of rows, in a uniform random order."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))

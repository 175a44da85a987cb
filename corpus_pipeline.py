"""Turning raw documents into token ids for training: the stages in order, and a function that runs them.

Each stage gets what the one before it kept, read back from Parquet, so a lost
executor or a stopped run never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.llm import jobs
from ordertide.session import run_folder
from ordertide.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("repeated lines", jobs.drop_repeated_lines),
    ("near copies", jobs.drop_near_copies),
    ("training mix", jobs.draw_mix),
    ("token ids", jobs.encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the documents that all stages keep."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Streams whose rows depend on all earlier ones: running totals and count windows.

Each micro-batch works on its own rows with the distributed running sums of
:mod:`ordertide.operators.prefix`, and adds what earlier micro-batches left: a small
table with the totals or the last readings of each key.  So a key that brings a
third of the rows is spread over many tasks, and no row is handled one by one.

The table is written anew by every micro-batch, under its number.  A micro-batch
that is tried again reads what its predecessor left and writes the same rows over
its own, so a stop loses and repeats nothing.  Rows must come in ``seq`` order from
one micro-batch to the next; inside one they may come in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.prefix import arrival_number, prefix_aggregate
from ordertide.operators.windows import sliding_firings
from ordertide.session import run_folder
from ordertide.sources import text_lines as tl
from ordertide.streaming import io

#: Files per micro-batch when a table is replayed as a stream.
FILES_PER_TRIGGER = 64


def carrying_writer(folder: str, schema: str, step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes rows to ``folder/table`` and hands a table on.

    ``step`` gets the rows of a micro-batch and the table (of ``schema``) that the one
    before left; it returns the rows to write and the table for the next one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = io.last_batch(spark, f"{folder}/carried", before=batch_id)
        carried = spark.createDataFrame([], schema) if earlier is None else spark.read.schema(schema).parquet(f"{folder}/carried/batch={earlier}")
        rows = batch.persist()  # read several times; the plan of the stream runs once
        try:
            out, left = step(rows, carried)
            out.write.mode("overwrite").parquet(f"{folder}/table/batch={batch_id}")
            left.write.mode("overwrite").parquet(f"{folder}/carried/batch={batch_id}")
        finally:
            rows.unpersist()

    return write


# ---------------------------------------------------------------- running quantities

QUANTITY_STATE = "daily string, total bigint"


def add_quantities(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The total of each category and of all of them after every record (``seq``, ``daily``, ``message``)."""
    amounts = rows.select("seq", "daily", F.coalesce("message", F.lit(0)).cast("long").alias("_n"))
    totals = prefix_aggregate(prefix_aggregate(amounts, "_n", "seq", "_category", ["daily"]), "_n", "seq", "_all")
    before = carried.toDF("_daily", "_total")
    joined = totals.join(before, totals["daily"].eqNullSafe(before["_daily"]), "left")
    out = joined.select(
        "seq", "daily",
        (F.col("_category") + F.coalesce("_total", F.lit(0))).alias("category_total"),
        (F.col("_all") + F.coalesce(carried.agg(F.sum("total")).scalar(), F.lit(0))).alias("running_total"),
    )
    left = carried.unionByName(amounts.select("daily", F.col("_n").alias("total"))).groupBy("daily").agg(F.sum("total").alias("total"))
    return out, left


def running_quantity_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Cumulative quantities per category and over all, one row per record, kept up by a stream."""
    folder = run_folder(spark, "running_quantity_stream", run)
    rows = io.table_stream(spark, data_dir, "daily_messages", max_files_per_trigger).select("seq", "daily", "message")
    writer = rows.dropDuplicates(["seq"]).writeStream.foreachBatch(carrying_writer(folder, QUANTITY_STATE, add_quantities))
    io.run_until_caught_up(writer, f"{folder}/checkpoint")
    return spark.read.schema("seq bigint, daily string, category_total bigint, running_total bigint").parquet(f"{folder}/table").drop("batch")


# ---------------------------------------------------------------- sliding count windows

READING_STATE = "sensor_id string, seq bigint, count bigint, _n bigint"


def fire_sliding_windows(size: int, slide: int) -> Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """Per sensor, at every ``slide``-th reading the sum of the last ``size``.  The last readings
    of each sensor are handed on, each with its number."""

    def step(rows: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
        readings = tl.sensor_readings(rows).select("sensor_id", "seq", F.col("count").cast("long").alias("count"))
        before = carried.groupBy("sensor_id").agg(F.max("_n").alias("_before"))
        numbered = arrival_number(readings, "seq", "_at", ["sensor_id"]).join(before, "sensor_id", "left")
        numbered = numbered.select("sensor_id", "seq", "count", (F.col("_at") + F.coalesce("_before", F.lit(0))).alias("_n"))
        known = carried.withColumn("_fires", F.lit(False)).unionByName(numbered.withColumn("_fires", F.lit(True)))
        out = sliding_firings(known, ["sensor_id"], "seq", "count", size, slide, fires="_fires").withColumnRenamed("total", "total_count")
        newest = known.groupBy("sensor_id").agg(F.max("_n").alias("_last"))
        left = known.join(newest, "sensor_id").where(F.col("_n") > F.col("_last") - (size - 1)).select("sensor_id", "seq", "count", "_n")
        return out, left

    return step


def sensor_sliding_count_totals_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """At every third reading of a sensor, the total of its last five, kept up by a stream."""
    folder = run_folder(spark, "sensor_sliding_count_totals_stream", run)
    lines = io.table_stream(spark, data_dir, "sensor_lines", max_files_per_trigger)
    writer = lines.writeStream.foreachBatch(carrying_writer(folder, READING_STATE, fire_sliding_windows(5, 3)))
    io.run_until_caught_up(writer, f"{folder}/checkpoint")
    return spark.read.schema("sensor_id string, firing int, last_seq bigint, total_count bigint").parquet(f"{folder}/table").drop("batch")

"""The live sales board: totals kept by a stream, and a timer that publishes them.

The stream sums the sales of each category and local day, however late they come.
Every micro-batch writes the whole board under its number, a row per day and
category, so a refresh reads one small folder after any number of micro-batches.
The timer runs on its own: it publishes the day's board every second, categories
without a new sale included, also while no sale comes in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.times import format_local_seconds, local_day
from ordertide.operators.sales import MONEY
from ordertide.session import run_folder
from ordertide.streaming import io
from ordertide.streaming.carried import FILES_PER_TRIGGER, carrying_writer

TOTALS = "day date, category string, total decimal(38,12), newest timestamp"


def day_totals(sales: DataFrame) -> DataFrame:
    """The changed totals of a stream of sales, each sale counted once."""
    unique = sales.select("seq", "category", "price", "sold_at").dropDuplicates(["seq"])
    return unique.groupBy(local_day("sold_at").alias("day"), "category").agg(
        F.sum(F.col("price").cast(MONEY)).alias("total"), F.max("sold_at").alias("newest"))


def replace_totals(changed: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The whole table of totals, with the changed ones in place of the old."""
    kept = totals.join(changed.select("day", "category"), ["day", "category"], "left_anti").unionByName(changed)
    return changed, kept


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board of every day: each category's total, the day's total, and the rank of the best three.

    Equal totals, compared to six places, are ranked by name."""
    last = io.last_batch(spark, f"{folder}/carried")
    totals = spark.createDataFrame([], TOTALS) if last is None else spark.read.schema(TOTALS).parquet(f"{folder}/carried/batch={last}")
    by_day = Window.partitionBy("day")
    rank = F.row_number().over(by_day.orderBy(F.round("total", 6).desc_nulls_last(), "category"))
    return totals.select(
        "day", "category", F.col("total").cast("double").alias("total_price"), F.sum("total").over(by_day).cast("double").alias("day_total"),
        F.when((rank <= 3) & F.col("total").isNotNull(), rank).cast("int").alias("top_rank"), F.max("newest").over(by_day).alias("newest"))


def refresh(spark: SparkSession, folder: str, second: int | None = None) -> DataFrame:
    """The board of the current local day, stamped with the time of the refresh.

    ``second`` is that time in epoch seconds.  A replay of old sales leaves it out, and
    gets the first whole second after the newest sale."""
    board = read_board(spark, folder)
    now = F.floor(F.unix_micros(board.agg(F.max("newest")).scalar()) / 1_000_000) + 1 if second is None else F.lit(second)
    today = board.where(F.col("day") == local_day(F.timestamp_seconds(now)))
    return today.select("category", "total_price", "day_total", "top_rank", format_local_seconds(now.cast("long")).alias("date_time"))


def start_timer(
    spark: SparkSession, folder: str, publish: Callable[[DataFrame], None], clock: Callable[[], int | None], every: str = "1 second"
):
    """Publish a refresh ``every`` second until the returned query is stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return ticks.writeStream.foreachBatch(lambda _, __: publish(refresh(spark, folder, clock()))).trigger(processingTime=every).start()


def live_sales_board_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """The sales board of every day after all sales have been read.  Refreshes go to the folder
    ``refreshes`` of the run while the stream reads."""
    folder = run_folder(spark, "live_sales_board_stream", run)
    sales = io.table_stream(spark, data_dir, "category_sales", max_files_per_trigger)
    writer = day_totals(sales).writeStream.outputMode("update").foreachBatch(carrying_writer(folder, TOTALS, replace_totals))
    publish = lambda board: board.write.mode("append").parquet(f"{folder}/refreshes")
    timer = start_timer(spark, folder, publish, clock=lambda: None)
    try:
        io.run_until_caught_up(writer, f"{folder}/checkpoint")
    finally:
        timer.stop()
    publish(refresh(spark, folder))
    return read_board(spark, folder).drop("newest")

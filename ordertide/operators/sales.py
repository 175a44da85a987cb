"""Day-to-date sales per category on a local (UTC+8) day.

The sales board of an online shop: totals per category per local day, the
day's grand total, the top three categories, and a per-second refresh that
re-emits every category's running total even when nothing changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.copies import drop_copies
from ordertide.functions.times import format_local_seconds, local_day, local_day_end_seconds

# Summing prices as decimals keeps totals exact and independent of the order in
# which partial sums are merged; twelve places keep fractions of a cent.
MONEY = "decimal(28,12)"


def unique_sales(sales: DataFrame) -> DataFrame:
    """One row per sale: redelivered copies share ``seq`` and are identical."""
    return drop_copies(sales.select("seq", "category", "price", "sold_at"))


def category_day_totals(sales: DataFrame) -> DataFrame:
    """Sales total and count per category per local day (a one-day tumbling
    window starting at 16:00 UTC)."""
    return (
        unique_sales(sales)
        .groupBy(local_day("sold_at").alias("day"), "category")
        .agg(
            F.sum(F.col("price").cast(MONEY)).cast("double").alias("total_price"),
            F.count(F.lit(1)).alias("sale_count"),
        )
    )


def day_totals(sales: DataFrame) -> DataFrame:
    """Sales since local midnight across all categories, per local day."""
    return (
        unique_sales(sales)
        .groupBy(local_day("sold_at").alias("day"))
        .agg(
            F.sum(F.col("price").cast(MONEY)).cast("double").alias("day_total"),
            F.count(F.lit(1)).alias("sale_count"),
        )
    )


def top_categories(sales: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling categories of each local day, with the day total.

    Ranking runs on the aggregated (day, category) rows, so the window holds
    at most one row per category per day.
    """
    totals = (
        unique_sales(sales)
        .groupBy(local_day("sold_at").alias("day"), "category")
        .agg(F.sum(F.col("price").cast(MONEY)).alias("t"))
    )
    by_day = Window.partitionBy("day")
    ranked = totals.select(
        "day",
        "category",
        "t",
        F.sum("t").over(by_day).alias("day_t"),
        F.row_number()
        .over(by_day.orderBy(F.col("t").desc_nulls_last(), "category"))
        .alias("rank"),
    )
    return ranked.where(F.col("t").isNotNull() & (F.col("rank") <= n)).select(
        "day",
        F.col("rank").cast("int").alias("rank"),
        "category",
        F.col("t").cast("double").alias("total_price"),
        F.col("day_t").cast("double").alias("day_total"),
    )


def per_second_board(sales: DataFrame) -> DataFrame:
    """The sales board refreshed every second.

    For each category and local day, from the first whole second after the
    category's first sale of that day up to the end of the day (but not past
    the first second after the latest sale seen), one row per second with the
    day-to-date total of sales strictly before that second.

    Only the per-second sale sums are shuffled and ordered: each second with
    sales carries its running total forward to the next second with sales, and
    the seconds in between are generated in place as the last step, so the
    (often much larger) board itself is never sorted or shuffled.
    """
    s = unique_sales(sales).select(
        "category",
        local_day("sold_at").alias("day"),
        # A sale counts from the first tick strictly after it.
        (F.floor(F.unix_micros("sold_at") / 1_000_000) + 1).alias("tick"),
        F.col("price").cast(MONEY).alias("price"),
    )
    per_tick = s.groupBy("category", "day", "tick").agg(F.sum("price").alias("amount"))
    last_seen = per_tick.agg(F.max("tick")).scalar()
    by_day = Window.partitionBy("category", "day").orderBy("tick")
    steps = per_tick.select(
        "category",
        "tick",
        F.sum("amount").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.lead("tick").over(by_day).alias("next_tick"),
        F.least(local_day_end_seconds("day") - 1, last_seen).alias("last_tick"),
    )
    upto = F.least(F.coalesce(F.col("next_tick") - 1, F.col("last_tick")), F.col("last_tick"))
    # The steps are few and small, so adaptive execution would pack them into
    # one partition; each step expands to up to a day of rows, so spread them
    # over every core before expanding.
    spread = steps.where(F.col("tick") <= upto).repartition(
        sales.sparkSession.sparkContext.defaultParallelism
    )
    board = spread.select(
        "category", "running", F.explode(F.sequence("tick", upto)).alias("t")
    )
    return board.select(
        "category",
        F.col("running").cast("double").alias("total_price"),
        format_local_seconds("t").alias("date_time"),
    )

"""Time windows, count windows and event-time lateness in batch form.

Time windows use Spark's ``window()`` (epoch-aligned, half-open).  Count
windows and lateness depend on arrival order, so they are computed from
skew-proof running aggregates (:mod:`ordertide.operators.prefix`) instead of a
single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.prefix import DEFAULT_ROWS_PER_BUCKET, arrival_number, prefix_aggregate, running


def window_totals(
    df: DataFrame,
    clock: str,
    keys: Sequence[str],
    aggs: Sequence[Column],
    size: str,
    slide: str | None = None,
) -> DataFrame:
    """Aggregates per key and time window ``[start, start + size)`` (sliding by
    ``slide`` when given), with ``window_start`` and ``window_end`` columns."""
    w = F.window(clock, size, slide) if slide else F.window(clock, size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "_w")]
    return out.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest
    )


def with_watermark_before(
    df: DataFrame,
    event_ms: str,
    order: str,
    delay_ms: int,
    out: str = "watermark_ms",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add the event-time watermark in force when each row arrives: the
    greatest ``event_ms`` among rows earlier in ``order``, minus ``delay_ms``
    (null for the first row)."""
    with_max = prefix_aggregate(
        df, event_ms, order, "_seen", agg="max", inclusive=False, rows_per_bucket=rows_per_bucket
    )
    return with_max.withColumn(out, F.col("_seen") - F.lit(delay_ms)).drop("_seen")


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    size: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Tumbling count windows: per key, the sum of ``value`` over each complete
    run of ``size`` rows in ``order``; an incomplete last run gives nothing.
    Output: keys, ``window_index`` (1-based), ``last_seq`` and ``total``."""
    numbered = arrival_number(df, order, "_n", keys, rows_per_bucket)
    runs = numbered.groupBy(*keys, F.ceil(F.col("_n") / size).alias("window_index")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(order).alias("last_seq"),
        F.sum(value).cast("long").alias("total"),
    )
    return runs.where(F.col("_rows") == size).select(
        *keys, F.col("window_index").cast("int").alias("window_index"), "last_seq", "total"
    )


def sliding_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    size: int,
    slide: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Sliding count windows: per key, at every ``slide``-th row, the sum of
    ``value`` over the last ``size`` rows (fewer at the start).

    Row ``n`` belongs to the firings ``m`` with ``slide*m - size < n <= slide*m``,
    at most ``ceil(size / slide)`` of them, so each row is copied that many
    times and the firings are ordinary groups.  Output: keys, ``firing``,
    ``last_seq`` and ``total``."""
    return sliding_firings(arrival_number(df, order, "_n", keys, rows_per_bucket), keys, order, value, size, slide)


def sliding_firings(
    numbered: DataFrame, keys: Sequence[str], order: str, value: str, size: int, slide: int, fires: str | None = None
) -> DataFrame:
    """The sliding count windows of rows that have their number within ``keys`` in ``_n``.  With
    a flag column ``fires``, only windows that end in a row with it are given."""
    lo = F.ceil(F.col("_n") / slide)
    hi = F.floor((F.col("_n") + size - 1) / slide)
    exploded = numbered.withColumn("firing", F.explode(F.sequence(lo, hi)))
    ends = F.col("_n") == F.col("firing") * slide
    fired = exploded.groupBy(*keys, "firing").agg(
        F.max(F.when(ends if fires is None else ends & F.col(fires), F.col(order))).alias("last_seq"),
        F.sum(value).cast("long").alias("total"),
    )
    return fired.where(F.col("last_seq").isNotNull()).select(
        *keys, F.col("firing").cast("int").alias("firing"), "last_seq", "total"
    )


def count_triggered_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    every: int,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key, the cumulative sum of ``value`` (null adds 0) reported at every
    ``every``-th row; the rows after the last report are never reported.
    Output: keys, ``firing``, ``last_seq`` and ``running_sum``."""
    run = running(
        df,
        {"_n": F.lit(1).cast("long"), "_s": F.coalesce(F.col(value).cast("long"), F.lit(0))},
        order,
        keys,
        rows_per_bucket=rows_per_bucket,
    )
    fired = run.where(F.col("_n") % every == 0)
    return fired.select(
        *keys,
        (F.col("_n") / every).cast("int").alias("firing"),
        F.col(order).alias("last_seq"),
        F.col("_s").alias("running_sum"),
    )

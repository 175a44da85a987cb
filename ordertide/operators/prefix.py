"""Running (prefix) aggregates in arrival order without a single-task window.

A running total "per record, in ``seq`` order" is a window ordered by ``seq``.
Written naively (``Window.orderBy(seq)`` with no partition, or partitioned by a
hot key) it moves every row, or a third of them, into one task.  Here the
order column is cut into contiguous ranges ("buckets") of roughly
``rows_per_bucket`` rows:

1. a running aggregate inside each ``(keys, bucket)`` partition, which spreads
   even the hottest key over many tasks;
2. one total per ``(keys, bucket)``, which partial aggregation computes before
   the shuffle;
3. an exclusive running aggregate over those totals - a table with at most
   one row per bucket and key;
4. a join that adds each bucket's offset back.

Bucket bounds are approximate quantiles of the order column, from one lazy scalar
subquery, so the result stays one declarative plan and gaps or outliers in the
order column don't fill a bucket.
Without keys the offsets table has at most ``MAX_BUCKETS`` rows and is
broadcast; with keys its size depends on the data, so the join is left to
adaptive execution, which broadcasts it only when the runtime size is below the
broadcast threshold, and otherwise joins on plain equality so the large side
keeps the partitioning of its window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 21
MAX_BUCKETS = 1 << 12

_QUANTILES = ", ".join(f"{i / MAX_BUCKETS}D" for i in range(1, MAX_BUCKETS))

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(agg: str, offset: Column, part: Column) -> Column:
    """Merge the aggregate of earlier buckets with the one inside the bucket.
    Nulls mean "no value yet", so an all-null prefix stays null."""
    if agg == "sum":
        return F.when(offset.isNull() & part.isNull(), F.lit(None)).otherwise(
            F.coalesce(offset, F.lit(0)) + F.coalesce(part, F.lit(0))
        )
    if agg == "max":
        return F.greatest(offset, part)
    return F.least(offset, part)


def with_order_buckets(
    df: DataFrame,
    order: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    bucket_col: str = "_bucket",
) -> DataFrame:
    """Add a bucket id: contiguous ranges of the numeric column ``order`` with
    about ``rows_per_bucket`` rows each, or more where ``MAX_BUCKETS`` are not
    enough.  Rows with equal values share a bucket."""
    cuts = F.expr(f"percentile_approx(`{order}`, array({_QUANTILES}), {4 * MAX_BUCKETS})")
    found = df.agg(F.count(order).alias("rows"), cuts.alias("cuts"))
    # every how many of the quantiles a bucket ends
    every = F.greatest(F.ceil(F.lit(float(MAX_BUCKETS * rows_per_bucket)) / F.greatest("rows", F.lit(1))), F.lit(1))
    bounds = found.select(F.filter("cuts", lambda _, i: (i + 1) % every == 0)).scalar()

    def search(at: Column, jump: Column) -> Column:
        return F.when(F.get(F.col("_bounds"), at + jump - 1) < F.col(order), at + jump).otherwise(at)

    jumps = F.array(*[F.lit(MAX_BUCKETS >> i) for i in range(1, MAX_BUCKETS.bit_length())])
    return df.withColumn("_bounds", bounds).withColumn(bucket_col, F.aggregate(jumps, F.lit(0), search).cast("long")).drop("_bounds")


def _blank(type_name: str) -> Column:
    """A fixed value of the given type, standing in for null in a key."""
    if type_name == "string":
        return F.lit("")
    if type_name == "date":
        return F.date_from_unix_date(F.lit(0))
    if type_name.startswith("timestamp"):
        return F.timestamp_seconds(F.lit(0)).cast(type_name)
    if type_name == "boolean":
        return F.lit(False)
    if type_name == "binary":
        return F.lit(b"")
    return F.lit(0).cast(type_name)


def _non_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each nullable key by a null flag and a never-null value, so groups
    with a null key are joined with plain equality.  Plain equality keeps the
    hash partitioning of the window, so joining the offsets back does not move
    the large side again."""
    out: list[str] = []
    for i, k in enumerate(keys):
        field = df.schema[k]
        if not field.nullable:
            out.append(k)
            continue
        blank = _blank(field.dataType.simpleString())
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), blank))
        out += [f"_kn{i}", f"_kv{i}"]
    return df, out


def running(
    df: DataFrame,
    values: dict[str, str | Column],
    order: str | Sequence[str],
    keys: Sequence[str] = (),
    agg: str = "sum",
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add one running ``agg`` column per entry of ``values`` (output name to
    value): the aggregate over rows of the same ``keys`` that come earlier in
    ``order`` (and, if ``inclusive``, the row itself).

    ``order`` is a column or a list of columns giving a total order within
    ``keys``; the first must be numeric and is used to cut buckets.  Nulls are
    skipped, so a prefix with no value is null."""
    orders = [order] if isinstance(order, str) else list(order)
    fn = _AGGS[agg]
    tmp = {out: f"_v{i}" for i, out in enumerate(values)}
    b = df
    for out, v in values.items():
        b = b.withColumn(tmp[out], F.col(v) if isinstance(v, str) else v)
    b, group = _non_null_keys(b, list(keys))
    b = with_order_buckets(b, orders[0], rows_per_bucket)

    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(*orders)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    within = b.select("*", *[fn(t).over(w).alias(f"_p{t}") for t in tmp.values()])

    totals = b.groupBy(*group, "_bucket").agg(*[fn(t).alias(f"_t{t}") for t in tmp.values()])
    ow = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bucket", *[fn(f"_t{t}").over(ow).alias(f"_o{t}") for t in tmp.values()]
    )
    if not keys:
        # One row per bucket, and there are at most MAX_BUCKETS buckets.
        offsets = F.broadcast(offsets)
    joined = within.join(offsets, [*group, "_bucket"], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[_combine(agg, F.col(f"_o{t}"), F.col(f"_p{t}")).alias(out) for out, t in tmp.items()],
    )


def prefix_aggregate(
    df: DataFrame,
    value: str | Column,
    order: str | Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    agg: str = "sum",
    inclusive: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the running ``agg`` of ``value`` (see :func:`running`)."""
    return running(df, {out: value}, order, keys, agg, inclusive, rows_per_bucket)


def arrival_number(
    df: DataFrame,
    order: str | Sequence[str],
    out: str,
    keys: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    weight: str | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... within ``keys`` in ``order`` (a skew-proof row_number).
    A row that stands for several, as many as ``weight`` says, gets the last one's number."""
    step = F.lit(1) if weight is None else F.col(weight)
    return running(df, {out: step.cast("long")}, order, keys, "sum", True, rows_per_bucket)

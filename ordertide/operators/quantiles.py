"""Exact medians per group, also where one group holds a large part of all rows.

The built-in exact median gathers all values of a group in one task.  Here the
values are numbered within their group by a running count that spreads a large
group over many tasks, and the one or two middle values are picked by number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.prefix import DEFAULT_ROWS_PER_BUCKET, arrival_number


def group_medians(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The keys and the median of the numbers in ``value``: the middle one, or the mean of the
    two middle ones.  Nulls are skipped, and a group without a value is left out."""
    present = df.where(F.col(value).isNotNull()).select(*keys, value)
    # Equal values are counted once and weigh as many rows, so a value that repeats doesn't fill a task.
    counts = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    numbered = arrival_number(counts, value, "_upto", keys, rows_per_bucket, weight="_n")
    sizes = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    same = [numbered[k].eqNullSafe(sizes[k]) for k in keys]
    placed = numbered.join(sizes, same).select(*[numbered[k] for k in keys], value, "_n", "_upto", "_size")
    # The middle places are (size + 1) div 2 and size div 2 + 1, one and the same for an odd size.
    holds = lambda place: ((place <= F.col("_upto")) & (place > F.col("_upto") - F.col("_n"))).cast("int")
    middles = holds(F.expr("(_size + 1) div 2")) + holds(F.expr("_size div 2 + 1"))
    return placed.where(middles > 0).groupBy(*keys).agg((F.sum(F.col(value) * middles) / 2).alias(out))

"""As-of joins: each row with the newest earlier row of another table.

Both sides are put into one sequence, and the newest row of the right side is
carried forward by a running maximum per key (:mod:`ordertide.operators.prefix`).
So a key that holds a third of all rows is spread over many tasks, and no pair
of rows is formed that isn't in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.prefix import DEFAULT_ROWS_PER_BUCKET, prefix_aggregate


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``left`` with ``columns`` of the ``right`` row that has the same ``key`` and the
    greatest ``order`` below that of the left row.  Every left row stays; the columns
    are null where there is no such row, or where the key is null."""
    newest = F.struct(F.col(order).alias("at"), *columns)
    empty = F.lit(None).cast(right.select(newest.alias("r")).schema["r"].dataType)
    # At equal positions the left row comes first, so it doesn't see the right one.
    both = left.select(F.struct("*").alias("_left"), F.col(key).alias("_key"), F.col(order).alias("_at"), F.lit(0).alias("_side"), empty.alias("_new"))
    both = both.unionByName(right.where(F.col(key).isNotNull()).select(
        F.lit(None).cast(both.schema["_left"].dataType).alias("_left"), F.col(key).alias("_key"), F.col(order).alias("_at"), F.lit(1).alias("_side"), newest.alias("_new")))
    carried = prefix_aggregate(both, "_new", ["_at", "_side"], "_last", ["_key"], agg="max", rows_per_bucket=rows_per_bucket)
    return carried.where("_side = 0").select("_left.*", *[F.col(f"_last.{c}").alias(c) for c in columns])

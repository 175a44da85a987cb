"""Top-k over a whole table or stream snapshot.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps
its own best ``k`` rows and only ``k`` rows per task reach the final merge, so
the work is spread and nothing unbounded reaches one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest(df: DataFrame, by: str, n: int, tie: Sequence[str] = ()) -> DataFrame:
    """The ``n`` rows with the greatest ``by`` (any of equal rows at the edge
    when no ``tie`` columns are given; otherwise smaller ``tie`` wins)."""
    order: list[Column] = [F.col(by).desc_nulls_last(), *[F.col(t).asc() for t in tie]]
    return df.orderBy(*order).limit(n)


def bounded_top_k(df: DataFrame, by: str, k: int, tie: str, rank: str = "rank") -> DataFrame:
    """Keep the ``k`` rows with the greatest ``by`` as a bounded queue would:
    rows with null ``by`` never qualify, and among equal values the one that
    arrived first (smaller ``tie``) is kept, since a newcomer that only ties the
    smallest kept row is refused.  ``rank`` 1 is the greatest."""
    if k <= 0:
        raise ValueError("k must be positive")
    order = [F.col(by).desc(), F.col(tie).asc()]
    kept = df.where(F.col(by).isNotNull()).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return kept.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))

"""Retract changelogs of a continuously updated grouped query.

A grouped query with a filter on its aggregate (``HAVING``) publishes an
update as a withdrawal of the old qualifying row and an addition of the new
one.  In batch form every input row is one update: its group's running sum
before (``s0``) and after (``s1``) the row give the changes to emit, with an
``is_add`` flag column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.operators.prefix import DEFAULT_ROWS_PER_BUCKET, running


def sum_changelog(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    qualifies: Callable[[Column], Column],
    out: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Changelog of ``SELECT keys, SUM(value) AS out ... HAVING qualifies(out)``.

    For each row in ``order``: if the group's sum changes from ``s0`` (none
    before its first value) to ``s1``, emit ``(is_add=false, s0)`` when ``s0``
    qualified, then ``(is_add=true, s1)`` when ``s1`` qualifies.  Null values
    add nothing.  Output: ``change_seq``, ``is_add``, keys, ``out``."""
    run = running(
        df,
        {"_s1": F.col(value), "_c1": F.col(value).isNotNull().cast("long")},
        order,
        keys,
        rows_per_bucket=rows_per_bucket,
    )
    earlier = F.col("_c1") - F.col(value).isNotNull().cast("long")
    s0 = F.when(earlier > 0, F.col("_s1") - F.coalesce(F.col(value), F.lit(0)))
    run = run.withColumn("_s0", s0)
    changed = ~F.col("_s0").eqNullSafe(F.col("_s1"))

    def change(is_add: bool, total: str):
        fires = changed & F.coalesce(qualifies(F.col(total)), F.lit(False))
        return F.when(fires, F.struct(F.lit(is_add).alias("is_add"), F.col(total).alias("v")))

    both = F.array(change(False, "_s0"), change(True, "_s1"))
    events = run.select(
        F.col(order).alias("change_seq"), *keys, F.explode(F.filter(both, lambda e: e.isNotNull())).alias("e")
    )
    return events.select("change_seq", F.col("e.is_add").alias("is_add"), *keys, F.col("e.v").alias(out))


def replay(changelog: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """The table a changelog leaves behind: per key, the value of the last
    addition if no withdrawal follows it."""
    newest = F.max_by(F.struct("is_add", out), F.struct("change_seq", "is_add"))
    last = changelog.groupBy(*keys).agg(newest.alias("_l"))
    return last.where(F.col("_l.is_add")).select(*keys, F.col(f"_l.{out}").alias(out))

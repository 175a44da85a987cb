"""Searches against a sorted lookup table, asked of whole tables.

``insertion_rank`` is tier assignment: for each probe, how many lookup
values lie strictly below it.  ``position_lookup`` gives the 0-based position of
a probe's exact value among the sorted lookup values, or -1.

Each distinct probe value is ranked once: it is merged with the lookup values, and a
running count over both says how many lie below.  The ranks are then joined back by
value, so neither table has to be small and a very common value costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.prefix import DEFAULT_ROWS_PER_BUCKET, prefix_aggregate


def _with_ranks(probes: DataFrame, probe: str, values: DataFrame, value: str, rows_per_bucket: int) -> DataFrame:
    """``probes`` with ``_below`` and ``_equal``: the lookup values below the probe and equal to it; null for a null probe."""
    asked = probes.select(F.col(probe).cast("double").alias("_x"), F.lit(0).alias("_n"), F.lit(True).alias("_asked"))
    known = values.select(F.col(value).cast("double").alias("_x"), F.lit(1).alias("_n"), F.lit(False).alias("_asked"))
    merged = asked.unionByName(known).where(F.col("_x").isNotNull()).groupBy("_x").agg(F.sum("_n").alias("_equal"), F.max("_asked").alias("_asked"))
    counted = prefix_aggregate(merged, "_equal", "_x", "_below", inclusive=False, rows_per_bucket=rows_per_bucket).where("_asked")
    ranks = counted.select("_x", F.coalesce("_below", F.lit(0)).cast("int").alias("_below"), "_equal")
    return probes.join(ranks, F.col(probe).cast("double") == F.col("_x"), "left")


def insertion_rank(
    probes: DataFrame, probe: str, values: DataFrame, value: str, out: str = "rank", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out``: the number of ``values`` rows (repeats counted) strictly below
    the probe; null for a null probe."""
    return _with_ranks(probes, probe, values, value, rows_per_bucket).select(*probes.columns, F.col("_below").alias(out))


def position_lookup(
    probes: DataFrame, probe: str, values: DataFrame, value: str, out: str = "position", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out``: the index of the first value equal to the probe in the sorted
    values (the number of values below it), -1 when none is equal, or null for a null probe."""
    position = F.when(F.col("_equal") > 0, F.col("_below")).when(F.col("_equal") == 0, -1)
    return _with_ranks(probes, probe, values, value, rows_per_bucket).select(*probes.columns, position.alias(out))

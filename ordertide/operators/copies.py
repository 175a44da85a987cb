"""Dropping redelivered copies.

Captured streams repeat a record when a producer or connector retries; the
copies share the record's id (``seq`` or topic position) and are identical in
every column.  Dropping them is therefore a plain ``DISTINCT`` over the
selected columns (which must include the id): a hash aggregate whose map side
already collapses the copies inside each task, so even a record repeated a
huge number of times sends one row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per record id; ``df`` must carry the id column."""
    return df.distinct()

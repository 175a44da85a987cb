"""Appending rows to a relational table through JDBC.

``append_rows`` writes a DataFrame with Spark's JDBC writer (one connection per
task, batched inserts).  ``idempotent_batch_writer`` is the ``foreachBatch``
form for streams: after a micro-batch is appended it records the batch id in
the shared folder, and a retried batch whose id is recorded is skipped, so a
batch is not appended twice.  A primary key on the target table closes the
remaining window (a failure between the append and the record).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.streaming.io import path_exists


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], partitions: int | None = None) -> None:
    """Append ``df`` to ``table``; ``partitions`` caps the number of concurrent
    connections."""
    out = df.coalesce(partitions) if partitions else df
    out.write.jdbc(url=url, table=table, mode="append", properties=properties)


def idempotent_batch_writer(
    url: str, table: str, properties: dict[str, str], marker_folder: str
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{marker_folder}/batch={batch_id}"
        if path_exists(spark, marker):
            return
        append_rows(batch, url, table, properties)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(marker)

    return write


def read_snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A table's current rows, read in ``partitions`` parallel range queries on
    ``partition_column`` when given (the snapshot phase of change capture)."""
    if partition_column is None:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )

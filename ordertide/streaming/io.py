"""Stream sources and idempotent table sinks.

``latest_table_writer`` keeps a table current from an update-mode stream
without a transactional table format: each micro-batch's changed rows are
written to their own ``batch=<id>`` folder (a retried batch overwrites its own
folder, so it is never applied twice) and :func:`read_latest` returns the newest
row per key.  Rows flagged as withdrawn drop out of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table's Parquet files as a stream: those of the folder ``<name>.parquet``,
    or files in ``data_dir`` whose name matches the table.  New files are picked up
    as they arrive."""
    folder = f"{data_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, folder):
        return folder_stream(spark, folder, spark.read.parquet(folder).schema, max_files_per_trigger)
    pattern = f"{name}*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(data_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on the (possibly remote) file system is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The greatest micro-batch number that has a finished folder ``batch=<number>`` (below
    ``before``), from the names of the folders alone."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(p):
        return None
    names = (status.getPath().getName() for status in files.listStatus(p))
    numbers = sorted((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), reverse=True)
    finished = (n for n in numbers if (before is None or n < before) and path_exists(spark, f"{folder}/batch={n}/_SUCCESS"))
    return next(finished, None)


def latest_table_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows under
    ``folder/batch=<id>``; idempotent on the batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def _latest(changes: DataFrame, keys: Sequence[str], newest: str | None = None) -> DataFrame:
    cols = [c for c in changes.columns if c not in (*keys, "batch")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols, "batch"), F.struct(*filter(None, [newest, "batch"]))).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols], F.col("_r.batch").alias("batch"))


def _changes_since_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written after the newest compacted snapshot, plus that snapshot."""
    changes = spark.read.parquet(folder)
    snapshots = f"{folder}_compacted"
    if not path_exists(spark, snapshots):
        return changes
    stored = spark.read.parquet(snapshots)
    upto = stored.agg(F.max("upto")).first()[0]
    base = stored.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(changes.where(F.col("batch") > upto))


def read_latest(spark: SparkSession, folder: str, keys: Sequence[str], live: str | None = None, newest: str | None = None) -> DataFrame:
    """The table kept by :func:`latest_table_writer`: the newest row per key,
    without rows whose ``live`` flag is false.  The newest row has the greatest
    ``newest`` column, so that rows may arrive out of order; without one it is
    that of the last micro-batch."""
    out = _latest(_changes_since_snapshot(spark, folder), keys, newest).drop("batch")
    if live:
        out = out.where(F.col(live)).drop(live)
    return out


def compact_latest(spark: SparkSession, folder: str, keys: Sequence[str], newest: str | None = None) -> int | None:
    """Write the current table as a snapshot that later reads start from, so a
    long-running stream's reads do not scan every micro-batch folder.  Nothing
    is deleted; returns the last batch the snapshot covers."""
    current = _latest(_changes_since_snapshot(spark, folder), keys, newest)
    upto = current.agg(F.max("batch")).first()[0]
    if upto is None:
        return None
    current.write.mode("overwrite").parquet(f"{folder}_compacted/upto={upto}")
    return upto


def run_until_caught_up(writer, checkpoint: str, timeout_s: float | None = None, trigger: dict | None = None):
    """Start a stream with a checkpoint and, with the default trigger, process
    everything available now, then stop.  A later run with the same checkpoint
    resumes where this one stopped."""
    trig = trigger or {"availableNow": True}
    q = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        q.awaitTermination(timeout_s)
        if q.exception():
            raise q.exception()
    return q


def stamp_arrival(df: DataFrame, column: str = "arrived_at") -> DataFrame:
    """Processing-time jobs: stamp each record with the clock when it is read.
    A replayable source should prefer its own record timestamp, since this
    stamp changes when a stream is re-run."""
    return df.withColumn(column, F.current_timestamp())


def console_writer(df: DataFrame, label: str | None = None, mode: str = "append"):
    """Print each micro-batch's rows, optionally after a label column; changelog
    rows print as ``(is_add, row)`` pairs when ``df`` has an ``is_add`` column."""
    out = df if label is None else df.select(F.lit(label).alias("label"), "*")
    return out.writeStream.format("console").outputMode(mode).option("truncate", "false")

"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC clock, AQE on, UI off)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ordertide")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, materialised tables and lineage cuts all live here,
    because a folder on one machine's disk does not survive losing that
    executor.  The folder must be set by whoever configures the cluster.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        # The session's root for stream checkpoints is shared storage as well.
        folder = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running stateful or streaming jobs"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str, run: str | None = None) -> str:
    """The sub-folder of the shared folder for one run of a job.  A stream that is started
    again under the same ``run`` finds its checkpoint and table there; without a name the
    run gets a new folder."""
    return f"{shared_dir(spark)}/{name}/{run or uuid.uuid4().hex}"


def has_shared_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def cut_lineage(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the
    written copy.  Used where a costly intermediate (parsed JSON, a watermark
    pass) feeds several branches of the next step, which would otherwise
    recompute it; the copy survives the loss of any executor.  Without a
    shared folder the plan is left as it is: the same result, recomputed."""
    if not has_shared_dir(df.sparkSession):
        return df
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

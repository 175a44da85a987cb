"""Topic records: reading JSON topics leniently or strictly, start positions,
and writing records back to a topic.

A topic record has Kafka's columns ``key, value`` (bytes), ``topic``,
``partition``, ``offset`` and ``timestamp``.  The functions here work on any
DataFrame with those columns - a Kafka source, or files holding captured
records - so the parsing is the same in batch and streaming.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import jsonfields as jf


def value_text(value: str = "value") -> Column:
    """The record value decoded as UTF-8 text (null stays null)."""
    return F.col(value).cast("string")


def with_parsed_value(records: DataFrame) -> DataFrame:
    """Add ``_text`` (decoded value), ``_v`` (VARIANT) and ``_is_object``."""
    text = value_text()
    df = records.withColumn("_text", text).withColumn("_v", jf.parse_value(F.col("_text")))
    return df.withColumn("_is_object", jf.is_object(F.col("_text"), F.col("_v")))


def lenient_records(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object; null, invalid and non-object values
    are skipped."""
    return with_parsed_value(records).where(F.col("_is_object"))


def fail_unless(records: DataFrame, ok: Column, message: str) -> DataFrame:
    """``records``, or a runtime error when ``ok`` is false for one of them.

    The check is a filter, so it runs whichever columns are read.  The random number
    (the sum is always above 0) keeps Spark from moving it before an earlier join or
    after a later filter, which would check other records than these.  The sum is
    there because Spark drops a plain comparison of a random number with 0."""
    return records.where(F.when(ok, F.rand() + 1 > 0).otherwise(F.raise_error(F.lit(message)).cast("boolean")))


def records_from(records: DataFrame, start: str) -> DataFrame:
    """Per partition, the first record whose timestamp is at or after ``start``
    and every later record of that partition (by offset), whatever their
    timestamps; a partition with no such record gives nothing.

    This is how a consumer positioned by time reads a topic.  The start offsets
    form a table with one row per topic partition."""
    starts = (
        records.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start"))
    )
    joined = records.join(starts, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("_start")).drop("_start")


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str | Sequence[str],
    starting: str = "latest",
    starting_timestamp: int | None = None,
    stream: bool = True,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic as a DataFrame of records, committed records only.

    ``starting`` is ``earliest``, ``latest`` or a JSON offsets spec;
    ``starting_timestamp`` (epoch ms) positions every partition at its first
    record at or after that time.  The streaming source picks up partitions
    added while the query runs.  Needs the Spark Kafka connector on the
    classpath."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", names)
        .option("kafka.isolation.level", "read_committed")
        .option("includeHeaders", "true")
    )
    if starting_timestamp is not None:
        r = r.option("startingTimestamp", str(starting_timestamp))
    else:
        r = r.option("startingOffsets", starting)
    for k, v in (extra or {}).items():
        r = r.option(k, v)
    return r.load()


def to_topic_records(
    df: DataFrame, value: Column, key: Column | None = None, partition: Column | None = None
) -> DataFrame:
    """Rows shaped for a Kafka sink: text ``value``, optional ``key`` and
    ``partition``.  Without a key the producer spreads records round-robin."""
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols)


def with_seq_header(records: DataFrame) -> DataFrame:
    """Topic records whose ``seq`` column has become a record header, where :func:`seq_header`
    finds it after the topic; a topic itself has no such column."""
    header = F.struct(F.lit("seq").alias("key"), F.encode(F.col("seq").cast("string"), "UTF-8").alias("value"))
    return records.withColumn("headers", F.array(header)).drop("seq")


def seq_header() -> Column:
    """The ``seq`` of a record with headers, by which a reader drops records that were sent twice."""
    seq = F.filter("headers", lambda header: header["key"] == "seq")
    return F.get(seq, 0)["value"].cast("string").cast("long")


def write_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write topic records; a stream needs a checkpoint folder.  Spark's Kafka
    sink is at-least-once, so records should carry an id (``seq``) that readers
    de-duplicate on; it is sent as a header."""
    if "seq" in df.columns:
        df = with_seq_header(df)
    if df.isStreaming:
        return (
            df.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None

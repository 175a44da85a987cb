"""The change-capture flow as two streaming jobs joined by a topic.

1. ``publish_order_changes``: captured change records of the order table
   become envelope records with key (order id), partition (scene hash) and
   ``seq`` carried beside the value, written to the order topic.
2. ``revenue_from_envelopes``: a second job reads the envelope topic, drops
   deletes before reading the after image, and emits the running revenue per
   change.

Each job keeps its own checkpoint, so either can stop and resume.  The running
total follows ``seq`` inside each micro-batch and carries over between
micro-batches, so micro-batches must follow ``seq`` order: a consumer of a
multi-partition topic should take whole time slices per micro-batch.  With Kafka
the topic is ``sources.topics.write_kafka`` / ``read_kafka`` (``seq`` goes in a
record header); any streaming file sink works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.plans.changes import orders_topic_records
from ordertide.sources import changefeed as cf

ENVELOPE_DDL = (
    f"database string, tableName string, type string, "
    f"before struct<{cf.ORDER_IMAGE_DDL}>, after struct<{cf.ORDER_IMAGE_DDL}>"
)


def publish_order_changes(changes: DataFrame) -> DataFrame:
    """Topic records ``seq, key, value, partition`` of a stream of captured
    change records, each log position once."""
    unique = changes.dropDuplicates(["seq"])
    return orders_topic_records(unique, drop_copies=False)


def envelope_changes(records: DataFrame) -> DataFrame:
    """Envelope topic records parsed into ``seq, type, before, after`` (typed
    order images)."""
    env = F.from_json(F.col("value").cast("string"), ENVELOPE_DDL)
    return records.select("seq", env.alias("e")).select(
        "seq", F.col("e.type").alias("type"), F.col("e.before").alias("before"), F.col("e.after").alias("after")
    )


def revenue_amounts(records: DataFrame) -> DataFrame:
    """``seq, charge`` of every non-delete change on the envelope topic; deletes
    are dropped before the after image is read."""
    ch = envelope_changes(records).where(F.col("type").isin(*cf.CHANGE_TYPES))
    return ch.select("seq", F.col("after.charge").alias("charge"))

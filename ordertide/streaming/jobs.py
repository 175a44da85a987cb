"""Streaming jobs.

Each ``*_stream`` builder takes a streaming DataFrame and returns the stream
to write; each job function of ``(spark, data_dir)`` reads the table as a
stream with a checkpoint in the shared folder, runs until it has caught up,
and returns the content of its sink table.  Called again with the same ``run``,
it goes on from there with the files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ordertide.functions.times import local_day
from ordertide.operators.sales import MONEY
from ordertide.session import run_folder
from ordertide.sources import text_lines as tl
from ordertide.streaming import io, state

# Files per micro-batch when a table is replayed as a stream.  It bounds how
# many rows one key brings into a keyed-state function in one micro-batch
# (Kafka sources bound it with maxOffsetsPerTrigger instead).
FILES_PER_TRIGGER = 64



# ---------------------------------------------------------------- category totals


def day_totals_stream(sales: DataFrame) -> DataFrame:
    """Running totals per (local day, category) as an update-mode stream.
    Redelivered copies (same ``seq``) are dropped across micro-batches."""
    unique = sales.dropDuplicates(["seq"])
    return unique.groupBy(local_day("sold_at").alias("day"), "category").agg(
        F.sum(F.col("price").cast(MONEY)).cast("double").alias("total_price"),
        F.count(F.lit(1)).alias("sale_count"),
    )


def category_day_totals_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """Day-to-date category totals kept current in an upserted table."""
    folder = run_folder(spark, "category_day_totals_stream", run)
    stream = day_totals_stream(io.table_stream(spark, data_dir, "category_sales", max_files_per_trigger))
    writer = stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(f"{folder}/table"))
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return io.read_latest(spark, f"{folder}/table", ["day", "category"])


# ---------------------------------------------------------------- words over 3


def word_over3_stream(words: DataFrame) -> DataFrame:
    """Changed word sums with a ``qualifies`` flag; a word whose sum no longer
    exceeds 3 is withdrawn from the sink."""
    sums = words.groupBy("word").agg(F.sum("frequency").alias("frequency"))
    return sums.withColumn("qualifies", F.coalesce(F.col("frequency") > 3, F.lit(False)))


def word_frequency_over3_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """Words over 3 kept current in a sink that withdraws words that stop qualifying."""
    folder = run_folder(spark, "word_frequency_over3_stream", run)
    words = io.table_stream(spark, data_dir, "word_counts", max_files_per_trigger)
    stream = word_over3_stream(words.select("seq", "word", "frequency"))
    writer = stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(f"{folder}/table"))
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return io.read_latest(spark, f"{folder}/table", ["word"], live="qualifies")


# ---------------------------------------------------------------- sensor count windows

SENSOR_WINDOW_SCHEMA = "sensor_id string, window_index int, last_seq bigint, total_count bigint"
SENSOR_STATE_SCHEMA = "lines long, run_sum long"


def sensor_count_windows_stream(lines: DataFrame) -> DataFrame:
    """Per-sensor five-reading count windows with keyed state: each sensor keeps
    its line count and the partial sum of its open run across micro-batches."""
    readings = tl.sensor_readings(lines).select("sensor_id", "seq", "count")
    return readings.groupBy("sensor_id").applyInPandasWithState(
        state.sensor_runs, SENSOR_WINDOW_SCHEMA, SENSOR_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def sensor_count_window_totals_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """Count windows over the sensor lines run as a restartable stream."""
    folder = run_folder(spark, "sensor_count_window_totals_stream", run)
    stream = sensor_count_windows_stream(io.table_stream(spark, data_dir, "sensor_lines", max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/table")
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return spark.read.schema(SENSOR_WINDOW_SCHEMA).parquet(f"{folder}/table")


# ---------------------------------------------------------------- daily count trigger

DAILY_FIRING_SCHEMA = "daily string, day date, firing int, last_seq bigint, running_sum bigint"
DAILY_STATE_SCHEMA = "open_days string"


def daily_count_trigger_stream(messages: DataFrame, delay: str = "3 seconds") -> DataFrame:
    """Per key and UTC day, the cumulative sum at every fourth message, with an
    event-time watermark trailing the newest message by ``delay``.  A key's
    state holds only its open days; a day is dropped once the watermark passes
    its end, and later messages for it are dropped as late."""
    # copies go before the watermark, which would drop a late message of an open day with them
    unique = messages.dropDuplicates(["seq"])
    timed = unique.withColumn("event_time", F.timestamp_millis("ts_ms")).withWatermark("event_time", delay)
    return timed.select("daily", "seq", "ts_ms", "message", "event_time").groupBy("daily").applyInPandasWithState(
        state.daily_firings, DAILY_FIRING_SCHEMA, DAILY_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def daily_message_count_trigger_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """The count-triggered UTC day window run as an event-time stream."""
    folder = run_folder(spark, "daily_message_count_trigger_stream", run)
    stream = daily_count_trigger_stream(io.table_stream(spark, data_dir, "daily_messages", max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/table")
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return spark.read.schema(DAILY_FIRING_SCHEMA).parquet(f"{folder}/table")


# ---------------------------------------------------------------- timed order windows


def order_window_stats_stream(orders: DataFrame, delay: str = "2 seconds") -> DataFrame:
    """Per user and 5-second event-time window: order count and money range.
    Append mode emits each window once, when the watermark passes its end."""
    timed = orders.withColumn("event_time", F.timestamp_millis("create_time")).withWatermark("event_time", delay)
    agg = timed.groupBy("user_id", F.window("event_time", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("total_count"), F.max("money").alias("max_money"), F.min("money").alias("min_money")
    )
    return agg.select(
        "user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "total_count", "max_money", "min_money",
    )


ORDER_WINDOW_SCHEMA = (
    "user_id int, window_start timestamp, window_end timestamp, total_count bigint, max_money int, min_money int"
)


def timed_order_window_stats_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """The 5-second per-user order statistics as an append-mode event-time stream."""
    folder = run_folder(spark, "timed_order_window_stats_stream", run)
    stream = order_window_stats_stream(io.table_stream(spark, data_dir, "timed_orders", max_files_per_trigger))
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/table")
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return spark.read.schema(ORDER_WINDOW_SCHEMA).parquet(f"{folder}/table")


# ---------------------------------------------------------------- order state


def order_state_batch(changes: DataFrame) -> DataFrame:
    """The last change of each order within one micro-batch, as a row of the
    order table plus ``live`` (false once the order is deleted)."""
    from ordertide.sources import changefeed as cf

    ch = cf.with_order_images(
        changes.withColumn("database", cf.topic_database()).withColumn("table_name", cf.topic_table())
    ).where(F.col("type").isin(*cf.CHANGE_TYPES, "delete"))
    keyed = ch.select(
        F.when(F.col("type") == "delete", F.col("before.order_id"))
        .otherwise(F.col("after.order_id"))
        .alias("order_id"),
        F.struct("seq", "type", "after").alias("change"),
        "seq",
    ).where(F.col("order_id").isNotNull())
    last = keyed.groupBy("order_id").agg(F.max_by("change", "seq").alias("last"))
    typed = last.select(
        "order_id",
        *cf.typed_order("last.after", [f for f in cf.ORDER_FIELDS if f != "order_id"]),
        F.col("last.seq").alias("last_seq"),
        (F.col("last.type") != "delete").alias("live"),
    )
    return typed


def order_state_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """The current order table kept by a stream: each micro-batch upserts the
    orders it changed and withdraws deleted ones."""
    from ordertide.sources import changefeed as cf

    folder = run_folder(spark, "order_state_stream", run)
    raw = io.table_stream(spark, data_dir, "order_changes", max_files_per_trigger)
    live = raw.where(F.col("value").isNotNull()).where(
        F.concat_ws(".", cf.topic_database(), cf.topic_table()) == cf.ORDER_TABLE
    )
    live = live.dropDuplicates(["seq"])
    table = f"{folder}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        order_state_batch(batch.distinct()).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = live.writeStream.foreachBatch(upsert)
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    state = io.read_latest(spark, table, ["order_id"], live="live", newest="last_seq")
    return state.select(*cf.ORDER_FIELDS, "last_seq")


# ---------------------------------------------------------------- running revenue


def running_revenue_writer(folder: str):
    """``foreachBatch`` function emitting one running revenue total per order
    change (input columns ``seq`` and ``charge``).  The running total inside a micro-batch is the distributed prefix
    sum; the total carried over from earlier batches is one number per batch,
    stored beside the output, so a retried batch recomputes the same rows."""
    from ordertide.operators.prefix import prefix_aggregate

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carry_dir = f"{folder}/carry"
        carried = None
        if io.path_exists(spark, carry_dir):
            earlier = spark.read.parquet(carry_dir).where(F.col("batch") < batch_id)
            carried = earlier.agg(F.max_by("total", "batch")).first()[0]
        offset = F.lit(carried if carried is not None else 0).cast("decimal(38,2)")
        amounts = batch.select("seq", F.coalesce(F.col("charge"), F.lit(0)).alias("charge"))
        run = prefix_aggregate(amounts, "charge", "seq", "running").select(
            "seq", (F.col("running") + offset).cast("decimal(38,2)").alias("running_revenue")
        )
        run.write.mode("overwrite").parquet(f"{folder}/table/batch={batch_id}")
        written = spark.read.parquet(f"{folder}/table/batch={batch_id}")
        total = written.agg(F.max_by("running_revenue", "seq")).first()[0]
        if total is None:
            total = carried if carried is not None else 0
        spark.createDataFrame([(total,)], "total decimal(38,2)").write.mode("overwrite").parquet(
            f"{carry_dir}/batch={batch_id}"
        )

    return write


def running_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """Running order revenue as a stream: after every non-delete order change,
    the total of charge so far, continued across micro-batches and restarts."""
    from ordertide.sources import changefeed as cf

    folder = run_folder(spark, "running_revenue_stream", run)
    raw = io.table_stream(spark, data_dir, "order_changes", max_files_per_trigger)
    ch = raw.where(F.col("value").isNotNull()).where(
        F.concat_ws(".", cf.topic_database(), cf.topic_table()) == cf.ORDER_TABLE
    )
    # Parse first so the de-duplication state holds three small columns, not
    # whole change records.
    amounts = cf.with_order_images(ch).where(F.col("type").isin(*cf.CHANGE_TYPES)).select(
        "seq", "captured_at", F.col("after.charge").alias("charge")
    )
    unique = amounts.dropDuplicates(["seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # The writer reads the micro-batch several times; keep it instead of
        # recomputing the stream's plan for each read.
        rows = batch.select("seq", "charge").distinct().persist()
        try:
            running_revenue_writer(folder)(rows, batch_id)
        finally:
            rows.unpersist()

    io.run_until_caught_up(unique.writeStream.foreachBatch(write), f"{folder}/checkpoint", trigger=trigger)
    return spark.read.parquet(f"{folder}/table").select("seq", "running_revenue")


# ---------------------------------------------------------------- retract changelog stream

CHANGELOG_STATE_SCHEMA = "total long, seen long"


def sum_changelog_stream(rows: DataFrame, key: str, value: str, threshold: int, exact: bool, out: str) -> DataFrame:
    """Retract changelog of ``SELECT key, SUM(value) ... HAVING`` as an append
    stream: per key the state is its running sum, and each changing row emits
    the withdrawal of the old qualifying row and the addition of the new one."""
    schema = f"change_seq bigint, is_add boolean, {key} {rows.schema[key].dataType.simpleString()}, {out} bigint"
    src = rows.select(F.col(key), "seq", F.col(value).cast("long").alias("value"))
    return src.groupBy(key).applyInPandasWithState(
        state.sum_changes(threshold, exact, key, out),
        schema,
        CHANGELOG_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


CHANGELOG_SCHEMA = "change_seq bigint, is_add boolean, word string, frequency bigint"


def word_frequency_over3_changelog_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """The words-over-3 retract changelog produced by a stream with keyed state."""
    folder = run_folder(spark, "word_frequency_over3_changelog_stream", run)
    words = io.table_stream(spark, data_dir, "word_counts", max_files_per_trigger)
    stream = sum_changelog_stream(words, "word", "frequency", 3, False, "frequency")
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/table")
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(f"{folder}/table")


# ---------------------------------------------------------------- top-k kept current


def top_k_writer(folder: str, by: str, k: int, tie: str, columns: list[str]):
    """``foreachBatch`` function keeping the ``k`` greatest rows by ``by`` current
    (equal values: smaller ``tie`` first, as in a bounded queue).

    Each micro-batch merges its own top ``k`` with the top ``k`` stored after
    the previous batch and stores the result under ``batch=<id>``; a retried
    batch recomputes the same rows from the same earlier state.  Only ``k``
    rows per task and ``2k`` rows in the merge are ever handled together."""
    from ordertide.operators.topk import bounded_top_k

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mine = bounded_top_k(batch.select(*columns), by, k, tie, "_rank").drop("_rank")
        merged = mine
        state_dir = f"{folder}/top"
        if io.path_exists(spark, state_dir):
            done = spark.read.parquet(state_dir).where(F.col("batch") < batch_id)
            last = done.agg(F.max("batch")).first()[0]
            if last is not None:
                merged = mine.unionByName(done.where(F.col("batch") == last).select(*columns))
        top = bounded_top_k(merged, by, k, tie, "rank")
        top.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    return write


def read_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The current top-k: the rows stored by the latest micro-batch."""
    stored = spark.read.parquet(f"{folder}/top")
    last = stored.agg(F.max("batch")).scalar()
    return stored.where(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- order topic publishing

TOPIC_RECORD_SCHEMA = "seq bigint, key string, value string, partition int"


def cdc_orders_to_topic_stream(
    spark: SparkSession,
    data_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
    run: str | None = None,
) -> DataFrame:
    """Publish order changes as keyed, routed envelope records with ``seq``
    beside each value, so readers can drop repeats of an at-least-once sink.
    Files stand in for the topic here; ``sources.topics.write_kafka`` is the
    Kafka form.  Resumes from its checkpoint without losing records."""
    from ordertide.streaming.flows import publish_order_changes

    folder = run_folder(spark, "cdc_orders_to_topic_stream", run)
    stream = publish_order_changes(io.table_stream(spark, data_dir, "order_changes", max_files_per_trigger))
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/topic")
    io.run_until_caught_up(writer, f"{folder}/checkpoint", trigger=trigger)
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(f"{folder}/topic")


# ---------------------------------------------------------------- sensor windows from text files


def sensor_window_totals_stream(lines: DataFrame, size: str = "5 seconds", slide: str | None = None) -> DataFrame:
    """Vehicles per sensor per window of the arrival clock, from a stream of
    text lines (``value``).  Lines are stamped when read; malformed lines are
    left out here and reported by :func:`sensor_rejects_stream`."""
    stamped = io.stamp_arrival(lines.withColumnRenamed("value", "line"))
    readings = tl.sensor_readings(stamped.withColumn("seq", F.lit(None).cast("long")))
    w = F.window("arrived_at", size, slide) if slide else F.window("arrived_at", size)
    agg = readings.withWatermark("arrived_at", "0 seconds").groupBy("sensor_id", w.alias("w")).agg(
        F.sum("count").cast("long").alias("total_count")
    )
    bounds = [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    return agg.select("sensor_id", *bounds, "total_count")


def sensor_rejects_stream(lines: DataFrame) -> DataFrame:
    """Malformed lines of a text-line stream, with the time they were read."""
    stamped = io.stamp_arrival(lines.withColumnRenamed("value", "line"))
    parsed = tl.parse_sensor_lines(stamped)
    return parsed.where(F.col("rejected")).select("arrived_at", "line")


# ---------------------------------------------------------------- page-status changelog


def page_status_changelog_stream(records: DataFrame) -> DataFrame:
    """Strictly parsed page-status records with status ``success`` as an
    insert-only changelog (``is_add`` always true); a malformed record fails the
    stream.  Print it with ``io.console_writer`` and publish the rows with
    :func:`page_status_topic_values`."""
    from ordertide.plans.topics import page_status

    kept = page_status(records, strict=True).where(F.col("status") == "success")
    return kept.select("partition", "offset", F.lit(True).alias("is_add"), "user_id", "page_id", "status")


def page_status_topic_values(changes: DataFrame) -> DataFrame:
    """JSON values (nulls written) without a key, so the producer spreads them."""
    value = F.to_json(F.struct("user_id", "page_id", "status"), {"ignoreNullFields": "false"})
    return changes.select(value.alias("value"))

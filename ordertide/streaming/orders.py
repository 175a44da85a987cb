"""Streams that watch the orders: the newest records, revenue per customer, orders that wait
for shipping, and the service desk's view of every order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions import jsonfields as jf
from ordertide.operators.topk import newest
from ordertide.session import run_folder
from ordertide.sources import changefeed as cf
from ordertide.sources import topics as tp
from ordertide.streaming import io
from ordertide.streaming.carried import FILES_PER_TRIGGER, carrying_writer

# ---------------------------------------------------------------- newest records

LATEST = "topic string, partition int, offset bigint, timestamp timestamp, order_id bigint, treat_shop_id bigint"


def keep_latest(n: int) -> Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """The ``n`` newest of the records that a micro-batch brings and those kept so far.  The rows
    written say what changed: ``is_add`` is false for a record that had to go."""

    def step(records: DataFrame, kept: DataFrame) -> tuple[DataFrame, DataFrame]:
        ids = [jf.integer(F.col("_v"), f).alias(f) for f in ("order_id", "treat_shop_id")]
        parsed = tp.lenient_records(records).select("topic", "partition", "offset", "timestamp", *ids)
        top = newest(parsed.unionByName(kept).distinct(), "timestamp", n, tie=("topic", "partition", "offset"))
        changes = kept.exceptAll(top).withColumn("is_add", F.lit(False)).unionByName(top.exceptAll(kept).withColumn("is_add", F.lit(True)))
        return changes, top

    return step


def order_topic_latest3_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """The three newest records of the flat order topic, kept current by a stream."""
    folder = run_folder(spark, "order_topic_latest3_stream", run)
    records = io.table_stream(spark, data_dir, "order_messages", max_files_per_trigger)
    io.run_until_caught_up(records.writeStream.foreachBatch(carrying_writer(folder, LATEST, keep_latest(3))), f"{folder}/checkpoint")
    last = io.last_batch(spark, f"{folder}/carried")
    top = spark.createDataFrame([], LATEST) if last is None else spark.read.schema(LATEST).parquet(f"{folder}/carried/batch={last}")
    return top.select("order_id", "treat_shop_id")


# ---------------------------------------------------------------- revenue per customer


def _order_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The order changes of a stream of captured changes, each once."""
    raw = io.table_stream(spark, data_dir, "order_changes", max_files_per_trigger)
    orders = cf.live_changes(raw, [cf.ORDER_TABLE], drop_copies=False)
    return cf.with_order_images(orders.dropDuplicates(["seq"]))


REVENUE = "customer_id string, window_start timestamp, window_end timestamp, total_charge decimal(38,2)"


def order_topic_sliding_customer_revenue_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Revenue per customer in 3-second windows sliding every second, kept up by a stream.

    No change is too late, so no window is ever closed: each micro-batch writes what it adds to
    its windows, under its number, and readers sum it up.  The stream itself keeps no windows."""
    folder = run_folder(spark, "order_topic_sliding_customer_revenue_stream", run)
    changes = _order_stream(spark, data_dir, max_files_per_trigger).where(F.col("type").isin(*cf.CHANGE_TYPES))
    charges = changes.select(F.col("after.customer_id").alias("customer_id"), "captured_at", F.col("after.charge").alias("charge"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("customer_id", F.window("captured_at", "3 seconds", "1 second").alias("w")).agg(F.sum("charge").cast("decimal(38,2)").alias("total_charge"))
        rows = sums.select("customer_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_charge")
        rows.write.mode("overwrite").parquet(f"{folder}/table/batch={batch_id}")

    io.run_until_caught_up(charges.writeStream.foreachBatch(write), f"{folder}/checkpoint")
    added = spark.read.schema(REVENUE).parquet(f"{folder}/table")
    return added.groupBy("customer_id", "window_start", "window_end").agg(F.sum("total_charge").cast("decimal(38,2)").alias("total_charge"))


# ---------------------------------------------------------------- orders that wait for shipping

PAID = 3
ALERT_AFTER_HOURS = 24
ALERT = "seq bigint, order_id string, treat_shop_id string, paid_at timestamp, closed_at timestamp"
#: An open wait, and whether its alert was raised.  The row without an order holds the clock in ``paid_at``.
WAITS = "seq bigint, order_id string, treat_shop_id string, paid_at timestamp, raised boolean"


def watch_waits(changes: DataFrame, carried: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The alerts that a micro-batch of order changes raises or closes, and the waits still open.

    An order waits from the first of its changes with status "paid" to the next one with another
    status.  The clock is the latest change of any order, so an alert comes up although its own
    order never changes again."""
    after, before = F.col("after"), F.col("before")
    known = changes.select(
        "seq", F.when(F.col("type") == "delete", before["order_id"]).otherwise(after["order_id"]).alias("order_id"),
        after["treat_shop_id"].alias("treat_shop_id"), F.col("changed_at").alias("paid_at"), F.lit(False).alias("raised"),
        F.coalesce((F.col("type") != "delete") & (F.trim(after["status"]).try_cast("int") == PAID), F.lit(False)).alias("_paid"))
    clock = known.unionByName(carried.withColumn("_paid", F.lit(True))).agg(F.max("paid_at").alias("now"))

    # an open wait goes on as if its first change came with this micro-batch
    rows = known.where(F.col("order_id").isNotNull()).unionByName(carried.where(F.col("order_id").isNotNull()).withColumn("_paid", F.lit(True)))
    by_order = Window.partitionBy("order_id").orderBy("seq")
    turns = rows.withColumn("_was", F.lag("_paid", 1, False).over(by_order)).where(F.col("_paid") != F.col("_was"))
    waits = turns.withColumn("closed_at", F.lead("paid_at").over(by_order)).withColumn("_closed", F.lead("seq").over(by_order).isNotNull()).where("_paid")

    until = F.when(F.col("_closed"), F.col("closed_at")).otherwise(clock.scalar())
    long_enough = F.unix_micros(until) - F.unix_micros("paid_at") >= ALERT_AFTER_HOURS * 3_600_000_000
    judged = waits.withColumn("_alert", F.coalesce(long_enough, F.lit(False)))
    alerts = judged.where("_alert and (_closed or not raised)").select("seq", "order_id", "treat_shop_id", "paid_at", "closed_at")
    still_open = judged.where("not _closed").select("seq", "order_id", "treat_shop_id", "paid_at", (F.col("raised") | F.col("_alert")).alias("raised"))
    nobody = F.lit(None).cast("string")
    now = clock.select(F.lit(-1).cast("long").alias("seq"), nobody.alias("order_id"), nobody.alias("treat_shop_id"), F.col("now").alias("paid_at"), F.lit(False).alias("raised"))
    return alerts, still_open.unionByName(now)


def order_unshipped_alerts_stream(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """An alert for every order that stays paid but unshipped for 24 hours, closed when it moves on.

    Changes must come in ``seq`` order from one micro-batch to the next."""
    folder = run_folder(spark, "order_unshipped_alerts_stream", run)
    changes = _order_stream(spark, data_dir, max_files_per_trigger)
    io.run_until_caught_up(changes.writeStream.foreachBatch(carrying_writer(folder, WAITS, watch_waits)), f"{folder}/checkpoint")
    written = spark.read.schema(f"{ALERT}, batch int").parquet(f"{folder}/table")
    last = written.groupBy("seq").agg(F.max_by(F.struct("order_id", "treat_shop_id", "paid_at", "closed_at"), "batch").alias("a"))
    return last.select("seq", "a.*")


# ---------------------------------------------------------------- the service desk's view

#: The captured tables behind the view: table, key, and the fields that are read.
VIEW_SOURCES = {
    "orders": (cf.ORDER_TABLE, "order_id", "order_id string, customer_id string, status string, charge decimal(10,2), partner_id string"),
    "notes": ("shop.order_note", "note_id", "note_id bigint, order_id string, note string"),
    "accounts": (cf.PARTNER_TABLE, "partner_id", cf.PARTNER_IMAGE_DDL),
}


def latest_images(raw: DataFrame, table: str, key: str, image_ddl: str) -> DataFrame:
    """The last change of each key: ``seq``, whether the row is ``live``, and its ``image``."""
    changes = cf.with_images(cf.live_changes(raw, [table], drop_copies=False), image_ddl).where(F.col("type").isin(*cf.CHANGE_TYPES, "delete"))
    live = F.col("type") != "delete"
    keyed = changes.select(F.when(live, F.col(f"after.{key}")).otherwise(F.col(f"before.{key}")).alias(key), "seq", live.alias("live"), F.col("after").alias("image"))
    return keyed.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(F.struct("seq", "live", "image"), "seq").alias("r")).select(key, "r.*")


def view_rows(orders: DataFrame, notes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with all their notes and their partner's account, from the current rows of the three tables."""
    listed = notes.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("note_id", "note"))).alias("_notes"))
    texts = F.coalesce(F.col("_notes.note"), F.array().cast("array<string>"))
    return orders.join(listed, "order_id", "left").join(accounts, "partner_id", "left").select(
        "order_id", "customer_id", F.trim("status").try_cast("int").alias("status"), "charge", "partner_id", "display_name", "credit", texts.alias("notes"))


def view_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the three tables and the view of them current.

    Only the orders that a micro-batch concerns are written to the view anew: those that changed
    themselves, those that have or had a changed note, and those of a changed account.  To find
    them, each micro-batch reads the keys of the three tables, so a large shop should take
    micro-batches of minutes rather than seconds."""

    def write(raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        changed, current, versions = {}, {}, {}
        for name, (table, key, ddl) in VIEW_SOURCES.items():
            path = f"{folder}/{name}"
            latest_images(raw, table, key, ddl).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
            stored = spark.read.parquet(path)
            versions[name] = stored.where(F.col("batch") <= batch_id)
            changed[name] = stored.where(F.col("batch") == batch_id).select(key)
            rows = versions[name].groupBy(key).agg(F.max_by(F.struct("live", "image"), "seq").alias("r"))
            current[name] = rows.where("r.live").select("r.image.*")

        of_notes = versions["notes"].join(changed["notes"], "note_id", "left_semi").select("image.order_id")
        of_accounts = current["orders"].join(changed["accounts"], "partner_id", "left_semi").select("order_id")
        concerned = changed["orders"].union(of_notes).union(of_accounts).where(F.col("order_id").isNotNull()).distinct()
        orders, notes = (current[name].join(concerned, "order_id", "left_semi") for name in ("orders", "notes"))
        rows = view_rows(orders, notes, current["accounts"]).withColumn("live", F.lit(True))
        # an order that is gone leaves a row that says so
        concerned.join(rows, "order_id", "left").withColumn("live", F.coalesce("live", F.lit(False))).write.mode("overwrite").parquet(f"{folder}/view/batch={batch_id}")

    return write


def order_service_view(
    spark: SparkSession, data_dir: str, run: str | None = None, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Every live order with its notes and its partner's account, kept current by a stream.

    Changes may come in any order: of each row the one with the greatest ``seq`` counts."""
    folder = run_folder(spark, "order_service_view", run)
    raw = io.table_stream(spark, data_dir, "order_changes", max_files_per_trigger)
    io.run_until_caught_up(raw.writeStream.foreachBatch(view_writer(folder)), f"{folder}/checkpoint")
    return io.read_latest(spark, f"{folder}/view", ["order_id"], live="live")


# DuckDB statements of the results above, over the same tables.
ORDER_UNSHIPPED_ALERTS_SQL = f"""
WITH c AS (
  SELECT seq, make_timestamptz(CAST(json_extract(value, '$.ts_ms') AS BIGINT) * 1000) AS t, json_extract_string(value, '$.op') = 'd' AS gone,
         json_extract_string(value, '$.before.order_id') AS old_id, json_extract_string(value, '$.after.order_id') AS new_id,
         json_extract_string(value, '$.after.treat_shop_id') AS treat_shop_id, TRY_CAST(json_extract_string(value, '$.after.status') AS INTEGER) AS status
  FROM (SELECT DISTINCT ON (seq) * FROM order_changes) WHERE value IS NOT NULL AND topic LIKE '%.shop.general_order'),
k AS (SELECT *, CASE WHEN gone THEN old_id ELSE new_id END AS order_id, COALESCE(NOT gone AND status = {PAID}, FALSE) AS paid FROM c),
b AS (SELECT *, paid <> LAG(paid, 1, FALSE) OVER (PARTITION BY order_id ORDER BY seq) AS turn FROM k WHERE order_id IS NOT NULL),
w AS (SELECT *, LEAD(t) OVER (PARTITION BY order_id ORDER BY seq) AS closed_at FROM b WHERE turn)
SELECT seq, order_id, treat_shop_id, t AS paid_at, closed_at
FROM w WHERE paid AND COALESCE(closed_at, (SELECT MAX(t) FROM c)) - t >= INTERVAL {ALERT_AFTER_HOURS} HOUR
"""

_CURRENT_SQL = """{name} AS (
  SELECT {fields} FROM (
    SELECT *, json_extract_string(value, '$.op') AS op, json_extract(value, '$.after') AS a,
           json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.{key}' ELSE '$.after.{key}' END) AS k
    FROM (SELECT DISTINCT ON (seq) * FROM order_changes) WHERE value IS NOT NULL AND topic LIKE '%.{table}')
  WHERE k IS NOT NULL QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY seq DESC) = 1 AND op <> 'd')"""


def _current_sql(name: str) -> str:
    table, key, ddl = VIEW_SOURCES[name]
    fields = [field.split(" ") for field in ddl.split(", ")]
    types = {"string": "VARCHAR", "bigint": "BIGINT", "decimal(10,2)": "DECIMAL(10,2)"}
    return _CURRENT_SQL.format(name=name, table=table, key=key, fields=", ".join(f"CAST(json_extract_string(a, '$.{f}') AS {types[t]}) AS {f}" for f, t in fields))


ORDER_SERVICE_VIEW_SQL = f"""WITH {', '.join(map(_current_sql, VIEW_SOURCES))}
SELECT o.order_id, customer_id, TRY_CAST(status AS INTEGER) AS status, charge, o.partner_id, display_name, credit,
       COALESCE((SELECT list(note ORDER BY note_id) FROM notes n WHERE n.order_id = o.order_id), []) AS notes
FROM orders o LEFT JOIN accounts USING (partner_id)
"""

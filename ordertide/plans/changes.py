"""Change-feed jobs over ``order_changes``: normalise, filter, key, route, parse,
apply, and the revenue figures computed from the order changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.javahash import java_partition
from ordertide.functions.times import parse_order_time
from ordertide.operators.prefix import prefix_aggregate
from ordertide.operators.topk import bounded_top_k
from ordertide.session import cut_lineage
from ordertide.sources import changefeed as cf
from ordertide.sources.tables import read_table

# Number of partitions of the order topic; a change goes to the partition of
# its scene.
ORDER_TOPIC_PARTITIONS = 3


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def order_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log position once: redelivered copies dropped, tombstones and other
    tables kept."""
    return cf.unique_changes(_raw(spark, data_dir).select("seq", "topic", "value", "captured_at"))


def cdc_envelope_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of any captured table as a five-field envelope."""
    env = cf.with_raw_images(cf.live_changes(_raw(spark, data_dir)))
    return env.select("seq", "database", "table_name", "type", "before", "after")


def cdc_table_filter(spark: SparkSession, data_dir: str, tables=(cf.ORDER_TABLE,)) -> DataFrame:
    """Only the changes of the listed ``database.table`` names."""
    # Whether there is a value is all that matters here, so no value goes through the shuffle.
    marked = _raw(spark, data_dir).withColumn("value", F.when(F.col("value").isNotNull(), F.lit("")))
    return cf.live_changes(marked.withColumn("captured_at", F.lit(None)), tables).select("seq", "database", "table_name")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cf.order_changes(_raw(spark, data_dir))


def cdc_drop_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, insert and update changes of orders; deletes are dropped before
    anything reads the after image."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES))
    return ch.select("seq", "type", F.col("after.order_id").alias("order_id"))


AFTER_IMAGE_FIELDS = [
    "order_id", "treat_shop_id", "customer_id", "status", "is_tax_inclusive", "charge",
    "create_time", "accept_time", "scene", "partner_id", "channel_source",
]


def cdc_order_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven typed order fields from the after image of each non-delete change."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES))
    return ch.select("seq", "type", *cf.typed_order("after", AFTER_IMAGE_FIELDS))


def cdc_record_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic record key of each order change: the after image's order id, or the
    before image's for deletes."""
    key = cf.keyed_image_field("order_id")
    return _orders(spark, data_dir).select(
        "seq", key.alias("record_key"), F.encode(key, "UTF-8").alias("record_key_bytes")
    )


def scene_partition_routing(
    spark: SparkSession, data_dir: str, partitions: int = ORDER_TOPIC_PARTITIONS
) -> DataFrame:
    """Topic partition of each order change from its scene, as the Java producer
    computes it."""
    scene = cf.keyed_image_field("scene")
    return _orders(spark, data_dir).select(
        "seq", scene.alias("scene"), java_partition(scene, partitions).alias("partition")
    )


def orders_topic_records(
    raw: DataFrame, partitions: int = ORDER_TOPIC_PARTITIONS, drop_copies: bool = True
) -> DataFrame:
    """Order changes as topic records: ``seq``, ``key``, envelope ``value`` and
    ``partition``.  The record's JSON is parsed once, into a VARIANT, from which
    both the image text and the key fields are read."""
    ch = cf.live_changes(raw, [cf.ORDER_TABLE], drop_copies).withColumn("_v", F.parse_json("value"))

    def image_text(path: str):
        img = F.expr(f"variant_get(_v, '{path}')")
        return F.when(img.isNull() | F.is_variant_null(img), F.lit("{}")).otherwise(F.to_json(img))

    ch = ch.select(
        "seq",
        "database",
        "table_name",
        cf.change_type(F.expr("variant_get(_v, '$.op', 'string')")).alias("type"),
        image_text("$.before").alias("before"),
        image_text("$.after").alias("after"),
        F.expr("variant_get(_v, '$.after.order_id', 'string')").alias("a_id"),
        F.expr("variant_get(_v, '$.before.order_id', 'string')").alias("b_id"),
        F.expr("variant_get(_v, '$.after.scene', 'string')").alias("a_scene"),
        F.expr("variant_get(_v, '$.before.scene', 'string')").alias("b_scene"),
    )
    use_after = F.col("after") != "{}"
    key = F.when(use_after, F.col("a_id")).otherwise(F.col("b_id"))
    scene = F.when(use_after, F.col("a_scene")).otherwise(F.col("b_scene"))
    return ch.select(
        "seq",
        key.alias("key"),
        cf.envelope_json().alias("value"),
        java_partition(scene, partitions).alias("partition"),
    )


def cdc_orders_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order changes normalised, keyed by order id and routed by scene."""
    return orders_topic_records(_raw(spark, data_dir))


def cdc_envelope_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change's envelope flattened to ``database|after|before|type|tableName``."""
    env = cf.with_raw_images(cf.live_changes(_raw(spark, data_dir)))
    return env.select("seq", cf.flatten_envelope(cf.envelope_json()).alias("flattened"))


def _last_change_per_order(keyed: DataFrame) -> DataFrame:
    """From rows ``(oid, seq, type, after)``, the live orders after applying them
    in ``seq`` order: the last change of each order decides its state, so this
    is one ``max_by`` aggregate per order id (partially aggregated before the
    shuffle) instead of a replay."""
    change = F.struct("seq", "type", "after").alias("change")
    last = keyed.where(F.col("oid").isNotNull()).groupBy("oid").agg(F.max_by(change, "seq").alias("last"))
    live = last.where(F.col("last.type") != "delete").select(
        F.col("last.after").alias("after"), F.col("last.seq").alias("last_seq")
    )
    return live.select(*cf.typed_order("after"), "last_seq")


def _keyed_order_changes(raw: DataFrame) -> DataFrame:
    ch = cf.with_order_images(cf.live_changes(raw, [cf.ORDER_TABLE])).where(
        F.col("type").isin(*cf.CHANGE_TYPES, "delete")
    )
    oid = F.when(F.col("type") == "delete", F.col("before.order_id")).otherwise(F.col("after.order_id"))
    return ch.select(oid.alias("oid"), "seq", "type", "after")


def current_orders(raw: DataFrame) -> DataFrame:
    """Apply every order change in ``seq`` order to a table keyed by order id:
    read, insert and update set the row to the after image, delete removes it."""
    return _last_change_per_order(_keyed_order_changes(raw))


def orders_after_cutover(snapshot: DataFrame, raw: DataFrame, cutover_seq: int) -> DataFrame:
    """Hand over from a snapshot to the change log: ``snapshot`` holds the order
    table's rows as of log position ``cutover_seq`` (columns named like the
    order fields, as text or numbers); changes at or before the cut-over are
    already in it and are ignored, later ones are applied in ``seq`` order."""
    fields = [F.col(f).cast("decimal(10,2)" if f == "charge" else "string").alias(f) for f in cf.ORDER_FIELDS]
    snap = snapshot.select(
        F.col("order_id").cast("string").alias("oid"),
        F.lit(cutover_seq).cast("long").alias("seq"),
        F.lit("read").alias("type"),
        F.struct(*fields).alias("after"),
    )
    later = _keyed_order_changes(raw).where(F.col("seq") > cutover_seq)
    return _last_change_per_order(snap.unionByName(later))


def state_after_snapshot(snapshot: DataFrame, raw: DataFrame) -> DataFrame:
    """The order table from a typed snapshot, which says in ``cutover_seq`` up to where it
    holds the changes, and the later changes.  ``last_seq`` is null for rows of the snapshot."""
    cutover = snapshot.agg(F.max("cutover_seq")).first()[0]
    changes = _keyed_order_changes(raw)
    if cutover is not None:
        changes = changes.where(F.col("seq") > cutover)
    changes = cut_lineage(changes)
    changed = changes.select(F.col("oid").alias("order_id")).distinct()
    kept = snapshot.select(*cf.ORDER_FIELDS, F.lit(None).cast("long").alias("last_seq")).join(changed, "order_id", "left_anti")
    return kept.unionByName(_last_change_per_order(changes))


def order_state_at_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current orders, handed over from the table's snapshot to the change log."""
    return state_after_snapshot(read_table(spark, data_dir, "order_snapshot"), _raw(spark, data_dir))


def order_current_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every live order after the snapshot and all changes."""
    return current_orders(_raw(spark, data_dir))


def order_rows_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-column rows appended to the relational order table: one per
    snapshot read or insert."""
    ch = _orders(spark, data_dir).where(F.col("type").isin("read", "insert"))
    return ch.select(*cf.typed_order("after"))


def order_top10_newest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` order records with the latest creation time on the change topic."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES))
    rec = ch.select(
        "seq",
        F.col("after.order_id").alias("order_id"),
        parse_order_time(F.col("after.create_time")).alias("create_time"),
    )
    return bounded_top_k(rec, "create_time", k, "seq").select("rank", "seq", "order_id", "create_time")


def order_topic_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every non-delete order change, the running total of charge over all
    changes so far (an update adds its whole new charge again)."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES))
    amounts = ch.select("seq", F.coalesce(F.col("after.charge"), F.lit(0)).alias("charge"))
    # The parsed amounts feed three branches of the running sum; parse once.
    run = prefix_aggregate(cut_lineage(amounts), "charge", "seq", "running")
    return run.select("seq", F.round("running", 2).cast("decimal(38,2)").alias("running_revenue"))


def order_topic_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue of live orders: each change adds its after charge minus
    its before charge, so deletes subtract and updates add the difference."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES, "delete"))
    delta = F.coalesce(F.col("after.charge"), F.lit(0)) - F.coalesce(F.col("before.charge"), F.lit(0))
    run = prefix_aggregate(cut_lineage(ch.select("seq", delta.alias("delta"))), "delta", "seq", "net")
    return run.select("seq", F.col("net").cast("decimal(38,2)").alias("net_revenue"))


def order_topic_sliding_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer in 3-second windows sliding every second, on the
    capture clock."""
    ch = _orders(spark, data_dir).where(F.col("type").isin(*cf.CHANGE_TYPES))
    agg = ch.groupBy(
        F.col("after.customer_id").alias("customer_id"),
        F.window("captured_at", "3 seconds", "1 second").alias("w"),
    ).agg(F.sum("after.charge").cast("decimal(38,2)").alias("total_charge"))
    return agg.select(
        "customer_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total_charge",
    )


# DuckDB statements of the results above, over the same tables.
def order_time_sql(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN make_timestamp(CAST({t} AS BIGINT) * 1000) "
        f"ELSE try_strptime({t}, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END"
    )


def _image_sql(path: str) -> str:
    j = f"json_extract(value, '{path}')"
    return f"CASE WHEN {j} IS NULL OR json_type({j}) = 'NULL' THEN '{{}}' ELSE CAST({j} AS VARCHAR) END"


CHANGES_CTE_SQL = f"""
WITH raw AS (SELECT DISTINCT ON (seq) seq, topic, value, captured_at FROM order_changes),
ch AS (
  SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
         captured_at, value,
         CASE lower(json_extract_string(value, '$.op')) WHEN 'r' THEN 'read' WHEN 'c' THEN 'insert'
              WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
              ELSE lower(json_extract_string(value, '$.op')) END AS type,
         {_image_sql('$.before')} AS before,
         {_image_sql('$.after')} AS after
  FROM raw WHERE value IS NOT NULL),
o AS (SELECT * FROM ch WHERE database = 'shop' AND table_name = 'general_order')
"""


def typed_order_sql(img: str, fields) -> str:
    out = []
    for f in fields:
        x = f"json_extract_string({img}, '$.{f}')"
        if f in ("status", "is_tax_inclusive", "is_delete"):
            out.append(f"TRY_CAST(trim({x}) AS INTEGER) AS {f}")
        elif f == "charge":
            out.append(f"CAST({x} AS DECIMAL(10,2)) AS {f}")
        elif f in ("create_time", "accept_time"):
            out.append(f"{order_time_sql(x)} AS {f}")
        else:
            out.append(f"{x} AS {f}")
    return ", ".join(out)


ORDER_CHANGE_DEDUP_SQL = "SELECT DISTINCT ON (seq) seq, topic, value, captured_at FROM order_changes"

CDC_ENVELOPE_NORMALISE_SQL = CHANGES_CTE_SQL + "SELECT seq, database, table_name, type, before, after FROM ch"

CDC_TABLE_FILTER_SQL = CHANGES_CTE_SQL + "SELECT seq, database, table_name FROM o"

CDC_DROP_DELETES_SQL = (
    CHANGES_CTE_SQL
    + "SELECT seq, type, json_extract_string(after, '$.order_id') AS order_id FROM o "
    "WHERE type IN ('read', 'insert', 'update')"
)

CDC_ORDER_AFTER_IMAGE_SQL = (
    CHANGES_CTE_SQL
    + f"SELECT seq, type, {typed_order_sql('after', AFTER_IMAGE_FIELDS)} FROM o "
    "WHERE type IN ('read', 'insert', 'update')"
)

CDC_RECORD_KEY_SQL = (
    CHANGES_CTE_SQL
    + """SELECT seq, k AS record_key, encode(k) AS record_key_bytes FROM (
  SELECT seq, CASE WHEN after <> '{}' THEN json_extract_string(after, '$.order_id')
                   ELSE json_extract_string(before, '$.order_id') END AS k FROM o)"""
)

ORDER_ROWS_TO_DATABASE_SQL = (
    CHANGES_CTE_SQL
    + f"SELECT {typed_order_sql('after', cf.ORDER_FIELDS)} FROM o WHERE type IN ('read', 'insert')"
)

ORDER_CURRENT_STATE_UPSERT_SQL = (
    CHANGES_CTE_SQL
    + f"""SELECT {typed_order_sql('after', cf.ORDER_FIELDS)}, seq AS last_seq FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY oid ORDER BY seq DESC) AS rn FROM (
    SELECT *, CASE WHEN type = 'delete' THEN json_extract_string(before, '$.order_id')
                   ELSE json_extract_string(after, '$.order_id') END AS oid
    FROM o WHERE type IN ('read', 'insert', 'update', 'delete')) WHERE oid IS NOT NULL)
WHERE rn = 1 AND type <> 'delete'"""
)

ORDER_TOP10_NEWEST_SQL = (
    CHANGES_CTE_SQL
    + f"""SELECT CAST(ROW_NUMBER() OVER (ORDER BY create_time DESC, seq) AS INTEGER) AS rank,
       seq, order_id, create_time FROM (
  SELECT seq, json_extract_string(after, '$.order_id') AS order_id,
         {order_time_sql("json_extract_string(after, '$.create_time')")} AS create_time
  FROM o WHERE type IN ('read', 'insert', 'update')) WHERE create_time IS NOT NULL
QUALIFY rank <= 10"""
)

ORDER_TOPIC_RUNNING_REVENUE_SQL = (
    CHANGES_CTE_SQL
    + """SELECT seq, CAST(SUM(COALESCE(CAST(json_extract_string(after, '$.charge') AS DECIMAL(10,2)), 0))
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
       AS running_revenue
FROM o WHERE type IN ('read', 'insert', 'update')"""
)

ORDER_TOPIC_NET_REVENUE_SQL = (
    CHANGES_CTE_SQL
    + """SELECT seq, CAST(SUM(COALESCE(CAST(json_extract_string(after, '$.charge') AS DECIMAL(10,2)), 0)
                          - COALESCE(CAST(json_extract_string(before, '$.charge') AS DECIMAL(10,2)), 0))
                  OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
       AS net_revenue
FROM o WHERE type IN ('read', 'insert', 'update', 'delete')"""
)

ORDER_TOPIC_SLIDING_CUSTOMER_REVENUE_SQL = (
    CHANGES_CTE_SQL
    + """SELECT customer_id, make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 3) * 1000000) AS window_end,
       CAST(SUM(charge) AS DECIMAL(38,2)) AS total_charge
FROM (
  SELECT json_extract_string(after, '$.customer_id') AS customer_id,
         CAST(json_extract_string(after, '$.charge') AS DECIMAL(10,2)) AS charge,
         CAST(floor(epoch_us(captured_at) / 1000000) AS BIGINT) - k AS s
  FROM o, (SELECT unnest([0, 1, 2]) AS k)
  WHERE type IN ('read', 'insert', 'update'))
GROUP BY customer_id, s"""
)

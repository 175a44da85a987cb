"""Reports from the whole log of order changes: the history of every order, an audit of
a snapshot, the partner's account behind each order, and how shops fulfil their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions.times import local_day
from ordertide.operators.asof import as_of_join
from ordertide.operators.quantiles import group_medians
from ordertide.plans.changes import CHANGES_CTE_SQL, current_orders, typed_order_sql
from ordertide.session import cut_lineage
from ordertide.sources import changefeed as cf
from ordertide.sources.tables import read_table


def order_versions(raw: DataFrame) -> DataFrame:
    """Every version of every order, with the period in which it held.

    A read, insert or update opens a version, and the order's next change closes it,
    a delete as well; numbering goes on when a deleted order comes back.  The current
    versions are the orders that are alive after the last change."""
    changes = cf.order_changes(raw).where(F.col("type").isin(*cf.CHANGE_TYPES, "delete"))
    deleted = F.col("type") == "delete"
    keyed = changes.select(
        F.when(deleted, F.col("before.order_id")).otherwise(F.col("after.order_id")).alias("_order"), "seq", deleted.alias("_deleted"), "changed_at", "after")
    by_order = Window.partitionBy("_order").orderBy("seq")
    periods = keyed.select(
        "*",
        F.count_if(~F.col("_deleted")).over(by_order).cast("int").alias("version"),
        F.lead("changed_at").over(by_order).alias("valid_to"),
        F.lead("seq").over(by_order).isNull().alias("is_current"),
    )
    order_id, *rest = cf.typed_order("after")
    return periods.where(~F.col("_deleted")).select(
        "seq", order_id, "version", F.col("changed_at").alias("valid_from"), "valid_to", "is_current", *rest)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history table of the orders: one row per version."""
    return order_versions(read_table(spark, data_dir, "order_changes"))


def with_partner_account(raw: DataFrame) -> DataFrame:
    """Each new order with its partner's name and credit as they stood when the order was made."""
    orders = cf.order_changes(raw).where(F.col("type") == "insert").select(
        "seq", *[F.col(f"after.{f}").alias(f) for f in ("order_id", "partner_id", "charge")])
    accounts = cf.with_images(cf.live_changes(raw, [cf.PARTNER_TABLE]), cf.PARTNER_IMAGE_DDL)
    deleted = F.col("type") == "delete"
    accounts = accounts.where(F.col("type").isin(*cf.CHANGE_TYPES, "delete")).select(
        "seq",
        F.when(deleted, F.col("before.partner_id")).otherwise(F.col("after.partner_id")).alias("partner_id"),
        *[F.when(~deleted, F.col(f"after.{f}")).alias(f) for f in ("display_name", "credit")])
    # Parsed once; the as-of join reads both sides three times.
    return as_of_join(cut_lineage(orders), cut_lineage(accounts), "partner_id", "seq", ["display_name", "credit"])


def order_partner_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders enriched with their partner's account at that time."""
    return with_partner_account(read_table(spark, data_dir, "order_changes"))


def reconcile(snapshot: DataFrame, raw: DataFrame) -> DataFrame:
    """The orders in which a typed snapshot and the change log disagree, at the log position
    that the snapshot names: ``missing`` from the snapshot, ``extra`` in it, or ``changed``,
    with the names of the differing fields."""
    upto = snapshot.agg(F.max("cutover_seq")).scalar()
    rebuilt = current_orders(raw.where(F.col("seq") <= upto)).select(F.col("order_id").alias("_id"), F.struct(*cf.ORDER_FIELDS).alias("_log"))
    stored = snapshot.select("order_id", F.struct(*cf.ORDER_FIELDS).alias("_snapshot"))
    both = rebuilt.join(stored, F.col("_id") == F.col("order_id"), "full")
    differing = [F.when(~F.col(f"_log.{f}").eqNullSafe(F.col(f"_snapshot.{f}")), f) for f in cf.ORDER_FIELDS]
    compared = both.select(
        F.coalesce("order_id", "_id").alias("order_id"),
        F.when(F.col("order_id").isNull(), "missing").when(F.col("_id").isNull(), "extra").otherwise("changed").alias("difference"),
        F.concat_ws(",", *differing).alias("fields"),
    )
    is_changed = F.col("difference") == "changed"
    return compared.where(~is_changed | (F.col("fields") != "")).withColumn("fields", F.when(is_changed, F.col("fields")))


def order_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the change capture against the snapshot of the order table."""
    return reconcile(read_table(spark, data_dir, "order_snapshot"), read_table(spark, data_dir, "order_changes"))


# The order status that stands for each step of an order.
STEPS = {"paid": 3, "shipped": 4, "received": 5, "closed": 7, "returned": 8}


def shop_days(raw: DataFrame) -> DataFrame:
    """Per shop and local day: its new orders, how many of them reached each step, and the median
    time from an order to its shipping.  Orders that were already shipped when the capture began
    have no known shipping time."""
    changes = cf.order_changes(raw).where(F.col("type").isin(*cf.CHANGE_TYPES)).select(
        "seq", "type", "changed_at", *cf.typed_order("after", ["order_id", "treat_shop_id", "status", "create_time"]))
    shipping = F.when(F.col("status") == STEPS["shipped"], F.struct("type", "changed_at"))
    orders = changes.groupBy("order_id").agg(
        F.max_by(F.struct("treat_shop_id", "create_time"), "seq").alias("last"),
        F.min_by(shipping, F.when(shipping.isNotNull(), F.col("seq"))).alias("shipping"),
        *[F.coalesce(F.bool_or(F.col("status") == status), F.lit(False)).alias(step) for step, status in STEPS.items()],
    )
    micros = F.unix_micros("shipping.changed_at") - F.unix_micros("last.create_time")
    orders = cut_lineage(orders.select(
        "last.treat_shop_id", local_day("last.create_time").alias("day"), *STEPS,
        F.when(F.col("shipping.type") != "read", micros).alias("ship_micros")))
    days = orders.groupBy("treat_shop_id", "day").agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(step).alias(step) for step in STEPS])
    medians = group_medians(orders, ["treat_shop_id", "day"], "ship_micros").toDF("_shop", "_day", "median")
    same = F.col("treat_shop_id").eqNullSafe(F.col("_shop")) & F.col("day").eqNullSafe(F.col("_day"))
    return days.join(medians, same, "left").select(*days.columns, (F.col("median") / 1e6).alias("median_ship_seconds"))


def shop_day_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fulfilment report of every shop."""
    return shop_days(read_table(spark, data_dir, "order_changes"))


# DuckDB statements of the results above, over the same tables.
_ORDER_ID_SQL = "json_extract_string(CASE WHEN type = 'delete' THEN before ELSE after END, '$.order_id')"
_CHANGED_AT_SQL = "make_timestamp(CAST(json_extract(value, '$.ts_ms') AS BIGINT) * 1000)"

ORDER_HISTORY_SQL = CHANGES_CTE_SQL + f"""
SELECT seq, version, valid_from, valid_to, is_current, {typed_order_sql('after', cf.ORDER_FIELDS)} FROM (
  SELECT *, CAST(COUNT(*) FILTER (type <> 'delete') OVER w AS INTEGER) AS version, {_CHANGED_AT_SQL} AS valid_from,
         LEAD({_CHANGED_AT_SQL}) OVER w AS valid_to, LEAD(seq) OVER w IS NULL AS is_current
  FROM (SELECT *, {_ORDER_ID_SQL} AS oid FROM o WHERE type IN ('read', 'insert', 'update', 'delete'))
  WINDOW w AS (PARTITION BY oid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE type <> 'delete'
"""

ORDER_PARTNER_AS_OF_SQL = CHANGES_CTE_SQL + """, n AS (
  SELECT seq, json_extract_string(after, '$.order_id') AS order_id, json_extract_string(after, '$.partner_id') AS partner_id,
         CAST(json_extract_string(after, '$.charge') AS DECIMAL(10,2)) AS charge
  FROM o WHERE type = 'insert'),
p AS (
  SELECT seq AS account_seq, json_extract_string(CASE WHEN type = 'delete' THEN before ELSE after END, '$.partner_id') AS partner,
         CASE WHEN type <> 'delete' THEN json_extract_string(after, '$.display_name') END AS display_name,
         CASE WHEN type <> 'delete' THEN CAST(json_extract(after, '$.credit') AS BIGINT) END AS credit
  FROM ch WHERE database = 'crm' AND table_name = 'partner_account')
SELECT seq, order_id, partner_id, charge, display_name, credit
FROM n LEFT JOIN p ON p.partner = n.partner_id AND p.account_seq < n.seq
QUALIFY ROW_NUMBER() OVER (PARTITION BY seq ORDER BY account_seq DESC NULLS LAST) = 1
"""

_COMPARED_SQL = ", ".join(f"CASE WHEN l.{f} IS DISTINCT FROM s.{f} THEN '{f}' END" for f in cf.ORDER_FIELDS)

ORDER_SNAPSHOT_RECONCILE_SQL = CHANGES_CTE_SQL + f""", l AS (
  SELECT {typed_order_sql('after', cf.ORDER_FIELDS)} FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {_ORDER_ID_SQL} ORDER BY seq DESC) AS rn
    FROM o WHERE seq <= (SELECT MAX(cutover_seq) FROM order_snapshot) AND {_ORDER_ID_SQL} IS NOT NULL)
  WHERE rn = 1 AND type <> 'delete'),
s AS (SELECT * REPLACE (timezone('UTC', create_time) AS create_time, timezone('UTC', accept_time) AS accept_time) FROM order_snapshot),
d AS (
  SELECT COALESCE(s.order_id, l.order_id) AS order_id,
         CASE WHEN s.order_id IS NULL THEN 'missing' WHEN l.order_id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
         concat_ws(',', {_COMPARED_SQL}) AS fields
  FROM l FULL JOIN s ON l.order_id = s.order_id)
SELECT order_id, difference, CASE WHEN difference = 'changed' THEN fields END AS fields
FROM d WHERE difference <> 'changed' OR fields <> ''
"""

SHOP_DAY_FULFILMENT_SQL = CHANGES_CTE_SQL + f""", c AS (
  SELECT seq, type, {_CHANGED_AT_SQL} AS changed_at, {typed_order_sql('after', ['order_id', 'treat_shop_id', 'status', 'create_time'])}
  FROM o WHERE type IN ('read', 'insert', 'update')),
last AS (SELECT order_id, treat_shop_id, create_time FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
ship AS (SELECT order_id, type, changed_at FROM c WHERE status = 4 QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq) = 1),
steps AS (SELECT order_id, {', '.join(f'bool_or(status = {status}) AS {step}' for step, status in STEPS.items())} FROM c GROUP BY 1)
SELECT treat_shop_id, CAST(create_time + INTERVAL 8 HOUR AS DATE) AS day, COUNT(*) AS orders,
       {', '.join(f'COUNT(*) FILTER ({step}) AS {step}' for step in STEPS)},
       median(CASE WHEN ship.type <> 'read' THEN (epoch_us(changed_at) - epoch_us(create_time)) / 1e6 END) AS median_ship_seconds
FROM last JOIN steps USING (order_id) LEFT JOIN ship USING (order_id) GROUP BY 1, 2
"""

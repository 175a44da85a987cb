"""Reports on what customers do: how many come back, how they browse, and which products they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.functions import jsonfields as jf
from ordertide.functions.times import local_day
from ordertide.plans.changes import CHANGES_CTE_SQL, typed_order_sql
from ordertide.session import cut_lineage
from ordertide.sources import changefeed as cf
from ordertide.sources import topics as tp
from ordertide.sources.tables import read_table

# ---------------------------------------------------------------- weekly retention


def retention(raw: DataFrame) -> DataFrame:
    """Per week in which customers first ordered, and each week in which some of them ordered:
    how many did, their orders and what they paid.

    An order counts as its newest image has it, also if it was deleted later.  Orders are added
    up per customer and week first, so a customer with very many orders is a few rows from then on."""
    changes = cf.order_changes(raw).where(F.col("type").isin(*cf.CHANGE_TYPES) & F.col("after.order_id").isNotNull())
    images = changes.select("seq", *cf.typed_order("after", ["order_id", "customer_id", "create_time", "charge"]))
    orders = images.groupBy("order_id").agg(F.max_by(F.struct("customer_id", "create_time", "charge"), "seq").alias("o")).select("o.*")
    day = local_day("create_time")
    weeks = orders.where(F.col("customer_id").isNotNull() & F.col("create_time").isNotNull()).groupBy(
        "customer_id", F.date_sub(day, F.weekday(day)).alias("week")
    ).agg(F.count("*").alias("orders"), F.sum("charge").alias("revenue"))
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("customer_id")))
    return weeks.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_after")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of the shop's customers, by the local week of their first order."""
    return retention(read_table(spark, data_dir, "order_changes"))


# ---------------------------------------------------------------- browsing sessions

#: A session ends when a user makes no visit for longer than this.
SESSION_GAP_MINUTES = 30


def sessions(visits: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of visits (``user_id``, ``page_id``, ``timestamp``, ``partition``, ``offset``).

    All visits of a user within one stretch as long as the gap belong to one session.  So the
    visits are added up per user, stretch and page, before the shuffle as well, and only
    stretches are put in order: a user or robot with a third of all visits has no more of them
    than anyone who is always there."""
    gap = gap_minutes * 60_000_000
    at = F.struct("timestamp", "partition", "offset", "page_id")
    parts = cut_lineage(visits.groupBy("user_id", F.floor(F.unix_micros("timestamp") / gap).alias("stretch"), "page_id").agg(
        F.count("*").alias("visits"), F.min(at).alias("first"), F.max(at).alias("last")))

    by_user = Window.partitionBy("user_id").orderBy("stretch")
    stretches = parts.groupBy("user_id", "stretch").agg(F.min("first.timestamp").alias("from"), F.max("last.timestamp").alias("to"))
    pause = F.unix_micros("from") - F.unix_micros(F.lag("to").over(by_user))
    begins = stretches.withColumn("begin", F.when(pause.isNull() | (pause > gap), F.col("from")))
    placed = begins.select("user_id", "stretch", F.max("begin").over(by_user).alias("session_start"))

    return parts.join(placed, ["user_id", "stretch"]).groupBy("user_id", "session_start").agg(
        F.max("last.timestamp").alias("session_end"), F.sum("visits").alias("visits"), F.count_distinct("page_id").alias("pages"),
        F.min("first").alias("entry"), F.max("last").alias("exit"),
    ).select("user_id", "session_start", "session_end", "visits", "pages", F.col("entry.page_id").alias("entry_page"), F.col("exit.page_id").alias("exit_page"))


def page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's page visits in sessions; records that don't parse or name no user are left out."""
    records = tp.lenient_records(read_table(spark, data_dir, "page_visits"))
    ids = [jf.integer(F.col("_v"), f).alias(f) for f in ("user_id", "page_id")]
    return sessions(records.select(*ids, "timestamp", "partition", "offset").where(F.col("user_id").isNotNull()))


# ---------------------------------------------------------------- products bought together


def affinity(orders: DataFrame) -> DataFrame:
    """Pairs of products that the same users ordered, and how far that exceeds chance (``lift``).

    Users with the same products are counted as one basket first, so the pairs of a common basket
    are formed once.  Each pair of a basket is a row of the result; the join finds them basket by
    basket, and adaptive execution splits a large one."""
    bought = cut_lineage(orders.select("user_id", "product").where(F.col("product").isNotNull()).distinct())
    # a user's products as one number for the set: the order of the rows doesn't matter to the sums
    digest = [F.sum(F.xxhash64(F.lit(salt), "product").cast("decimal(20,0)")) for salt in (1, 2)]
    baskets = bought.groupBy("user_id").agg(F.count("*").alias("size"), F.struct(*digest).alias("digest"))
    kinds = cut_lineage(baskets.groupBy("size", "digest").agg(F.min("user_id").alias("user_id"), F.count("*").alias("users")))

    items = bought.join(kinds.where("size > 1"), "user_id").select("user_id", "users", "product")
    left = items.withColumnRenamed("product", "product_a")
    right = items.select("user_id", F.col("product").alias("product_b"))
    pairs = left.join(right, "user_id").where(F.col("product_a") < F.col("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("users").alias("users_both"))

    buyers = bought.groupBy("product").agg(F.count("*").alias("n"))
    everyone = orders.agg(F.count_distinct("user_id")).scalar()
    counted = pairs.join(buyers.toDF("product_a", "users_a"), "product_a").join(buyers.toDF("product_b", "users_b"), "product_b")
    lift = F.col("users_both").cast("double") * everyone / (F.col("users_a").cast("double") * F.col("users_b"))
    return counted.select("product_a", "product_b", "users_both", "users_a", "users_b", lift.alias("lift"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products to recommend together, from the orders of both streams."""
    return affinity(read_table(spark, data_dir, "product_orders"))


# DuckDB statements of the results above, over the same tables.
CUSTOMER_RETENTION_SQL = CHANGES_CTE_SQL + f""", n AS (
  SELECT seq, {typed_order_sql('after', ['order_id', 'customer_id', 'create_time', 'charge'])} FROM o WHERE type IN ('read', 'insert', 'update')),
w AS (
  SELECT customer_id, charge, CAST(date_trunc('week', create_time + INTERVAL 8 HOUR) AS DATE) AS week
  FROM (SELECT * FROM n QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
  WHERE customer_id IS NOT NULL AND create_time IS NOT NULL),
f AS (SELECT *, MIN(week) OVER (PARTITION BY customer_id) AS cohort_week FROM w)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, COUNT(DISTINCT customer_id) AS customers,
       COUNT(*) AS orders, CAST(SUM(charge) AS DECIMAL(38,2)) AS revenue
FROM f GROUP BY 1, 2
"""

_INTEGER_SQL = """CASE WHEN json_type(v, '$.{0}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.{0}') AS BIGINT)
       WHEN json_type(v, '$.{0}') = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(v, '$.{0}')) AS BIGINT) END AS {0}"""

PAGE_SESSIONS_SQL = f"""
WITH r AS (SELECT "partition", "offset", "timestamp" AS t, decode(value) AS v FROM page_visits),
p AS (SELECT "partition", "offset", t, {_INTEGER_SQL.format('user_id')}, {_INTEGER_SQL.format('page_id')}
      FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'),
b AS (SELECT *, t - LAG(t) OVER u <= INTERVAL 30 MINUTE AS goes_on FROM p WHERE user_id IS NOT NULL
      WINDOW u AS (PARTITION BY user_id ORDER BY t, "partition", "offset")),
s AS (SELECT *, COUNT(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY t, "partition", "offset") AS n FROM b)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS visits, COUNT(DISTINCT page_id) AS pages,
       list(page_id ORDER BY t, "partition", "offset")[1] AS entry_page, list(page_id ORDER BY t, "partition", "offset")[-1] AS exit_page
FROM s GROUP BY user_id, n
"""

PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT user_id, product FROM product_orders),
n AS (SELECT product, COUNT(*) AS users FROM b GROUP BY 1)
SELECT x.product AS product_a, y.product AS product_b, COUNT(*) AS users_both, ANY_VALUE(nx.users) AS users_a, ANY_VALUE(ny.users) AS users_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT user_id) FROM b) / (ANY_VALUE(nx.users) * ANY_VALUE(ny.users)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product
JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product GROUP BY 1, 2
"""

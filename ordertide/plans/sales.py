"""Sales board jobs over the ``category_sales`` stream table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import sales as ops
from ordertide.sources.tables import read_table

# DuckDB statements stating each job's result over the same tables.
CATEGORY_DAY_TOTALS_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM category_sales)
SELECT CAST(timezone('Etc/GMT-8', sold_at) AS DATE) AS day, category,
       CAST(SUM(CAST(price AS DECIMAL(28,12))) AS DOUBLE) AS total_price,
       COUNT(*) AS sale_count
FROM s GROUP BY 1, 2
"""

DAY_TOTAL_SALES_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM category_sales)
SELECT CAST(timezone('Etc/GMT-8', sold_at) AS DATE) AS day,
       CAST(SUM(CAST(price AS DECIMAL(28,12))) AS DOUBLE) AS day_total,
       COUNT(*) AS sale_count
FROM s GROUP BY 1
"""

CATEGORY_DAY_TOP3_SQL = """
WITH s AS (SELECT DISTINCT ON (seq) * FROM category_sales),
c AS (
  SELECT CAST(timezone('Etc/GMT-8', sold_at) AS DATE) AS day, category,
         SUM(CAST(price AS DECIMAL(28,12))) AS t
  FROM s GROUP BY 1, 2),
r AS (
  SELECT day, category, t, SUM(t) OVER (PARTITION BY day) AS day_t,
         ROW_NUMBER() OVER (PARTITION BY day ORDER BY t DESC NULLS LAST, category) AS rnk
  FROM c)
SELECT day, CAST(rnk AS INTEGER) AS rank, category, CAST(t AS DOUBLE) AS total_price,
       CAST(day_t AS DOUBLE) AS day_total
FROM r WHERE rnk <= 3 AND t IS NOT NULL
"""

CATEGORY_DAY_DASHBOARD_SQL = """
WITH s AS (
  SELECT category, CAST(timezone('Etc/GMT-8', sold_at) AS DATE) AS day,
         CAST(floor(epoch_us(sold_at) / 1000000) AS BIGINT) + 1 AS tick,
         CAST(price AS DECIMAL(28,12)) AS price
  FROM (SELECT DISTINCT ON (seq) * FROM category_sales)),
p AS (SELECT category, day, tick, SUM(price) AS amount FROM s GROUP BY 1, 2, 3),
spans AS (
  SELECT category, day, MIN(tick) AS first_tick,
         LEAST(CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86400 - 28800 - 1,
               (SELECT MAX(tick) FROM p)) AS last_tick
  FROM p GROUP BY 1, 2),
t AS (
  SELECT category, day, unnest(range(first_tick, last_tick + 1)) AS tick
  FROM spans WHERE first_tick <= last_tick),
b AS (
  SELECT category, day, tick, 1 AS is_tick, CAST(NULL AS DECIMAL(38,12)) AS amount FROM t
  UNION ALL
  SELECT category, day, tick, 0 AS is_tick, amount FROM p),
r AS (
  SELECT *, SUM(amount) OVER (PARTITION BY category, day ORDER BY tick, is_tick
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM b)
SELECT category, CAST(total AS DOUBLE) AS total_price,
       strftime(make_timestamp((tick + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS date_time
FROM r WHERE is_tick = 1
"""


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_sales")


def category_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales total and count per category per local UTC+8 day."""
    return ops.category_day_totals(_sales(spark, data_dir))


def day_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales since local midnight across all categories, per UTC+8 day."""
    return ops.day_totals(_sales(spark, data_dir))


def category_day_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three categories per UTC+8 day, with the day's total."""
    return ops.top_categories(_sales(spark, data_dir), 3)


def category_day_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second sales board: every category's day-to-date total at each tick."""
    return ops.per_second_board(_sales(spark, data_dir))

"""The same jobs written as Spark SQL over temporary views.

Teams that keep their logic in SQL register the tables as views and run the
statements below with ``spark.sql``; Catalyst plans them exactly like the
DataFrame forms.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources.tables import read_table


def register_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Name tables so SQL can query them."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


# Stream A orders above 2 and stream B orders below 2, copies of a record dropped.
PRODUCT_ORDER_FILTER_UNION_SPARK_SQL = """
WITH o AS (SELECT DISTINCT seq, stream, user_id, product, amount FROM product_orders)
SELECT * FROM o WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT * FROM o WHERE stream = 'B' AND amount < 2
"""

# Words whose total frequency exceeds 3.
WORD_FREQUENCY_OVER3_SPARK_SQL = """
SELECT word, SUM(frequency) AS frequency FROM word_counts GROUP BY word HAVING SUM(frequency) > 3
"""

# Order count and money range per user and 5-second event-time window (every row counted).
TIMED_ORDER_TUMBLE_SPARK_SQL = """
SELECT user_id, window.start AS window_start, window.end AS window_end,
       COUNT(*) AS total_count, MAX(money) AS max_money, MIN(money) AS min_money
FROM timed_orders
GROUP BY user_id, window(timestamp_millis(create_time), '5 seconds')
"""

# Sales total per category per local UTC+8 day, as a one-day window offset by 16 hours.
CATEGORY_DAY_WINDOW_SPARK_SQL = """
SELECT date_from_unix_date(CAST(floor((unix_seconds(window.start) + 28800) / 86400) AS INT)) AS day, category,
       CAST(SUM(CAST(price AS DECIMAL(12,2))) AS DOUBLE) AS total_price, COUNT(*) AS sale_count
FROM (SELECT DISTINCT seq, category, price, sold_at FROM category_sales)
GROUP BY window(sold_at, '1 day', '1 day', '16 hours'), category
"""


def run_sql(spark: SparkSession, data_dir: str, statement: str, tables: Iterable[str]) -> DataFrame:
    register_views(spark, data_dir, tables)
    return spark.sql(statement)

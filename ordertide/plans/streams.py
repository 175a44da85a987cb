"""Batch jobs over the captured event streams: sensor lines, timed orders,
daily messages, word counts, product orders, release checks, price bands and
the patient registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.times import utc_day_end_millis, utc_day_of_millis
from ordertide.operators import windows as win
from ordertide.operators.changelog import sum_changelog
from ordertide.operators.copies import drop_copies
from ordertide.operators.prefix import prefix_aggregate
from ordertide.operators.search import insertion_rank, position_lookup
from ordertide.session import cut_lineage
from ordertide.sources import text_lines as tl
from ordertide.sources.tables import read_table, table_path

# ---------------------------------------------------------------- sensors


def _sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines").select("seq", "line", "arrived_at")


def sensor_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor line with its parsed sensor id and count, or rejected."""
    return tl.parse_sensor_lines(_sensor_lines(spark, data_dir)).select("seq", "sensor_id", "count", "rejected")


def sensor_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected sensor lines per hour and reason, from the live sensors and the gateways' backlog."""
    lines = [read_table(spark, data_dir, name).select("line", "arrived_at") for name in ("sensor_lines", "sensor_backlog")]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600)
    reasons = lines[0].unionByName(lines[1]).select(hour.alias("hour"), tl.reject_reason(F.col("line")).alias("reason"))
    return reasons.where("reason is not null").groupBy("hour", "reason").agg(F.count("*").alias("line_count"))


def sensor_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of malformed sensor lines."""
    return tl.sensor_rejects(_sensor_lines(spark, data_dir))


def sensor_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per sensor per 5-second window of the arrival clock."""
    r = tl.sensor_readings(_sensor_lines(spark, data_dir))
    total = F.sum("count").cast("long").alias("total_count")
    return win.window_totals(r, "arrived_at", ["sensor_id"], [total], "5 seconds")


def sensor_sliding_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per sensor over 10-second windows sliding every 5 seconds."""
    r = tl.sensor_readings(_sensor_lines(spark, data_dir))
    return win.window_totals(
        r, "arrived_at", ["sensor_id"], [F.sum("count").cast("long").alias("total_count")], "10 seconds", "5 seconds"
    )


def sensor_count_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the total of each complete run of five readings."""
    r = tl.sensor_readings(_sensor_lines(spark, data_dir))
    return win.count_windows(r, ["sensor_id"], "seq", "count", 5).withColumnRenamed("total", "total_count")


def sensor_sliding_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, at every third reading, the total of the last five."""
    r = tl.sensor_readings(_sensor_lines(spark, data_dir))
    return win.sliding_count_windows(r, ["sensor_id"], "seq", "count", 5, 3).withColumnRenamed("total", "total_count")


# ---------------------------------------------------------------- timed orders

ORDER_WINDOW_MS = 5000
ORDER_DELAY_MS = 2000


def _timed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_orders").select("seq", "order_id", "user_id", "money", "create_time")


def timed_order_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arriving order, the watermark in force and whether the order is late."""
    df = win.with_watermark_before(_timed_orders(spark, data_dir), "create_time", "seq", ORDER_DELAY_MS)
    late = F.coalesce(F.col("create_time") < F.col("watermark_ms"), F.lit(False))
    return df.select("seq", "create_time", "watermark_ms", late.alias("is_late"))


def _order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = win.with_watermark_before(_timed_orders(spark, data_dir), "create_time", "seq", ORDER_DELAY_MS)
    start = F.floor(F.col("create_time") / ORDER_WINDOW_MS) * ORDER_WINDOW_MS
    df = df.withColumn("window_start_ms", start).withColumn("window_end_ms", start + ORDER_WINDOW_MS)
    return df.withColumn("late", F.coalesce(F.col("window_end_ms") <= F.col("watermark_ms"), F.lit(False)))


def timed_order_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5-second event-time window, order count and money range,
    late rows dropped."""
    kept = _order_windows(spark, data_dir).where(~F.col("late"))
    agg = kept.groupBy("user_id", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("total_count"), F.max("money").alias("max_money"), F.min("money").alias("min_money")
    )
    return agg.select(
        "user_id",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "total_count",
        "max_money",
        "min_money",
    )


def timed_order_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders the window job drops as late (its side output)."""
    late = _order_windows(spark, data_dir).where(F.col("late"))
    window_end = F.col("window_end_ms").cast("long").alias("window_end_ms")
    return late.select("seq", "order_id", "user_id", "create_time", window_end, "watermark_ms")


# ---------------------------------------------------------------- daily messages

MESSAGE_DELAY_MS = 3000
MESSAGES_PER_FIRING = 4


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_copies(read_table(spark, data_dir, "daily_messages").select("seq", "daily", "message", "ts_ms"))


def _daily_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    df = win.with_watermark_before(_daily(spark, data_dir), "ts_ms", "seq", MESSAGE_DELAY_MS)
    late = F.coalesce(utc_day_end_millis("ts_ms") <= F.col("watermark_ms"), F.lit(False))
    return df.withColumn("late", late)


def daily_message_count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and UTC day, the day's cumulative sum at every fourth message."""
    kept = _daily_with_lateness(spark, data_dir).where(~F.col("late")).withColumn("day", utc_day_of_millis("ts_ms"))
    # The watermark pass feeds three branches of the running sum; write it once.
    kept = cut_lineage(kept.select("seq", "daily", "day", "message"))
    return win.count_triggered_running_sum(kept, ["daily", "day"], "seq", "message", MESSAGES_PER_FIRING)


def daily_message_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the count-triggered day window drops as late."""
    late = _daily_with_lateness(spark, data_dir).where(F.col("late"))
    return late.select("seq", "daily", "ts_ms", "watermark_ms")


def running_quantity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative quantity over all records, one output per record."""
    df = _daily(spark, data_dir).select("seq", F.coalesce(F.col("message").cast("long"), F.lit(0)).alias("q"))
    return prefix_aggregate(df, "q", "seq", "running_total").select("seq", "running_total")


def running_quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative quantity per category, one output per record."""
    df = _daily(spark, data_dir).select("seq", "daily", F.coalesce(F.col("message").cast("long"), F.lit(0)).alias("q"))
    return prefix_aggregate(df, "q", "seq", "running_total", keys=["daily"]).select("seq", "daily", "running_total")


# ---------------------------------------------------------------- word counts


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_counts").select("seq", "word", "frequency")


def word_totals(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def word_frequency_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total frequency per word (exact text; null words are one group)."""
    return word_totals(_words(spark, data_dir))


def word_frequency_over3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose total frequency exceeds 3."""
    return word_totals(_words(spark, data_dir)).where(F.col("frequency") > 3)


def word_frequency_equals2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose total frequency is exactly 2."""
    return word_totals(_words(spark, data_dir)).where(F.col("frequency") == 2)


def word_frequency_over3_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of the words-over-3 query."""
    return sum_changelog(_words(spark, data_dir), ["word"], "seq", "frequency", lambda s: s > 3, "frequency")


def word_frequency_equals2_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of the words-equal-to-2 query."""
    return sum_changelog(_words(spark, data_dir), ["word"], "seq", "frequency", lambda s: s == 2, "frequency")


# ---------------------------------------------------------------- product orders


def filter_union(orders: DataFrame) -> DataFrame:
    """Stream A orders with amount above 2, and, duplicates kept, stream B
    orders with amount below 2."""
    # no order is in both streams, so one pass gives the rows of their union
    return orders.where(
        ((F.col("stream") == "A") & (F.col("amount") > 2)) | ((F.col("stream") == "B") & (F.col("amount") < 2)))


def product_order_filter_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered stream A and B product orders combined."""
    orders = read_table(spark, data_dir, "product_orders").select("seq", "stream", "user_id", "product", "amount")
    return filter_union(drop_copies(orders))


# ---------------------------------------------------------------- release checks


def release_first_bad_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, the first version with a bad health check."""
    checks = read_table(spark, data_dir, "release_checks").select("service", "version", "bad")
    return checks.groupBy("service").agg(F.min(F.when(F.col("bad"), F.col("version"))).alias("first_bad_version"))


# ---------------------------------------------------------------- price bands


def _priced_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sales = drop_copies(read_table(spark, data_dir, "category_sales").select("seq", "price"))
    bands = read_table(spark, data_dir, "price_bands").select("floor_price")
    return sales, bands


def charge_band_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale's price tier: the number of tier floors strictly below its price."""
    sales, bands = _priced_sales(spark, data_dir)
    return insertion_rank(sales, "price", bands, "floor_price", "band_rank")


def charge_band_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each sale's exact price among the sorted tier floors, or -1."""
    sales, bands = _priced_sales(spark, data_dir)
    return position_lookup(sales, "price", bands, "floor_price", "position")


# ---------------------------------------------------------------- patient registry

REGISTRY_COLUMNS = ["sys_id", "kh", "klx", "yljgdm", "yljgmc", "zjhm", "xm"]


def register_catalog_table(spark: SparkSession, name: str, path: str) -> None:
    """Expose a Parquet folder as a table of the session catalog."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def catalog_export(spark: SparkSession, table: str, columns, n: int) -> DataFrame:
    """``n`` rows of a catalog table's columns as JSON values for a topic (nulls
    written as JSON null)."""
    rows = spark.table(table).select(*columns).limit(n)
    return rows.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("value"))


def patient_catalog_export(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five registry rows of seven columns, published as JSON records."""
    register_catalog_table(spark, "patient_records", table_path(data_dir, "patient_records"))
    return catalog_export(spark, "patient_records", REGISTRY_COLUMNS, n)


# ---------------------------------------------------------------- DuckDB statements of the results

_SENSOR_CTE_SQL = """
WITH p AS (
  SELECT seq, line, arrived_at, string_split(line, ',')[1] AS f1, string_split(line, ',')[2] AS f2
  FROM sensor_lines),
q AS (
  SELECT *, COALESCE(regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS INTEGER) IS NOT NULL, false) AS ok
  FROM p),
r AS (SELECT seq, arrived_at, f1 AS sensor_id, CAST(f2 AS INTEGER) AS count FROM q WHERE ok)
"""

SENSOR_LINE_PARSE_SQL = _SENSOR_CTE_SQL + """
SELECT seq, CASE WHEN ok THEN f1 END AS sensor_id, CASE WHEN ok THEN CAST(f2 AS INTEGER) END AS count,
       NOT ok AS rejected FROM q
"""

SENSOR_LINE_REJECTS_SQL = _SENSOR_CTE_SQL + "SELECT seq, line FROM q WHERE NOT ok"

SENSOR_TUMBLING_TOTALS_SQL = _SENSOR_CTE_SQL + """
SELECT sensor_id, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 1) * 5000000) AS window_end,
       CAST(SUM(count) AS BIGINT) AS total_count
FROM (SELECT *, CAST(floor(epoch_us(arrived_at) / 5000000) AS BIGINT) AS k FROM r) GROUP BY sensor_id, k
"""

SENSOR_SLIDING_TIME_TOTALS_SQL = _SENSOR_CTE_SQL + """
SELECT sensor_id, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 2) * 5000000) AS window_end,
       CAST(SUM(count) AS BIGINT) AS total_count
FROM (SELECT *, CAST(floor(epoch_us(arrived_at) / 5000000) AS BIGINT) - j AS k
      FROM r, (SELECT unnest([0, 1]) AS j)) GROUP BY sensor_id, k
"""

SENSOR_COUNT_WINDOW_TOTALS_SQL = _SENSOR_CTE_SQL + """
SELECT sensor_id, CAST(run AS INTEGER) AS window_index, MAX(seq) AS last_seq, CAST(SUM(count) AS BIGINT) AS total_count
FROM (SELECT *, (ROW_NUMBER() OVER (PARTITION BY sensor_id ORDER BY seq) + 4) // 5 AS run FROM r)
GROUP BY sensor_id, run HAVING COUNT(*) = 5
"""

SENSOR_SLIDING_COUNT_TOTALS_SQL = _SENSOR_CTE_SQL + """
SELECT sensor_id, CAST(n // 3 AS INTEGER) AS firing, seq AS last_seq, CAST(t AS BIGINT) AS total_count FROM (
  SELECT sensor_id, seq, ROW_NUMBER() OVER w AS n,
         SUM(count) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS t
  FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY seq))
WHERE n % 3 = 0
"""

_TIMED_CTE_SQL = """
WITH w AS (
  SELECT *, MAX(create_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
         AS watermark_ms,
         (create_time // 5000) * 5000 AS ws, (create_time // 5000) * 5000 + 5000 AS we
  FROM timed_orders)
"""

TIMED_ORDER_WATERMARK_SQL = _TIMED_CTE_SQL + """
SELECT seq, create_time, watermark_ms, COALESCE(create_time < watermark_ms, false) AS is_late FROM w
"""

TIMED_ORDER_WINDOW_STATS_SQL = _TIMED_CTE_SQL + """
SELECT user_id, make_timestamp(ws * 1000) AS window_start, make_timestamp(we * 1000) AS window_end,
       COUNT(*) AS total_count, MAX(money) AS max_money, MIN(money) AS min_money
FROM w WHERE NOT COALESCE(we <= watermark_ms, false) GROUP BY user_id, ws, we
"""

TIMED_ORDER_LATE_ROWS_SQL = _TIMED_CTE_SQL + """
SELECT seq, order_id, user_id, create_time, we AS window_end_ms, watermark_ms FROM w WHERE we <= watermark_ms
"""

_DAILY_CTE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, daily, message, ts_ms FROM daily_messages),
w AS (
  SELECT *, MAX(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms,
         (ts_ms // 86400000 + 1) * 86400000 AS day_end
  FROM d)
"""

DAILY_MESSAGE_COUNT_TRIGGER_SQL = _DAILY_CTE_SQL + """
SELECT daily, day, CAST(n // 4 AS INTEGER) AS firing, seq AS last_seq, CAST(s AS BIGINT) AS running_sum FROM (
  SELECT daily, CAST(make_timestamp((day_end - 86400000) * 1000) AS DATE) AS day, seq,
         ROW_NUMBER() OVER w2 AS n, SUM(COALESCE(message, 0)) OVER w2 AS s
  FROM w WHERE NOT COALESCE(day_end <= watermark_ms, false)
  WINDOW w2 AS (PARTITION BY daily, day_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE n % 4 = 0
"""

DAILY_MESSAGE_LATE_ROWS_SQL = _DAILY_CTE_SQL + """
SELECT seq, daily, ts_ms, watermark_ms FROM w WHERE day_end <= watermark_ms
"""

RUNNING_QUANTITY_TOTAL_SQL = """
SELECT seq, CAST(SUM(COALESCE(message, 0)) OVER (ORDER BY seq) AS BIGINT) AS running_total
FROM (SELECT DISTINCT ON (seq) seq, message FROM daily_messages)
"""

RUNNING_QUANTITY_BY_CATEGORY_SQL = """
SELECT seq, daily, CAST(SUM(COALESCE(message, 0)) OVER (PARTITION BY daily ORDER BY seq) AS BIGINT) AS running_total
FROM (SELECT DISTINCT ON (seq) seq, daily, message FROM daily_messages)
"""

WORD_FREQUENCY_SUM_SQL = "SELECT word, CAST(SUM(frequency) AS BIGINT) AS frequency FROM word_counts GROUP BY word"
WORD_FREQUENCY_OVER3_SQL = f"SELECT * FROM ({WORD_FREQUENCY_SUM_SQL}) WHERE frequency > 3"
WORD_FREQUENCY_EQUALS2_SQL = f"SELECT * FROM ({WORD_FREQUENCY_SUM_SQL}) WHERE frequency = 2"

_WORD_STEPS_SQL = """
WITH r AS (
  SELECT seq, word, frequency, SUM(frequency) OVER w AS s1, COUNT(frequency) OVER w AS c1
  FROM word_counts
  WINDOW w AS (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (
  SELECT *, CASE WHEN c1 - CAST(frequency IS NOT NULL AS INTEGER) > 0 THEN s1 - COALESCE(frequency, 0) END AS s0
  FROM r WHERE s1 IS DISTINCT FROM
               (CASE WHEN c1 - CAST(frequency IS NOT NULL AS INTEGER) > 0 THEN s1 - COALESCE(frequency, 0) END))
"""

WORD_FREQUENCY_OVER3_CHANGELOG_SQL = _WORD_STEPS_SQL + """
SELECT seq AS change_seq, false AS is_add, word, CAST(s0 AS BIGINT) AS frequency FROM s WHERE s0 > 3
UNION ALL
SELECT seq, true, word, CAST(s1 AS BIGINT) FROM s WHERE s1 > 3
"""

WORD_FREQUENCY_EQUALS2_CHANGELOG_SQL = _WORD_STEPS_SQL + """
SELECT seq AS change_seq, false AS is_add, word, CAST(s0 AS BIGINT) AS frequency FROM s WHERE s0 = 2
UNION ALL
SELECT seq, true, word, CAST(s1 AS BIGINT) FROM s WHERE s1 = 2
"""

PRODUCT_ORDER_FILTER_UNION_SQL = """
WITH o AS (SELECT DISTINCT ON (seq) seq, stream, user_id, product, amount FROM product_orders)
SELECT * FROM o WHERE stream = 'A' AND amount > 2
UNION ALL
SELECT * FROM o WHERE stream = 'B' AND amount < 2
"""

RELEASE_FIRST_BAD_VERSION_SQL = """
SELECT service, MIN(CASE WHEN bad THEN version END) AS first_bad_version FROM release_checks GROUP BY service
"""

CHARGE_BAND_RANK_SQL = """
SELECT seq, price, CASE WHEN price IS NOT NULL THEN
         CAST((SELECT COUNT(*) FROM price_bands b WHERE b.floor_price < s.price) AS INTEGER) END AS band_rank
FROM (SELECT DISTINCT ON (seq) seq, price FROM category_sales) s
"""

CHARGE_BAND_POSITION_SQL = """
SELECT seq, price, CAST(CASE WHEN price IS NULL THEN NULL
         WHEN EXISTS (SELECT 1 FROM price_bands b WHERE b.floor_price = s.price)
           THEN (SELECT COUNT(*) FROM price_bands b WHERE b.floor_price < s.price)
         ELSE -1 END AS INTEGER) AS position
FROM (SELECT DISTINCT ON (seq) seq, price FROM category_sales) s
"""

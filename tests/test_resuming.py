"""Streams that stop, get new files and go on under the same name."""

import time
import uuid

import pytest
from pyspark.sql import functions as F

from ordertide.plans import changes, sales, streams
from ordertide.streaming import board, carried, orders
from ordertide.streaming import jobs as sj

from .conftest import duck_for
from .oracle import assert_matches

# Each stream job with its table and the batch job that gives the same rows.
JOBS = [
    (sj.category_day_totals_stream, "category_sales", sales.category_day_totals),
    (sj.word_frequency_over3_stream, "word_counts", streams.word_frequency_over3),
    (sj.sensor_count_window_totals_stream, "sensor_lines", streams.sensor_count_window_totals),
    (sj.order_state_stream, "order_changes", changes.order_current_state_upsert),
    (sj.running_revenue_stream, "order_changes", changes.order_topic_running_revenue),
    (sj.word_frequency_over3_changelog_stream, "word_counts", streams.word_frequency_over3_changelog),
    (sj.cdc_orders_to_topic_stream, "order_changes", changes.cdc_orders_to_topic),
    (carried.sensor_sliding_count_totals_stream, "sensor_lines", streams.sensor_sliding_count_totals),
    (orders.order_topic_sliding_customer_revenue_stream, "order_changes", changes.order_topic_sliding_customer_revenue),
]


def two_loads(spark, source, name, tmp_path):
    """A data folder with the earlier part of a table, and a function that adds the rest.  Some rows
    at the border are in both, as a source that sends again would have them."""
    table = spark.read.parquet(f"{source}/{name}.parquet")
    border = table.approxQuantile("seq", [0.4], 0.01)[0]
    path = f"{tmp_path}/{name}.parquet"
    again = F.lit(False) if name in ("sensor_lines", "word_counts") else F.col("seq").between(border - 5, border)
    table.where(F.col("seq") <= border).coalesce(1).write.parquet(path)
    return str(tmp_path), lambda: table.where((F.col("seq") > border) | again).coalesce(1).write.mode("append").parquet(path)


def rows_of(df):
    return sorted((tuple(map(repr, r)) for r in df.collect()))


@pytest.mark.parametrize("job,name,batch", JOBS, ids=lambda x: getattr(x, "__name__", None))
def test_two_calls_equal_the_batch_job(spark, sf_dir, tmp_path, job, name, batch):
    folder, add_rest = two_loads(spark, sf_dir, name, tmp_path)
    run = uuid.uuid4().hex
    job(spark, folder, run=run)
    add_rest()
    found = job(spark, folder, run=run)
    expected = batch(spark, sf_dir)
    assert rows_of(found.select(*expected.columns)) == rows_of(expected)


def test_running_quantities_go_on(spark, odd_dir, tmp_path):
    folder, add_rest = two_loads(spark, odd_dir, "daily_messages", tmp_path)
    run = uuid.uuid4().hex
    carried.running_quantity_stream(spark, folder, run=run)
    add_rest()
    sql = """SELECT seq, daily, CAST(SUM(n) OVER (PARTITION BY daily ORDER BY seq) AS BIGINT) AS category_total,
                    CAST(SUM(n) OVER (ORDER BY seq) AS BIGINT) AS running_total
             FROM (SELECT DISTINCT ON (seq) seq, daily, COALESCE(message, 0) AS n FROM daily_messages)"""
    assert_matches(carried.running_quantity_stream(spark, folder, run=run), duck_for(odd_dir), sql)


def test_sales_board_goes_on_and_is_refreshed(spark, sf_dir, tmp_path):
    folder, add_rest = two_loads(spark, sf_dir, "category_sales", tmp_path)
    run = uuid.uuid4().hex
    board.live_sales_board_stream(spark, folder, run=run)
    add_rest()
    sql = """SELECT day, category, CAST(t AS DOUBLE) AS total_price, CAST(SUM(t) OVER (PARTITION BY day) AS DOUBLE) AS day_total,
                    CASE WHEN t IS NOT NULL AND rnk <= 3 THEN CAST(rnk AS INTEGER) END AS top_rank
             FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY round(t, 6) DESC NULLS LAST, category) AS rnk
                   FROM (SELECT CAST(timezone('Etc/GMT-8', sold_at) AS DATE) AS day, category, SUM(CAST(price AS DECIMAL(28,12))) AS t
                         FROM (SELECT DISTINCT ON (seq) * FROM category_sales) GROUP BY 1, 2))"""
    assert_matches(board.live_sales_board_stream(spark, folder, run=run), duck_for(sf_dir), sql)


def test_timer_publishes_without_new_sales(spark, tmp_path):
    # Sales made up for the test: two categories on one local day, one on the next.
    rows = [(1, "tea", 2.5, "2026-11-11 01:00:00"), (2, "ink", None, "2026-11-11 02:00:00"), (3, "tea", 1.0, "2026-11-11 16:00:00")]
    sold = spark.createDataFrame(rows, "seq long, category string, price double, t string").withColumn("sold_at", F.to_timestamp("t"))
    root = str(tmp_path)
    board.carrying_writer(root, board.TOTALS, board.replace_totals)(board.day_totals(sold), 0)
    published = []
    second = int(sold.agg(F.min(F.unix_seconds("sold_at"))).first()[0]) + 60
    timer = board.start_timer(spark, root, lambda rows: published.append(rows.collect()), clock=lambda: second)
    deadline = time.time() + 60
    while len(published) < 2 and time.time() < deadline:
        time.sleep(0.2)
    timer.stop()
    assert [{(r.category, r.total_price, r.top_rank) for r in rows} for rows in published[:2]] == [{("tea", 2.5, 1), ("ink", None, None)}] * 2
    assert published[0][0].date_time == "2026-11-11 09:01:00"

    # a later micro-batch changes one category; the other one is still shown
    more = sold.where("seq = 1").withColumn("price", F.lit(9.0))
    board.carrying_writer(root, board.TOTALS, board.replace_totals)(board.day_totals(more), 1)
    assert {(r.category, r.total_price, r.top_rank) for r in board.refresh(spark, root, second).collect()} == {("tea", 9.0, 1), ("ink", None, None)}


@pytest.mark.parametrize("job,sql", [
    (orders.order_unshipped_alerts_stream, orders.ORDER_UNSHIPPED_ALERTS_SQL),
    (orders.order_service_view, orders.ORDER_SERVICE_VIEW_SQL),
], ids=["alerts", "view"])
@pytest.mark.parametrize("source", ["sf_dir", "odd_dir"])
def test_watched_orders_go_on(spark, request, tmp_path, job, sql, source):
    path = request.getfixturevalue(source)
    folder, add_rest = two_loads(spark, path, "order_changes", tmp_path)
    run = uuid.uuid4().hex
    job(spark, folder, run=run)
    add_rest()
    assert_matches(job(spark, folder, run=run), duck_for(path), sql)

import datetime as dt

from pyspark.sql import functions as F

from ordertide.operators import sales as ops
from ordertide.plans import sales as jobs
from tests.oracle import assert_matches


def test_category_day_totals_matches_sql(spark, sf_dir, duck):
    assert_matches(jobs.category_day_totals(spark, sf_dir), duck, jobs.CATEGORY_DAY_TOTALS_SQL)


def test_day_total_sales_matches_sql(spark, sf_dir, duck):
    assert_matches(jobs.day_total_sales(spark, sf_dir), duck, jobs.DAY_TOTAL_SALES_SQL)


def test_category_day_top3_matches_sql(spark, sf_dir, duck):
    assert_matches(jobs.category_day_top3(spark, sf_dir), duck, jobs.CATEGORY_DAY_TOP3_SQL)


def test_top3_on_odd_rows(spark, odd_dir, duck_odd):
    assert_matches(jobs.category_day_top3(spark, odd_dir), duck_odd, jobs.CATEGORY_DAY_TOP3_SQL)
    assert_matches(jobs.category_day_totals(spark, odd_dir), duck_odd, jobs.CATEGORY_DAY_TOTALS_SQL)


def test_dashboard_matches_sql(spark, odd_dir, duck_odd):
    # The board has one row per category per second (millions of rows), so the
    # comparison is on per-hour counts and sums of the full result.
    board = jobs.category_day_dashboard(spark, odd_dir)
    hourly = board.groupBy("category", F.substring("date_time", 1, 13).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("total_price").alias("priced"),
        F.sum("total_price").alias("s"),
        F.max("total_price").alias("hi"),
    )
    sql = f"""SELECT category, substr(date_time, 1, 13) AS hour, COUNT(*) AS n,
                     COUNT(total_price) AS priced, SUM(total_price) AS s, MAX(total_price) AS hi
              FROM ({jobs.CATEGORY_DAY_DASHBOARD_SQL}) GROUP BY 1, 2"""
    assert_matches(hourly, duck_odd, sql, tol=1e-9)


def _sales(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, category string, price double, sold_at timestamp")


def test_local_day_boundary_and_ranking(spark):
    t = dt.datetime
    rows = [
        (1, "a", 5.0, t(2024, 1, 1, 15, 59, 59)),   # local day 2024-01-01
        (2, "b", 9.0, t(2024, 1, 1, 16, 0, 0)),     # local day 2024-01-02
        (3, "c", 5.0, t(2024, 1, 1, 17, 0, 0)),
        (4, "d", 7.0, t(2024, 1, 1, 18, 0, 0)),
        (5, "a", 5.0, t(2024, 1, 1, 19, 0, 0)),
        (5, "a", 5.0, t(2024, 1, 1, 19, 0, 0)),     # redelivered copy
        (6, "e", None, t(2024, 1, 1, 19, 0, 0)),    # a category with no priced sale
    ]
    top = ops.top_categories(_sales(spark, rows), 3).orderBy("day", "rank").collect()
    assert [(r.day.isoformat(), r.rank, r.category, r.total_price, r.day_total) for r in top] == [
        ("2024-01-01", 1, "a", 5.0, 5.0),
        ("2024-01-02", 1, "b", 9.0, 26.0),
        ("2024-01-02", 2, "d", 7.0, 26.0),
        ("2024-01-02", 3, "a", 5.0, 26.0),
    ]


def test_board_re_emits_unchanged_totals(spark):
    t = dt.datetime
    rows = [
        (1, "a", 1.5, t(2024, 1, 1, 0, 0, 0, 500000)),
        (2, "a", 2.0, t(2024, 1, 1, 0, 0, 3)),
        (3, "b", None, t(2024, 1, 1, 0, 0, 1)),
    ]
    board = ops.per_second_board(_sales(spark, rows)).orderBy("category", "date_time").collect()
    got = [(r.category, r.total_price, r.date_time) for r in board]
    assert got == [
        ("a", 1.5, "2024-01-01 08:00:01"),
        ("a", 1.5, "2024-01-01 08:00:02"),
        ("a", 1.5, "2024-01-01 08:00:03"),
        ("a", 3.5, "2024-01-01 08:00:04"),
        ("b", None, "2024-01-01 08:00:02"),
        ("b", None, "2024-01-01 08:00:03"),
        ("b", None, "2024-01-01 08:00:04"),
    ]

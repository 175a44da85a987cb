import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators import windows as win
from ordertide.operators.changelog import replay, sum_changelog
from ordertide.operators.search import insertion_rank, position_lookup
from ordertide.plans import streams as jobs
from ordertide.sources import text_lines as tl
from tests.oracle import assert_matches

SQL_CASES = [
    ("sensor_line_parse", jobs.SENSOR_LINE_PARSE_SQL),
    ("sensor_line_rejects", jobs.SENSOR_LINE_REJECTS_SQL),
    ("sensor_tumbling_totals", jobs.SENSOR_TUMBLING_TOTALS_SQL),
    ("sensor_sliding_time_totals", jobs.SENSOR_SLIDING_TIME_TOTALS_SQL),
    ("sensor_count_window_totals", jobs.SENSOR_COUNT_WINDOW_TOTALS_SQL),
    ("sensor_sliding_count_totals", jobs.SENSOR_SLIDING_COUNT_TOTALS_SQL),
    ("timed_order_watermark", jobs.TIMED_ORDER_WATERMARK_SQL),
    ("timed_order_window_stats", jobs.TIMED_ORDER_WINDOW_STATS_SQL),
    ("timed_order_late_rows", jobs.TIMED_ORDER_LATE_ROWS_SQL),
    ("daily_message_count_trigger", jobs.DAILY_MESSAGE_COUNT_TRIGGER_SQL),
    ("daily_message_late_rows", jobs.DAILY_MESSAGE_LATE_ROWS_SQL),
    ("running_quantity_total", jobs.RUNNING_QUANTITY_TOTAL_SQL),
    ("running_quantity_by_category", jobs.RUNNING_QUANTITY_BY_CATEGORY_SQL),
    ("word_frequency_sum", jobs.WORD_FREQUENCY_SUM_SQL),
    ("word_frequency_over3", jobs.WORD_FREQUENCY_OVER3_SQL),
    ("word_frequency_equals2", jobs.WORD_FREQUENCY_EQUALS2_SQL),
    ("word_frequency_over3_changelog", jobs.WORD_FREQUENCY_OVER3_CHANGELOG_SQL),
    ("word_frequency_equals2_changelog", jobs.WORD_FREQUENCY_EQUALS2_CHANGELOG_SQL),
    ("product_order_filter_union", jobs.PRODUCT_ORDER_FILTER_UNION_SQL),
    ("release_first_bad_version", jobs.RELEASE_FIRST_BAD_VERSION_SQL),
    ("charge_band_rank", jobs.CHARGE_BAND_RANK_SQL),
    ("charge_band_position", jobs.CHARGE_BAND_POSITION_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_stream_jobs_match_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd_dir), duck_odd, sql)


@pytest.mark.parametrize("name,sql", SQL_CASES[:12], ids=[c[0] for c in SQL_CASES[:12]])
def test_stream_jobs_match_sql(spark, sf_dir, duck, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf_dir), duck, sql)


def test_sensor_parse_examples(spark):
    lines = ["9,3,x", "9", "9,x", "9,3 ", "9;3", " 9,3", "9,3,", "", "7,+4", "7,99999999999"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq bigint, line string")
    got = [(r.sensor_id, r["count"], r.rejected) for r in tl.parse_sensor_lines(df).orderBy("seq").collect()]
    assert got == [
        ("9", 3, False), (None, None, True), (None, None, True), (None, None, True), (None, None, True),
        (" 9", 3, False), ("9", 3, False), (None, None, True), ("7", 4, False), (None, None, True),
    ]


def _one_key(spark, values):
    return spark.createDataFrame([(i + 1, "k", v) for i, v in enumerate(values)], "seq bigint, key string, v int")


def test_count_windows_examples(spark):
    df = _one_key(spark, list(range(1, 13)))
    tumbling = [r.total for r in win.count_windows(df, ["key"], "seq", "v", 5, rows_per_bucket=4).orderBy("window_index").collect()]
    assert tumbling == [15, 40]
    sliding = [r.total for r in win.sliding_count_windows(df, ["key"], "seq", "v", 5, 3, rows_per_bucket=4).orderBy("firing").collect()]
    assert sliding == [6, 20, 35, 50]
    fired = win.count_triggered_running_sum(_one_key(spark, list(range(1, 11))), ["key"], "seq", "v", 4, rows_per_bucket=3)
    assert [r.running_sum for r in fired.orderBy("firing").collect()] == [10, 36]


def test_changelog_examples(spark):
    def words(rows):
        return spark.createDataFrame([(i + 1, w, f) for i, (w, f) in enumerate(rows)], "seq bigint, word string, frequency bigint")

    over3 = sum_changelog(words([("Hello", 1), ("World", 1), ("Hello", 4)]), ["word"], "seq", "frequency", lambda s: s > 3, "frequency")
    assert [(r.is_add, r.word, r.frequency) for r in over3.collect()] == [(True, "Hello", 5)]
    eq2 = sum_changelog(
        words([("Hello", 1), ("World", 2), ("Hello", 4), ("World", 1)]), ["word"], "seq", "frequency", lambda s: s == 2, "frequency"
    )
    assert [(r.is_add, r.word, r.frequency) for r in eq2.orderBy("change_seq", "is_add").collect()] == [
        (True, "World", 2), (False, "World", 2),
    ]


def test_changelog_replays_to_final_state(spark, odd_dir):
    log = jobs.word_frequency_over3_changelog(spark, odd_dir)
    final = {(r.word, r.frequency) for r in replay(log, ["word"], "frequency").collect()}
    assert final == {(r.word, r.frequency) for r in jobs.word_frequency_over3(spark, odd_dir).collect()}


@pytest.mark.parametrize("rows_per_bucket", [2, 100])
def test_band_searches(spark, rows_per_bucket):
    values = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 2.0]], "floor_price double")
    probes = spark.createDataFrame([(1, 0.0), (2, 3.0), (3, 9.0), (4, None), (5, 2.0), (6, 2.5)], "seq bigint, price double")
    rank = insertion_rank(probes, "price", values, "floor_price", "r", rows_per_bucket=rows_per_bucket)
    assert {r.seq: r.r for r in rank.collect()} == {1: 0, 2: 3, 3: 5, 4: None, 5: 1, 6: 3}
    pos = position_lookup(probes, "price", values, "floor_price", "p", rows_per_bucket=rows_per_bucket)
    assert {r.seq: r.p for r in pos.collect()} == {1: -1, 2: 3, 3: -1, 4: None, 5: 1, 6: -1}


def test_late_rows_example(spark):
    # One user, (second, money) arriving in this order; the 5 s window [0,5)
    # loses the two rows that arrive after the watermark passed its end.
    rows = [(1, 1, 10), (2, 4, 30), (3, 8, 20), (4, 2, 99), (5, 3, 1), (6, 30, 0)]
    df = spark.createDataFrame(
        [(s, f"o{s}", 1, m, sec * 1000) for s, sec, m in rows], "seq bigint, order_id string, user_id int, money int, create_time bigint"
    )
    wm = win.with_watermark_before(df, "create_time", "seq", 2000, rows_per_bucket=2)
    start = F.floor(F.col("create_time") / 5000) * 5000
    kept = wm.where(~F.coalesce(start + 5000 <= F.col("watermark_ms"), F.lit(False)))
    got = kept.groupBy((start / 1000).cast("int").alias("w")).agg(F.count("*").alias("n"), F.max("money").alias("hi"), F.min("money").alias("lo"))
    assert sorted(tuple(r) for r in got.collect()) == [(0, 2, 30, 10), (5, 1, 20, 20), (30, 1, 0, 0)]


def test_patient_export_law(spark, odd_dir):
    import json

    out = [json.loads(r.value) for r in jobs.patient_catalog_export(spark, odd_dir).collect()]
    assert len(out) == 5
    table = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/patient_records.parquet").select(*jobs.REGISTRY_COLUMNS).collect()]
    for o in out:
        assert set(o) == set(jobs.REGISTRY_COLUMNS)
        assert out.count(o) <= table.count(o)


def test_window_totals_bounds(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 4)
    df = spark.createDataFrame([("s", 3, t)], "sensor_id string, count int, arrived_at timestamp")
    got = win.window_totals(df, "arrived_at", ["sensor_id"], [F.sum("count").alias("n")], "10 seconds", "5 seconds").orderBy("window_start").collect()
    assert [(r.window_start.second, r.window_end.second) for r in got] == [(55, 5), (0, 10)]

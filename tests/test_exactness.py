"""Rows that are easily lost: late ones, odd ones and fractions of a cent."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.functions import jsonfields as jf
from ordertide.operators import sales
from ordertide.plans import topics
from ordertide.plans.changes import state_after_snapshot
from ordertide.sources.text_lines import parse_sensor_lines, reject_reason
from ordertide.streaming import io, jobs

SALE = "seq long, category string, price double, sold_at timestamp"


def _in_batches(spark, tmp_path, batches, schema, build):
    """The rows that a stream gives over one micro-batch after the other."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = build(io.folder_stream(spark, source, spark.read.parquet(source).schema))
        io.run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(table)), checkpoint)
    return table


def test_a_late_sale_of_a_later_batch_counts(spark, tmp_path):
    at = lambda minute: dt.datetime(2026, 11, 11, 3, minute)
    batches = [[(1, "a", 5.0, at(30))], [(2, "a", 6.0, at(50)), (1, "a", 5.0, at(30))], [(3, "a", 8.0, at(14))]]
    table = _in_batches(spark, tmp_path, batches, SALE, jobs.day_totals_stream)
    rows = io.read_latest(spark, table, ["day", "category"]).collect()
    assert [(r.total_price, r.sale_count) for r in rows] == [(19.0, 3)]


def test_the_newest_row_wins_whatever_batch_it_came_in(spark, tmp_path):
    write = io.latest_table_writer(str(tmp_path))
    for batch, seq in enumerate([2, 1]):
        write(spark.createDataFrame([("k", seq)], "k string, seq int"), batch)
    assert io.read_latest(spark, str(tmp_path), ["k"], newest="seq").first().seq == 2


def test_fractions_of_a_cent_add_up(spark):
    rows = spark.range(1000).select(
        F.col("id").alias("seq"), F.lit("a").alias("category"), F.lit(0.004).alias("price"), F.timestamp_seconds(F.lit(0)).alias("sold_at"))
    assert sales.category_day_totals(rows).first().total_price == pytest.approx(4.0)


def test_only_one_whole_json_value_is_valid(spark):
    texts = ['{"a":1}', ' {"a":[1,{"b":"}"}]} ', "{}{}", '{"a":1} x', "{},{}", "{}]", "{", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.coalesce(jf.is_object(F.col("t"), jf.parse_value(F.col("t"))), F.lit(False))).collect()
    assert [r[0] for r in rows] == [True, True, *[False] * 7]


def test_strict_reader_fails_whichever_columns_are_read(spark):
    rows = spark.createDataFrame([("t", 0, 1, dt.datetime(2026, 1, 1), bytearray(b'{"user_id":"x"}'))], "topic string, partition int, offset long, timestamp timestamp, value binary")
    with pytest.raises(Exception, match="malformed page-status record"):
        topics.page_status(rows, strict=True).count()


def test_sensor_lines_with_a_reason(spark):
    reasons = {"9,3": None, "9,+03": None, "9": "too_few_fields", "9,,": "too_few_fields", "": "too_few_fields", "9,3 ": "bad_count", "9,3\r": "bad_count",
               "9,3\n": "bad_count", "9,,4": "bad_count", "9,2147483648": "overflow", "9,-2147483648": None, "9,3,x": None}
    lines = parse_sensor_lines(spark.createDataFrame([(line,) for line in reasons], "line string")).withColumn("reason", reject_reason(F.col("line")))
    for row in lines.collect():
        assert (row.reason, row.rejected) == (reasons[row.line], reasons[row.line] is not None), row.line


def test_snapshot_then_changes(spark):
    from ordertide.sources import changefeed as cf

    snapshot = spark.createDataFrame([("kept", 5), ("gone", 5), ("new", 5)], "order_id string, cutover_seq long")
    types = {"status": "int", "is_tax_inclusive": "int", "is_delete": "int", "charge": "decimal(10,2)", "create_time": "timestamp", "accept_time": "timestamp"}
    snapshot = snapshot.select("*", *[F.lit(None).cast(types.get(f, "string")).alias(f) for f in cf.ORDER_FIELDS if f != "order_id"])
    change = lambda seq, op, before, after: (seq, "dbsrv.shop.general_order", f'{{"op":"{op}","before":{before},"after":{after}}}', dt.datetime(2026, 1, 1))
    image = lambda oid, status: f'{{"order_id":"{oid}","status":{status}}}'
    raw = spark.createDataFrame(
        [change(4, "d", image("kept", 1), "null"), change(6, "d", image("gone", 1), "null"), change(7, "u", "null", image("new", 3))],
        "seq long, topic string, value string, captured_at timestamp")
    rows = sorted((r.order_id, r.status, r.last_seq) for r in state_after_snapshot(snapshot, raw).collect())
    assert rows == [("kept", None, None), ("new", 3, 7)]

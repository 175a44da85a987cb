import os
import tempfile
import time

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordertide.operators import sales as sales_ops
from ordertide.plans import streams as batch
from ordertide.streaming import io
from ordertide.streaming import jobs as sj
from tests.oracle import assert_matches


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_jobs_equal_batch(spark, sf_dir):
    assert _rows(sj.category_day_totals_stream(spark, sf_dir)) == _rows(
        sales_ops.category_day_totals(spark.read.parquet(f"{sf_dir}/category_sales.parquet"))
    )
    assert _rows(sj.word_frequency_over3_stream(spark, sf_dir)) == _rows(batch.word_frequency_over3(spark, sf_dir))
    assert _rows(sj.sensor_count_window_totals_stream(spark, sf_dir)) == _rows(batch.sensor_count_window_totals(spark, sf_dir))


def test_daily_stream_matches_batch_in_one_micro_batch(spark, odd_dir):
    # In a single micro-batch the watermark stays at its start, so no message is
    # late and the stream equals the batch job over all messages kept.
    from ordertide.functions.times import utc_day_of_millis
    from ordertide.operators import windows as win

    got = _rows(sj.daily_message_count_trigger_stream(spark, odd_dir))
    messages = spark.read.parquet(f"{odd_dir}/daily_messages.parquet").select("seq", "daily", "message", "ts_ms").distinct()
    every = win.count_triggered_running_sum(
        messages.withColumn("day", utc_day_of_millis("ts_ms")), ["daily", "day"], "seq", "message", 4
    )
    assert got and got == _rows(every.select("daily", "day", "firing", "last_seq", "running_sum"))


def _chunks(src: str, folder: str, n: int, name: str):
    table = pq.read_table(src).sort_by("seq")
    step = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def test_sensor_windows_resume_after_stop(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    staged = os.path.join(root, "staged")
    os.makedirs(staged)
    paths = _chunks(f"{sf_dir}/sensor_lines.parquet", staged, 6, "sensor_lines")
    schema = spark.read.parquet(f"{sf_dir}/sensor_lines.parquet").schema
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def run():
        stream = sj.sensor_count_windows_stream(io.folder_stream(spark, landing, schema, max_files_per_trigger=1))
        writer = stream.writeStream.outputMode("append").format("parquet").option("path", out)
        io.run_until_caught_up(writer, ckpt)

    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run()
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run()  # resumes from the checkpoint: no run lost or repeated
    got = _rows(spark.read.schema(sj.SENSOR_WINDOW_SCHEMA).parquet(out))
    assert got == _rows(batch.sensor_count_window_totals(spark, sf_dir))


def test_totals_table_upserts_across_batches_and_restart(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = _chunks(f"{odd_dir}/category_sales.parquet", landing, 5, "category_sales")
    schema = spark.read.parquet(f"{odd_dir}/category_sales.parquet").schema
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    stream = sj.day_totals_stream(io.folder_stream(spark, landing, schema, max_files_per_trigger=2))
    writer = stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(table))
    io.run_until_caught_up(writer, ckpt)
    got = _rows(io.read_latest(spark, table, ["day", "category"]))
    want = _rows(sales_ops.category_day_totals(spark.read.parquet(f"{odd_dir}/category_sales.parquet")))
    assert got == want
    assert len(paths) == 5


def test_words_withdrawn_when_they_stop_qualifying(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    batches = [
        [(1, "a", 4), (2, "b", 1)],
        [(3, "a", -2), (4, "b", 5)],  # a drops to 2 and leaves; b reaches 6
    ]
    schema = "seq bigint, word string, frequency bigint"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).toPandas().to_parquet(os.path.join(landing, f"w-{i}.parquet"))
        t = time.time() - 100 + i
        os.utime(os.path.join(landing, f"w-{i}.parquet"), (t, t))
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    stream = sj.word_over3_stream(io.folder_stream(spark, landing, spark.createDataFrame([], schema).schema, 1))
    io.run_until_caught_up(stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(table)), ckpt)
    assert _rows(io.read_latest(spark, table, ["word"], live="qualifies")) == [("b", 6)]


def test_append_windows_in_one_micro_batch(spark, sf_dir, duck):
    # Read in one micro-batch, no row is late; append mode emits exactly the
    # windows that end at or before the final watermark (newest time - 2 s).
    got = _rows(sj.timed_order_window_stats_stream(spark, sf_dir))
    sql = """
      WITH t AS (SELECT *, (create_time // 5000) * 5000 AS ws FROM timed_orders)
      SELECT user_id, make_timestamp(ws * 1000), make_timestamp((ws + 5000) * 1000),
             COUNT(*), MAX(money), MIN(money)
      FROM t WHERE ws + 5000 <= (SELECT MAX(create_time) - 2000 FROM timed_orders)
      GROUP BY user_id, ws"""
    want = sorted(duck.execute(sql).fetchall())
    assert got == want


def test_stream_totals_match_sql(spark, odd_dir, duck_odd):
    from ordertide.plans import sales

    assert_matches(sj.category_day_totals_stream(spark, odd_dir), duck_odd, sales.CATEGORY_DAY_TOTALS_SQL)


def test_order_streams_across_micro_batches(spark, odd_dir):
    from ordertide.plans import changes

    landing = tempfile.mkdtemp(prefix="stream-test-")
    _chunks(f"{odd_dir}/order_changes.parquet", landing, 4, "order_changes")
    revenue = _rows(sj.running_revenue_stream(spark, landing, max_files_per_trigger=1))
    assert revenue == _rows(changes.order_topic_running_revenue(spark, odd_dir))
    state = _rows(sj.order_state_stream(spark, landing, max_files_per_trigger=1))
    assert state == _rows(changes.order_current_state_upsert(spark, odd_dir))


def test_changelog_stream_equals_batch(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="stream-test-")
    _chunks(f"{odd_dir}/word_counts.parquet", landing, 3, "word_counts")
    got = _rows(sj.word_frequency_over3_changelog_stream(spark, landing, max_files_per_trigger=1))
    assert got == _rows(batch.word_frequency_over3_changelog(spark, odd_dir))


def test_capture_topic_revenue_flow(spark, odd_dir):
    from ordertide.plans import changes
    from ordertide.streaming import flows

    root = tempfile.mkdtemp(prefix="flow-test-")
    landing, topic = os.path.join(root, "landing"), os.path.join(root, "topic")
    os.makedirs(landing)
    _chunks(f"{odd_dir}/order_changes.parquet", landing, 3, "order_changes")
    schema = spark.read.parquet(f"{odd_dir}/order_changes.parquet").schema
    published = flows.publish_order_changes(io.folder_stream(spark, landing, schema, 1))
    io.run_until_caught_up(
        published.writeStream.format("parquet").option("path", topic), os.path.join(root, "ckpt-publish")
    )
    records = spark.read.parquet(topic)
    assert _rows(records.select("seq", "key", "partition")) == _rows(
        changes.cdc_orders_to_topic(spark, odd_dir).select("seq", "key", "partition")
    )
    topic_schema = records.schema
    out = os.path.join(root, "revenue")
    # Topic files of one publishing micro-batch hold interleaved seq ranges, so
    # the consumer takes everything published so far in one micro-batch: a
    # running total over seq needs micro-batches that follow seq order.
    amounts = flows.revenue_amounts(io.folder_stream(spark, topic, topic_schema))
    io.run_until_caught_up(
        amounts.writeStream.foreachBatch(sj.running_revenue_writer(out)), os.path.join(root, "ckpt-revenue")
    )
    got = _rows(spark.read.parquet(f"{out}/table").select("seq", "running_revenue"))
    assert got == _rows(changes.order_topic_running_revenue(spark, odd_dir))


def test_top10_kept_current_across_micro_batches(spark, odd_dir):
    from ordertide.functions.times import parse_order_time
    from ordertide.plans import changes
    from ordertide.sources import changefeed as cf

    root = tempfile.mkdtemp(prefix="topk-test-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _chunks(f"{odd_dir}/order_changes.parquet", landing, 4, "order_changes")
    schema = spark.read.parquet(f"{odd_dir}/order_changes.parquet").schema
    raw = io.folder_stream(spark, landing, schema, 1)
    ch = cf.with_order_images(raw.where("value is not null").where(F.col("topic").endswith(".shop.general_order")))
    recs = ch.where(F.col("type").isin(*cf.CHANGE_TYPES)).select(
        "seq", F.col("after.order_id").alias("order_id"), parse_order_time(F.col("after.create_time")).alias("create_time")
    )
    writer = sj.top_k_writer(root, "create_time", 10, "seq", ["seq", "order_id", "create_time"])
    io.run_until_caught_up(recs.writeStream.foreachBatch(lambda b, i: writer(b.distinct(), i)), os.path.join(root, "ckpt"))
    got = _rows(sj.read_top_k(spark, root).select("rank", "seq", "order_id", "create_time"))
    assert got == _rows(changes.order_top10_newest(spark, odd_dir))


def test_orders_topic_stream_equals_batch(spark, odd_dir):
    from ordertide.plans import changes

    got = sj.cdc_orders_to_topic_stream(spark, odd_dir)
    want = changes.cdc_orders_to_topic(spark, odd_dir)
    assert _rows(got.select("seq", "key", "partition")) == _rows(want.select("seq", "key", "partition"))


def test_sensor_windows_from_landing_text_files(spark):
    from ordertide.sources import text_lines as tl

    landing = tempfile.mkdtemp(prefix="lines-test-")
    with open(os.path.join(landing, "part-0.txt"), "w") as f:
        f.write("9,3\n9,2\n4,x\n9,7,extra\n5,4\n")
    stream = sj.sensor_window_totals_stream(tl.read_lines_stream(spark, folder=landing))
    out = os.path.join(landing, "..", os.path.basename(landing) + "-out")
    writer = stream.writeStream.outputMode("update").foreachBatch(io.latest_table_writer(out))
    io.run_until_caught_up(writer, out + "-ckpt")
    totals = {}
    for r in spark.read.parquet(out).collect():
        totals[r.sensor_id] = totals.get(r.sensor_id, 0) + r.total_count
    assert totals == {"9": 12, "5": 4}
    rejects = sj.sensor_rejects_stream(tl.read_lines_stream(spark, folder=landing))
    rej_out = out + "-rejects"
    io.run_until_caught_up(rejects.writeStream.format("parquet").option("path", rej_out), rej_out + "-ckpt")
    assert [r.line for r in spark.read.parquet(rej_out).collect()] == ["4,x"]


def test_page_status_changelog_stream(spark):
    import json

    landing = tempfile.mkdtemp(prefix="pages-test-")
    values = ['{"user_id":1,"page_id":2,"status":"success"}', '{"user_id":3,"status":"fail"}', None]
    pdf = pd.DataFrame(
        {"topic": "page_status", "partition": 0, "offset": [0, 1, 2], "value": [v.encode() if v else None for v in values]}
    )
    pdf.to_parquet(os.path.join(landing, "records-0.parquet"))
    schema = "topic string, partition bigint, offset bigint, value binary"
    stream = sj.page_status_changelog_stream(io.folder_stream(spark, landing, spark.createDataFrame([], schema).schema))
    out = landing + "-out"
    io.run_until_caught_up(sj.page_status_topic_values(stream).writeStream.format("parquet").option("path", out), out + "-ckpt")
    assert [json.loads(r.value) for r in spark.read.parquet(out).collect()] == [{"user_id": 1, "page_id": 2, "status": "success"}]


def test_compacted_table_reads_the_same(spark):
    root = tempfile.mkdtemp(prefix="compact-test-")
    table = os.path.join(root, "table")
    write = io.latest_table_writer(table)
    schema = "k string, v bigint, live boolean"
    write(spark.createDataFrame([("a", 1, True), ("b", 2, True)], schema), 0)
    write(spark.createDataFrame([("a", 5, True)], schema), 1)
    assert io.compact_latest(spark, table, ["k"]) == 1
    write(spark.createDataFrame([("b", 7, False), ("c", 3, True)], schema), 2)
    assert _rows(io.read_latest(spark, table, ["k"], live="live")) == [("a", 5), ("c", 3)]
    assert io.compact_latest(spark, table, ["k"]) == 2
    assert _rows(io.read_latest(spark, table, ["k"], live="live")) == [("a", 5), ("c", 3)]


def test_equals2_changelog_stream_equals_batch(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="stream-test-")
    _chunks(f"{odd_dir}/word_counts.parquet", landing, 4, "word_counts")
    words = io.table_stream(spark, landing, "word_counts", max_files_per_trigger=1)
    stream = sj.sum_changelog_stream(words, "word", "frequency", 2, True, "frequency")
    out = landing + "-out"
    io.run_until_caught_up(stream.writeStream.format("parquet").option("path", out), out + "-ckpt")
    got = _rows(spark.read.schema(sj.CHANGELOG_SCHEMA).parquet(out))
    assert got == _rows(batch.word_frequency_equals2_changelog(spark, odd_dir))

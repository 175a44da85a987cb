from ordertide.operators import sales as sales_ops
from ordertide.plans import sql
from ordertide.plans import streams as jobs
from ordertide.plans.changes import current_orders, orders_after_cutover


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_sql_forms_equal_dataframe_forms(spark, odd_dir):
    assert _rows(sql.run_sql(spark, odd_dir, sql.PRODUCT_ORDER_FILTER_UNION_SPARK_SQL, ["product_orders"])) == _rows(
        jobs.product_order_filter_union(spark, odd_dir)
    )
    assert _rows(sql.run_sql(spark, odd_dir, sql.WORD_FREQUENCY_OVER3_SPARK_SQL, ["word_counts"])) == _rows(
        jobs.word_frequency_over3(spark, odd_dir)
    )
    day = sql.run_sql(spark, odd_dir, sql.CATEGORY_DAY_WINDOW_SPARK_SQL, ["category_sales"])
    assert _rows(day) == _rows(sales_ops.category_day_totals(spark.read.parquet(f"{odd_dir}/category_sales.parquet")))
    tumble = sql.run_sql(spark, odd_dir, sql.TIMED_ORDER_TUMBLE_SPARK_SQL, ["timed_orders"])
    assert tumble.count() > 0


def test_snapshot_cutover_equals_full_replay(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/order_changes.parquet")
    cut = sorted(r.seq for r in raw.select("seq").distinct().collect())[len(raw.select("seq").distinct().collect()) // 2]
    head = raw.where(raw.seq <= cut)
    snapshot = current_orders(head).drop("last_seq")
    # The snapshot carries typed values; the hand-over re-reads them as order fields.
    snapshot = snapshot.selectExpr(
        *[f"cast({c} as string) as {c}" if c not in ("charge", "create_time", "accept_time") else c for c in snapshot.columns]
    )
    snapshot = snapshot.selectExpr(
        "*", "cast(unix_millis(create_time) as string) as ct", "cast(unix_millis(accept_time) as string) as at"
    ).drop("create_time", "accept_time").withColumnRenamed("ct", "create_time").withColumnRenamed("at", "accept_time")
    got = orders_after_cutover(snapshot, raw, cut).drop("last_seq")
    want = current_orders(raw).drop("last_seq")
    assert _rows(got) == _rows(want)

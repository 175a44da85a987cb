from pyspark.sql import functions as F

from ordertide.jobs import JOBS
from ordertide.operators.prefix import with_order_buckets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_stay_in_the_jvm(spark, odd_dir):
    batch_jobs = {n: f for n, f in JOBS.items() if not n.endswith("_stream")}
    assert len(batch_jobs) >= 49
    for name, job in batch_jobs.items():
        plan = _plan(job(spark, odd_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_filters_and_columns_reach_the_scan(spark, odd_dir):
    plan = JOBS["cdc_table_filter"](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(topic,.shop.general_order)" in plan
    plan = JOBS["release_first_bad_version"](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "checked_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hot_key_spreads_over_buckets(spark, odd_dir):
    daily = spark.read.parquet(f"{odd_dir}/daily_messages.parquet").select("seq", "daily").distinct()
    hot = daily.groupBy("daily").count().orderBy(F.desc("count")).first()["daily"]
    buckets = with_order_buckets(daily, "seq", rows_per_bucket=100)
    spread = buckets.where(F.col("daily") == hot).select("_bucket").distinct().count()
    largest = buckets.groupBy("daily", "_bucket").count().agg(F.max("count")).first()[0]
    hot_rows = daily.where(F.col("daily") == hot).count()
    assert spread > 1 and largest < hot_rows

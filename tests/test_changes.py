import json

import pytest
from pyspark.sql import functions as F

from ordertide.functions.javahash import java_partition, java_string_hash
from ordertide.plans import changes as jobs
from ordertide.sources import changefeed as cf
from tests.javahash_ref import java_hash
from tests.javahash_ref import java_partition as py_partition
from tests.oracle import assert_matches

SQL_CASES = [
    ("order_change_dedup", jobs.ORDER_CHANGE_DEDUP_SQL),
    ("cdc_table_filter", jobs.CDC_TABLE_FILTER_SQL),
    ("cdc_drop_deletes", jobs.CDC_DROP_DELETES_SQL),
    ("cdc_order_after_image", jobs.CDC_ORDER_AFTER_IMAGE_SQL),
    ("cdc_record_key", jobs.CDC_RECORD_KEY_SQL),
    ("order_rows_to_database", jobs.ORDER_ROWS_TO_DATABASE_SQL),
    ("order_current_state_upsert", jobs.ORDER_CURRENT_STATE_UPSERT_SQL),
    ("order_top10_newest", jobs.ORDER_TOP10_NEWEST_SQL),
    ("order_topic_running_revenue", jobs.ORDER_TOPIC_RUNNING_REVENUE_SQL),
    ("order_topic_net_revenue", jobs.ORDER_TOPIC_NET_REVENUE_SQL),
    ("order_topic_sliding_customer_revenue", jobs.ORDER_TOPIC_SLIDING_CUSTOMER_REVENUE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_change_jobs_match_sql(spark, odd_dir, duck_odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd_dir), duck_odd, sql)


def _parsed(rows, cols):
    return sorted(
        (tuple(json.loads(r[c]) if c in cols else r[c] for c in r.keys()) for r in rows),
        key=lambda t: t[0],
    )


def test_envelope_images_match_as_json(spark, odd_dir, duck_odd):
    got = [r.asDict() for r in jobs.cdc_envelope_normalise(spark, odd_dir).collect()]
    cur = duck_odd.execute(jobs.CDC_ENVELOPE_NORMALISE_SQL)
    names = [d[0] for d in cur.description]
    want = [dict(zip(names, r)) for r in cur.fetchall()]
    assert _parsed(got, {"before", "after"}) == _parsed(want, {"before", "after"})


def test_topic_records_route_and_key(spark, odd_dir, duck_odd):
    rows = jobs.cdc_orders_to_topic(spark, odd_dir).collect()
    cur = duck_odd.execute(jobs.CDC_ENVELOPE_NORMALISE_SQL)
    names = [d[0] for d in cur.description]
    env = {r[0]: dict(zip(names, r)) for r in cur.fetchall()}
    assert rows
    for r in rows:
        e = env[r.seq]
        v = json.loads(r.value)
        assert (v["database"], v["tableName"], v["type"]) == ("shop", "general_order", e["type"])
        assert v["before"] == json.loads(e["before"]) and v["after"] == json.loads(e["after"])
        img = v["after"] if v["after"] else v["before"]
        assert r.key == img.get("order_id")
        assert r.partition == py_partition(img.get("scene"), 3)


def test_java_hash_known_values(spark):
    # Values with known Java hashes: ASCII scenes, empty text, a negative hash,
    # the smallest int, CJK text and a character outside the BMP.
    words = ["0", "1", "2", "3", "", "signup", "polygenelubricants", "男装", "\U0001F600", None]
    df = spark.createDataFrame([(w,) for w in words], "s string")
    got = df.select(java_string_hash("s").alias("h"), java_partition("s", 3).alias("p")).collect()
    assert [r.h for r in got] == [48, 49, 50, 51, 0, -902467304, -2147483648, 965230, 1772899, None]
    assert [r.p for r in got] == [0, 1, 2, 0, 0, 2, 2, 1, 1, None]
    assert [java_hash(w) for w in words[:-1]] == [r.h for r in got[:-1]]


def test_scene_routing_matches_python(spark, odd_dir):
    rows = jobs.scene_partition_routing(spark, odd_dir).collect()
    assert rows
    assert all(r.partition == py_partition(r.scene, 3) for r in rows)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, topic string, value string, captured_at timestamp")


def test_small_change_feed(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)

    def img(oid, charge, scene):
        return {"order_id": oid, "charge": charge, "scene": scene}

    recs = [
        (1, {"op": "r", "before": None, "after": img("a", 10.50, "0")}),
        (2, {"op": "c", "before": None, "after": img("b", 20.00, "1")}),
        (3, {"op": "u", "before": img("a", 10.50, "0"), "after": img("a", 12.00, "0")}),
        (4, {"op": "d", "before": img("b", 20.00, "1"), "after": None}),
    ]
    rows = [(s, "src.shop.general_order", json.dumps(v), t) for s, v in recs]
    rows.append((5, "src.shop.general_order", None, t))  # tombstone after the delete
    rows.append((2, "src.shop.general_order", json.dumps(recs[1][1]), t))  # redelivered copy
    raw = _changes(spark, rows)
    topic = jobs.orders_topic_records(raw).orderBy("seq").collect()
    assert [(r.seq, r.key, r.partition, json.loads(r.value)["type"]) for r in topic] == [
        (1, "a", 0, "read"), (2, "b", 1, "insert"), (3, "a", 0, "update"), (4, "b", 1, "delete"),
    ]
    assert json.loads(topic[3].value)["after"] == {}
    state = jobs.current_orders(raw).collect()
    assert [(r.order_id, float(r.charge), r.last_seq) for r in state] == [("a", 12.0, 3)]
    flat = raw.where("seq = 1").select(
        cf.flatten_envelope(F.lit('{"database":"shop","tableName":"orders","before":{},"after":{"order_id":"a"},"type":"insert"}')).alias("f"),
        cf.flatten_envelope(F.lit('{"type":"read"}')).alias("g"),
    ).first()
    assert flat.f == 'shop|{"order_id":"a"}|{}|insert|orders'
    assert flat.g == "null|null|null|read|null"

import json

import pytest

from ordertide.plans import changes
from ordertide.plans import topics as jobs
from ordertide.sources import topics as tp
from tests.oracle import assert_matches


def test_lenient_order_parse_matches_sql(spark, sf_dir, duck):
    assert_matches(jobs.order_message_lenient_parse(spark, sf_dir), duck, jobs.ORDER_MESSAGE_LENIENT_PARSE_SQL)


def test_lenient_order_parse_odd(spark, odd_dir, duck_odd):
    assert_matches(jobs.order_message_lenient_parse(spark, odd_dir), duck_odd, jobs.ORDER_MESSAGE_LENIENT_PARSE_SQL)


def test_page_success_lenient_matches_sql(spark, odd_dir, duck_odd):
    assert_matches(jobs.page_status_success_lenient(spark, odd_dir), duck_odd, jobs.PAGE_STATUS_SUCCESS_LENIENT_SQL)


def test_read_from_offsets_matches_sql(spark, odd_dir, duck_odd):
    assert_matches(jobs.topic_read_from_offsets(spark, odd_dir), duck_odd, jobs.ORDER_TOPIC_READ_FROM_OFFSETS_SQL)


def test_json_topic_values(spark, odd_dir, duck_odd):
    got = {(r.source_partition, r.source_offset): json.loads(r.value) for r in jobs.page_status_to_json_topic(spark, odd_dir).collect()}
    want = {(r[0], r[1]): json.loads(r[2]) for r in duck_odd.execute(jobs.PAGE_STATUS_TO_JSON_TOPIC_SQL).fetchall()}
    assert got == want
    assert all(set(v) == {"user_id", "page_id", "status"} for v in got.values())


def test_latest3_law(spark, odd_dir):
    got = jobs.order_topic_latest3(spark, odd_dir).collect()
    assert len(got) == 3
    parsed = tp.lenient_records(spark.read.parquet(f"{odd_dir}/order_messages.parquet"))
    third = parsed.orderBy(parsed.timestamp.desc()).limit(3).collect()[-1].timestamp
    assert parsed.where(parsed.timestamp > third).count() <= 3


def _records(spark, values):
    rows = [("t", 0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    return df.selectExpr("topic", "partition", "offset", "timestamp", "cast(value as binary) as value")


def test_page_status_lenient_and_strict(spark):
    values = [
        '{"user_id":1,"page_id":1,"status":"success"}',
        '{"user_id":2,"status":"fail"}',
        '{"user_id":"x","page_id":3,"status":"success"}',
        "junk",
        None,
    ]
    lenient = jobs.page_status(_records(spark, values), strict=False).orderBy("offset").collect()
    assert [(r.user_id, r.page_id, r.status) for r in lenient] == [
        (1, 1, "success"), (2, None, "fail"), (None, 3, "success"),
    ]
    ok = jobs.page_status(_records(spark, values[:2] + [' {"user_id":" 7 ","page_id":null}', None]), strict=True)
    assert [(r.user_id, r.page_id, r.status) for r in ok.orderBy("offset").collect()] == [
        (1, 1, "success"), (2, None, "fail"), (7, None, None),
    ]
    for bad in ['{"user_id":"x"}', "junk", "[1]", '{"status":5}', '{"page_id":1.5}', '{"user_id":99999999999999999999}']:
        with pytest.raises(Exception, match="malformed page-status record"):
            jobs.page_status(_records(spark, values[:1] + [bad]), strict=True).where("status = 'success'").collect()


def test_flat_order_conversions(spark):
    values = [
        '{"order_id":12,"treat_shop_id":" 34 ","status":"paid","charge":"n/a","customer_id":"c","scene":null}',
        '{"order_id":"2b1f-uuid","status":3,"charge":"12.50","is_delete":"0"}',
        '{"order_id":12',
        '"just text"',
    ]
    rows = jobs.flat_orders(_records(spark, values)).orderBy("offset").collect()
    assert [(r.order_id, r.treat_shop_id, r.status, r.charge, r.customer_id, r.scene, r.is_delete) for r in rows] == [
        (12, 34, None, None, "c", None, None),
        (None, None, 3, 12.5, None, None, "0"),
    ]


def test_strict_parse_succeeds_on_well_formed_records(spark, odd_dir, duck_odd):
    well_formed = """
      WITH r AS (SELECT "partition", "offset", decode(value) AS v FROM page_visits WHERE value IS NOT NULL)
      SELECT "partition", "offset",
             CAST(json_extract(v, '$.user_id') AS BIGINT) AS user_id,
             CAST(json_extract(v, '$.page_id') AS BIGINT) AS page_id,
             json_extract_string(v, '$.status') AS status
      FROM r
      WHERE json_valid(v) AND json_type(v) = 'OBJECT'
        AND coalesce(json_type(v, '$.user_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(v, '$.page_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(v, '$.status'), 'NULL') IN ('VARCHAR', 'NULL')"""
    want = duck_odd.execute(well_formed).fetchall()
    keys = spark.createDataFrame([(r[0], r[1]) for r in want], "partition int, offset bigint")
    records = spark.read.parquet(f"{odd_dir}/page_visits.parquet").join(keys, ["partition", "offset"])
    got = jobs.page_status(records, strict=True).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)


def test_seq_travels_in_a_record_header(spark, odd_dir):
    published = changes.cdc_orders_to_topic(spark, odd_dir)
    sent = tp.with_seq_header(published)
    assert sent.columns == ["key", "value", "partition", "headers"]
    assert sent.schema["headers"].dataType.simpleString() == "array<struct<key:string,value:binary>>"
    read = sent.select(tp.seq_header().alias("seq"), "key").collect()
    assert sorted(read) == sorted(published.select("seq", "key").collect())

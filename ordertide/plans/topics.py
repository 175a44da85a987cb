"""Jobs over JSON topics: the flat order topic and the page-status topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import jsonfields as jf
from ordertide.operators.topk import newest
from ordertide.sources import topics as tp
from ordertide.sources.tables import read_table

# Text fields of a flat order record, in record order.
ORDER_TEXT_FIELDS = [
    "customer_id", "association_contract", "scene", "is_delete", "field1", "partner_id",
    "channel_source",
]


def flat_orders(records: DataFrame) -> DataFrame:
    """Flat order records parsed leniently into typed rows; both order times are
    the record's broker timestamp."""
    df = tp.lenient_records(records)
    v = F.col("_v")
    return df.select(
        "partition",
        "offset",
        jf.integer(v, "order_id", "bigint").alias("order_id"),
        jf.integer(v, "treat_shop_id", "bigint").alias("treat_shop_id"),
        jf.text(v, "customer_id").alias("customer_id"),
        jf.integer(v, "status", "int").alias("status"),
        jf.integer(v, "is_tax_inclusive", "int").alias("is_tax_inclusive"),
        jf.floating(v, "charge").alias("charge"),
        F.col("timestamp").alias("createTime"),
        F.col("timestamp").alias("acceptTime"),
        *[jf.text(v, f).alias(f) for f in ORDER_TEXT_FIELDS[1:]],
    )


def order_message_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat order topic as typed rows, junk skipped and bad fields nulled."""
    return flat_orders(read_table(spark, data_dir, "order_messages"))


def order_topic_latest3(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` newest flat order records by broker timestamp."""
    recs = tp.lenient_records(read_table(spark, data_dir, "order_messages")).select(
        "partition",
        "offset",
        "timestamp",
        jf.integer(F.col("_v"), "order_id").alias("order_id"),
        jf.integer(F.col("_v"), "treat_shop_id").alias("treat_shop_id"),
    )
    return newest(recs, "timestamp", n, tie=("partition", "offset")).select("order_id", "treat_shop_id")


# Start time of the positioned read.
TOPIC_START_TIME = "2026-11-08 00:00:00+00:00"


def topic_read_from_offsets(spark: SparkSession, data_dir: str, start: str = TOPIC_START_TIME) -> DataFrame:
    """The order topic read from the first record at or after ``start`` in each
    partition."""
    recs = tp.records_from(read_table(spark, data_dir, "order_messages"), start)
    return recs.select("partition", "offset", "timestamp", tp.value_text().alias("value"))


def page_status(records: DataFrame, strict: bool) -> DataFrame:
    """Page-status records: ``user_id``, ``page_id`` (bigint) and ``status`` (text).

    Lenient: junk values are skipped and unconvertible fields are null.
    Strict: a null value is skipped and any other malformed value fails the
    job when the rows are computed."""
    df = tp.with_parsed_value(records).where(F.col("value").isNotNull())
    v = F.col("_v")
    user_id = jf.integer(v, "user_id")
    page_id = jf.integer(v, "page_id")
    status = jf.text(v, "status", only_text=True)
    if not strict:
        df = df.where(F.col("_is_object"))
        return df.select(
            "partition", "offset", user_id.alias("user_id"), page_id.alias("page_id"), status.alias("status")
        )
    ok = (
        F.col("_is_object")
        & jf.integer_ok(v, "user_id")
        & jf.integer_ok(v, "page_id")
        & jf.text_ok(v, "status")
    )
    checked = tp.fail_unless(df, ok, "malformed page-status record")
    return checked.select("partition", "offset", user_id.alias("user_id"), page_id.alias("page_id"), status.alias("status"))


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_visits")


def page_status_strict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked page-status topic as a typed table; fails on any malformed record."""
    return page_status(read_table(spark, data_dir, "page_results"), strict=True)


def page_status_success_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient page-status records whose status is exactly ``success``."""
    return page_status(_pages(spark, data_dir), strict=False).where(F.col("status") == "success")


def page_status_success_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly read successful page-status records as an insert-only changelog."""
    kept = page_status(read_table(spark, data_dir, "page_results"), strict=True).where(F.col("status") == "success")
    return kept.select("partition", "offset", F.lit(True).alias("is_add"), "user_id", "page_id", "status")


def page_status_to_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful page-status rows as JSON values for an output topic (no key,
    so the producer spreads them round-robin); nulls are written explicitly."""
    kept = page_status(_pages(spark, data_dir), strict=False).where(F.col("status") == "success")
    value = F.to_json(F.struct("user_id", "page_id", "status"), {"ignoreNullFields": "false"})
    return kept.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        value.alias("value"),
    )


def _json_int_sql(field: str, type_: str = "BIGINT") -> str:
    t = f"json_type(v, '$.{field}')"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.{field}') AS {type_}) "
        f"WHEN {t} = 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(v, '$.{field}')) AS {type_}) END"
    )


_LENIENT_CTE_SQL = """
WITH r AS (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM {table}),
ok AS (SELECT * FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT')
"""

PAGE_STATUS_SUCCESS_LENIENT_SQL = _LENIENT_CTE_SQL.format(table="page_visits") + f"""
SELECT "partition", "offset", user_id, page_id, status FROM (
  SELECT "partition", "offset", {_json_int_sql('user_id')} AS user_id, {_json_int_sql('page_id')} AS page_id,
         CASE WHEN json_type(v, '$.status') = 'VARCHAR' THEN json_extract_string(v, '$.status') END AS status
  FROM ok) WHERE status = 'success'
"""

ORDER_TOPIC_READ_FROM_OFFSETS_SQL = """
WITH s AS (SELECT "partition", MIN("offset") AS start FROM order_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-11-08 00:00:00+00' GROUP BY 1)
SELECT m."partition", m."offset", m."timestamp", decode(m.value) AS value
FROM order_messages m JOIN s ON m."partition" = s."partition" WHERE m."offset" >= s.start
"""


def _json_text_sql(field: str) -> str:
    return f"CASE WHEN json_type(v, '$.{field}') <> 'NULL' THEN json_extract_string(v, '$.{field}') END"


ORDER_MESSAGE_LENIENT_PARSE_SQL = _LENIENT_CTE_SQL.format(table="order_messages") + f"""
SELECT "partition", "offset", {_json_int_sql('order_id')} AS order_id,
       {_json_int_sql('treat_shop_id')} AS treat_shop_id, {_json_text_sql('customer_id')} AS customer_id,
       {_json_int_sql('status', 'INTEGER')} AS status,
       {_json_int_sql('is_tax_inclusive', 'INTEGER')} AS is_tax_inclusive,
       CASE WHEN json_type(v, '$.charge') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN CAST(json_extract(v, '$.charge') AS DOUBLE)
            WHEN json_type(v, '$.charge') = 'VARCHAR'
                 THEN TRY_CAST(trim(json_extract_string(v, '$.charge')) AS DOUBLE) END AS charge,
       "timestamp" AS createTime, "timestamp" AS acceptTime,
       {', '.join(f"{_json_text_sql(f)} AS {f}" for f in ORDER_TEXT_FIELDS[1:])}
FROM ok
"""

PAGE_STATUS_TO_JSON_TOPIC_SQL = f"""
SELECT "partition" AS source_partition, "offset" AS source_offset,
       json_object('user_id', user_id, 'page_id', page_id, 'status', status) AS value
FROM ({PAGE_STATUS_SUCCESS_LENIENT_SQL})
"""

"""Database change feeds: raw change records to envelopes and typed order rows.

A change record is JSON ``{"op", "ts_ms", "before", "after"}`` on a topic named
``server.database.table``.  ``op`` is ``r`` (snapshot read), ``c`` (insert),
``u`` (update) or ``d`` (delete); a delete is followed by a tombstone whose
value is null; redelivered records repeat the same ``seq`` (log position).

The normalised form is the five-field envelope
``{database, tableName, before, after, type}`` with missing images as ``{}``
and the operation spelled out (read, insert, update, delete).

Every function parses each record's JSON once; the image schema is the
caller's choice (raw JSON text for any table, typed fields for orders).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.times import parse_order_time
from ordertide.operators.copies import drop_copies

# Fields of a shop order row (the general_order table), in table order.
ORDER_FIELDS = [
    "order_id", "treat_shop_id", "customer_id", "status", "is_tax_inclusive", "charge",
    "create_time", "accept_time", "association_contract", "scene", "is_delete", "field1",
    "partner_id", "channel_source",
]
# Numbers and times are read as text and converted afterwards, so a quoted
# number or a text time never nulls a whole image; charge is read straight to an
# exact decimal.
ORDER_IMAGE_DDL = ", ".join(
    f"{f} decimal(10,2)" if f == "charge" else f"{f} string" for f in ORDER_FIELDS
)
RAW_CHANGE_DDL = "op string, ts_ms long, before string, after string"

# Fields of a partner account (the crm.partner_account table).
PARTNER_IMAGE_DDL = "partner_id string, display_name string, credit bigint"

ORDER_TABLE = "shop.general_order"
PARTNER_TABLE = "crm.partner_account"
CHANGE_TYPES = ("read", "insert", "update")


def unique_changes(raw: DataFrame) -> DataFrame:
    """One row per log position.  Copies of a record share ``seq`` and are
    identical, so any one of them stands for the record."""
    return drop_copies(raw)


def topic_database(topic="topic") -> Column:
    return F.split_part(F.col(topic), F.lit("."), F.lit(2))


def topic_table(topic="topic") -> Column:
    return F.split_part(F.col(topic), F.lit("."), F.lit(3))


def change_type(op: Column) -> Column:
    """Operation code to its name: r read, c insert, u update, d delete."""
    o = F.lower(op)
    return (
        F.when(o.isin("r", "read"), "read")
        .when(o.isin("c", "create", "insert"), "insert")
        .when(o.isin("u", "update"), "update")
        .when(o.isin("d", "delete"), "delete")
        .otherwise(o)
    )


def live_changes(raw: DataFrame, tables: Iterable[str] | None = None, drop_copies: bool = True) -> DataFrame:
    """Change records with a value (tombstones dropped), with ``database`` and
    ``table_name`` from the topic, optionally restricted to the listed
    ``database.table`` names (exact case).

    Copies are dropped on the raw records, before any JSON is parsed.  A stream
    passes ``drop_copies=False`` after dropping copies by ``seq``,
    since a plain ``DISTINCT`` on a stream would keep every record in state."""
    df = raw.select("seq", "topic", "value", "captured_at")
    if drop_copies:
        df = unique_changes(df)
    df = df.where(F.col("value").isNotNull())
    df = df.withColumn("database", topic_database()).withColumn("table_name", topic_table())
    if tables is not None:
        names = list(tables)
        if not names:
            return df.where(F.lit(False))
        # Implied by the exact test below, but simple enough for the Parquet
        # reader to skip row groups of other topics.
        hint = reduce(lambda a, b: a | b, [F.col("topic").contains(f".{n}") for n in names])
        df = df.where(hint & F.concat_ws(".", "database", "table_name").isin(names))
    return df


def with_raw_images(changes: DataFrame) -> DataFrame:
    """Parse ``value`` keeping each image as JSON object text (any table);
    a null or missing image becomes ``{}``."""
    j = F.from_json("value", RAW_CHANGE_DDL)
    return changes.withColumn("_j", j).select(
        *[c for c in changes.columns],
        change_type(F.col("_j.op")).alias("type"),
        F.coalesce(F.col("_j.before"), F.lit("{}")).alias("before"),
        F.coalesce(F.col("_j.after"), F.lit("{}")).alias("after"),
    )


def envelope_json(
    database="database", table_name="table_name", type_="type", before="before", after="after"
) -> Column:
    """The five-field envelope as JSON text, with the images spliced in as objects.

    The three text fields go through ``to_json`` (which escapes them); the
    images are already JSON object text and are inserted unchanged.
    """
    head = F.to_json(
        F.struct(
            F.col(database).alias("database"),
            F.col(table_name).alias("tableName"),
            F.col(type_).alias("type"),
        )
    )
    open_head = F.substr(head, F.lit(1), F.length(head) - 1)
    return F.concat(
        open_head, F.lit(',"before":'), F.col(before), F.lit(',"after":'), F.col(after), F.lit("}")
    )


def with_order_images(changes: DataFrame) -> DataFrame:
    """Parse ``value`` with typed order images ``before`` and ``after`` (structs,
    null when the image is null or missing) and add ``type`` and ``changed_at``,
    the time of the change in the database."""
    return with_images(changes, ORDER_IMAGE_DDL)


def with_images(changes: DataFrame, image_ddl: str) -> DataFrame:
    """The same for any table whose images have the fields of ``image_ddl``."""
    j = F.from_json("value", f"op string, ts_ms long, before struct<{image_ddl}>, after struct<{image_ddl}>")
    return changes.withColumn("_j", j).select(
        *[c for c in changes.columns],
        change_type(F.col("_j.op")).alias("type"),
        F.timestamp_millis("_j.ts_ms").alias("changed_at"),
        F.col("_j.before").alias("before"),
        F.col("_j.after").alias("after"),
    )


def image_present(image: str) -> Column:
    """True when an image has at least one non-null field (``{}`` and null are empty)."""
    c = F.col(image)
    any_field = F.greatest(*[c[f].isNotNull().cast("int") for f in ORDER_FIELDS]) == 1
    return c.isNotNull() & any_field


def keyed_image_field(field: str) -> Column:
    """A field of the after image, or of the before image when after is empty."""
    return F.when(image_present("after"), F.col("after")[field]).otherwise(F.col("before")[field])


def typed_order(image: str, fields: Iterable[str] = ORDER_FIELDS) -> list[Column]:
    """Typed columns of an order image: integers for codes, exact money,
    instants for the two times, text copied as it is."""
    c = F.col(image)
    out = []
    for f in fields:
        if f in ("status", "is_tax_inclusive", "is_delete"):
            out.append(F.trim(c[f]).try_cast("int").alias(f))
        elif f == "charge":
            out.append(c[f].alias(f))
        elif f in ("create_time", "accept_time"):
            out.append(parse_order_time(c[f]).alias(f))
        else:
            out.append(c[f].alias(f))
    return out


def order_changes(raw: DataFrame) -> DataFrame:
    """Live changes of the order table with typed images."""
    return with_order_images(live_changes(raw, [ORDER_TABLE]))


def flatten_envelope(envelope: Column) -> Column:
    """``database|after|before|type|tableName`` of an envelope's JSON text,
    with a missing field printed as ``null``."""
    parts = [
        F.coalesce(F.get_json_object(envelope, f"$.{k}"), F.lit("null"))
        for k in ("database", "after", "before", "type", "tableName")
    ]
    return F.concat_ws("|", *parts)


FLATTEN_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION flatten_envelope(envelope STRING)
RETURNS STRING
RETURN concat_ws('|',
  coalesce(get_json_object(envelope, '$.database'), 'null'),
  coalesce(get_json_object(envelope, '$.after'), 'null'),
  coalesce(get_json_object(envelope, '$.before'), 'null'),
  coalesce(get_json_object(envelope, '$.type'), 'null'),
  coalesce(get_json_object(envelope, '$.tableName'), 'null'))
"""


def register_flatten_function(spark) -> None:
    """Make ``flatten_envelope(text)`` callable from SQL in this session."""
    spark.sql(FLATTEN_FUNCTION_SQL)

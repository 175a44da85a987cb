import tempfile

from ordertide.sources import jdbc


def test_retried_batch_is_appended_once(spark, monkeypatch):
    appended = []
    # Stands in for the database append; no database is started in tests.
    monkeypatch.setattr(jdbc, "append_rows", lambda df, url, table, props: appended.append(df.count()))
    write = jdbc.idempotent_batch_writer("jdbc:none", "general_order", {}, tempfile.mkdtemp(prefix="jdbc-test-"))
    batch = spark.createDataFrame([("a",), ("b",)], "order_id string")
    write(batch, 0)
    write(batch, 0)  # the same micro-batch retried
    write(batch, 1)
    assert appended == [2, 2]

import datetime as dt
import uuid

from ordertide.sources import changefeed as cf
from ordertide.streaming import io, orders

from .test_order_log import CHANGES, change

HOUR = 3_600  # the helper's changes are one second apart by ``seq``


def test_an_alert_is_raised_once_and_closed_later(spark):
    order = lambda seq, name, status: change(seq, "u", after={"order_id": f'"{name}"', "status": status, "treat_shop_id": '"s"'})
    batches = [
        [order(0, "a", 3), order(5, "b", 3), order(HOUR, "b", 4)],
        [order(25 * HOUR, "c", 1)],  # a's day is over, though only c changed
        [order(26 * HOUR, "c", 1)],
        [order(27 * HOUR, "a", 3), order(28 * HOUR, "a", 4)],
    ]
    carried, found = spark.createDataFrame([], orders.WAITS), []
    for rows in batches:
        alerts, left = orders.watch_waits(cf.order_changes(spark.createDataFrame(rows, CHANGES)), carried)
        found.append([(r.order_id, r.paid_at.timestamp(), r.closed_at and r.closed_at.timestamp()) for r in alerts.collect()])
        carried = spark.createDataFrame(left.collect(), orders.WAITS)
    assert found == [[], [("a", 0, None)], [], [("a", 0, 28 * HOUR)]]


def test_the_newest_records_withdraw_older_ones(spark, tmp_path):
    start = dt.datetime(2026, 11, 8, tzinfo=dt.timezone.utc)
    row = lambda offset, minute, value: ("orders", 0, offset, start + dt.timedelta(minutes=minute), value)
    loads = [
        [row(i, i, b'{"order_id": %d}' % i) for i in range(4)] + [row(4, 99, b"junk"), row(5, 99, None)],
        [row(3, 3, b'{"order_id": 3}'), row(6, 50, b'{"order_id": " 6 "}'), row(7, 0, b'{"order_id": 7}')],
    ]
    run = uuid.uuid4().hex
    expected = [{1, 2, 3}, {2, 3, 6}]
    for rows, ids in zip(loads, expected):
        table = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
        table.coalesce(1).write.mode("append").parquet(f"{tmp_path}/order_messages.parquet")
        assert {r.order_id for r in orders.order_topic_latest3_stream(spark, str(tmp_path), run=run).collect()} == ids
    folder = orders.run_folder(spark, "order_topic_latest3_stream", run)
    changes = spark.read.parquet(f"{folder}/table/batch={io.last_batch(spark, f'{folder}/table')}")
    assert {(r.order_id, r.is_add) for r in changes.collect()} == {(1, False), (6, True)}


def test_a_note_that_moves_changes_both_orders(spark, tmp_path):
    order = lambda seq, name: change(seq, "c", after={"order_id": f'"{name}"', "partner_id": '"p"'})
    note = lambda seq, name, text: change(seq, "u", after={"note_id": 1, "order_id": f'"{name}"', "note": f'"{text}"'}, topic="dbsrv.shop.order_note")
    account = change(9, "c", after={"partner_id": '"p"', "display_name": '"Pat"', "credit": 1}, topic="dbsrv.crm.partner_account")
    gone = change(10, "d", before={"order_id": '"a"'})
    write = orders.view_writer(str(tmp_path))
    view = []
    for i, rows in enumerate([[order(1, "a"), order(2, "b"), note(3, "a", "x")], [note(4, "b", "y")], [account], [gone]]):
        write(spark.createDataFrame(rows, CHANGES), i)
        current = io.read_latest(spark, f"{tmp_path}/view", ["order_id"], live="live")
        view.append({r.order_id: (r.notes, r.display_name) for r in current.collect()})
    assert view == [{"a": (["x"], None), "b": ([], None)}, {"a": ([], None), "b": (["y"], None)}, {"a": ([], "Pat"), "b": (["y"], "Pat")}, {"b": (["y"], "Pat")}]

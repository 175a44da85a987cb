import random
import statistics

import pytest

from ordertide.operators.asof import as_of_join
from ordertide.operators.quantiles import group_medians
from ordertide.plans import changes, order_log

from .conftest import duck_for
from .oracle import assert_matches

JOBS = {
    order_log.order_history: order_log.ORDER_HISTORY_SQL,
    order_log.order_partner_as_of: order_log.ORDER_PARTNER_AS_OF_SQL,
    order_log.order_snapshot_reconcile: order_log.ORDER_SNAPSHOT_RECONCILE_SQL,
    order_log.shop_day_fulfilment: order_log.SHOP_DAY_FULFILMENT_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_match_their_statement(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), duck_for(path), JOBS[job])


def test_current_versions_are_the_live_orders(spark, sf_dir):
    current = order_log.order_history(spark, sf_dir).where("is_current").select("order_id", "seq")
    alive = changes.order_current_state_upsert(spark, sf_dir).select("order_id", "last_seq")
    assert sorted(current.collect()) == sorted(alive.collect())


def change(seq, op, before=None, after=None, topic="dbsrv.shop.general_order"):
    image = lambda fields: "null" if fields is None else "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"
    return (seq, topic, f'{{"op": "{op}", "ts_ms": {seq * 1000}, "before": {image(before)}, "after": {image(after)}}}', None)


CHANGES = "seq long, topic string, value string, captured_at timestamp"


def test_numbering_goes_on_after_a_delete(spark):
    order = {"order_id": '"o1"', "charge": "1.50"}
    log = [change(1, "c", after=order), change(2, "u", order, order), change(5, "d", order), change(9, "c", after=order), change(9, "c", after=order)]
    rows = sorted(order_log.order_versions(spark.createDataFrame(log, CHANGES)).collect())
    assert [(r.seq, r.version, r.is_current) for r in rows] == [(1, 1, False), (2, 2, False), (9, 3, True)]
    assert [r.valid_to and r.valid_to.timestamp() for r in rows] == [2, 5, None]


def test_partner_account_before_the_order(spark):
    account = lambda seq, op, name: change(seq, op, {"partner_id": '"p"'}, {"partner_id": '"p"', "display_name": f'"{name}"', "credit": 5} if op != "d" else None, "dbsrv.crm.partner_account")
    order = lambda seq, partner: change(seq, "c", after={"order_id": f'"{seq}"', "partner_id": partner})
    log = [order(1, '"p"'), account(2, "c", "old"), order(3, '"p"'), account(4, "u", "new"), order(5, '"p"'), account(6, "d", ""), order(7, '"p"'), order(8, "null")]
    rows = order_log.with_partner_account(spark.createDataFrame(log, CHANGES)).collect()
    assert {r.seq: r.display_name for r in rows} == {1: None, 3: "old", 5: "new", 7: None, 8: None}


def test_as_of_join_equals_brute_force_with_a_hot_key(spark):
    rng = random.Random(2)
    left = [(i, rng.choice(["hot", "hot", "a", "b", None])) for i in rng.sample(range(2000), 600)]
    right = [(i, rng.choice(["hot", "hot", "a", None]), i * 10) for i in rng.sample(range(2000), 300)]
    found = as_of_join(spark.createDataFrame(left, "at long, k string"), spark.createDataFrame(right, "at long, k string, v long"), "k", "at", ["v"], rows_per_bucket=40)
    newest = lambda at, k: max((r for r in right if r[1] == k and k is not None and r[0] < at), default=(None, None, None))[2]
    assert sorted((r.at, r.v) for r in found.collect()) == sorted((at, newest(at, k)) for at, k in left)


def test_group_medians_equal_the_plain_ones(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), rng.choice([None, 7, rng.randint(0, 999)])) for _ in range(800)] + [("one", 5), ("none", None)]
    found = group_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", rows_per_bucket=30)
    groups = {k: [v for g, v in rows if g == k and v is not None] for k, _ in rows}
    assert {r.k: r["median"] for r in found.collect()} == {k: statistics.median(v) for k, v in groups.items() if v}

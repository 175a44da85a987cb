import datetime as dt
import random

import pytest

from ordertide.plans import customers

from .conftest import duck_for
from .oracle import assert_matches

JOBS = {
    customers.customer_retention: customers.CUSTOMER_RETENTION_SQL,
    customers.page_sessions: customers.PAGE_SESSIONS_SQL,
    customers.product_affinity: customers.PRODUCT_AFFINITY_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_match_their_statement(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_matches(job(spark, path), duck_for(path), JOBS[job])


def test_a_pause_of_just_the_gap_continues_the_session(spark):
    start = dt.datetime(2026, 11, 8, 23, 50, tzinfo=dt.timezone.utc)
    minutes = [(0, 5), (30, 6), (60, None), (90.001, 7), (95, 7)]
    rows = [(1, page, start + dt.timedelta(minutes=m), 0, i) for i, (m, page) in enumerate(minutes)]
    found = sorted(customers.sessions(spark.createDataFrame(rows, "user_id long, page_id long, timestamp timestamp, partition int, offset long")).collect())
    assert [(r.visits, r.pages, r.entry_page, r.exit_page) for r in found] == [(3, 2, 5, None), (2, 1, 7, 7)]


def test_sessions_equal_a_plain_walk_with_a_hot_user(spark):
    rng = random.Random(4)
    start = dt.datetime(2026, 11, 8, tzinfo=dt.timezone.utc)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 1, 2]), start + dt.timedelta(minutes=rng.randrange(0, 6000, 5)), 0, i) for i in range(700)]
    expected, last = {}, {}
    for user, page, at, _, offset in sorted(rows, key=lambda r: (r[2], r[4])):
        if user not in last or at - last[user][1] > dt.timedelta(minutes=30):
            last[user] = (at, at)
        last[user] = (last[user][0], at)
        expected.setdefault((user, last[user][0].timestamp()), []).append(page)
    found = customers.sessions(spark.createDataFrame(rows, "user_id long, page_id long, timestamp timestamp, partition int, offset long"))
    assert {(r.user_id, r.session_start.timestamp()): (r.visits, r.entry_page, r.exit_page) for r in found.collect()} == {
        key: (len(pages), pages[0], pages[-1]) for key, pages in expected.items()}


def test_users_with_equal_baskets_all_count(spark):
    rows = [(user, product) for user in range(5) for product in ("a", "b", "b")] + [(9, "a"), (9, "c"), (9, None), (10, None)]
    found = customers.affinity(spark.createDataFrame(rows, "user_id long, product string"))
    assert {(r.product_a, r.product_b): (r.users_both, r.users_a, r.users_b) for r in found.collect()} == {("a", "b"): (5, 6, 5), ("a", "c"): (1, 6, 1)}

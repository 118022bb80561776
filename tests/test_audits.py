"""Audits of the ledger, the risk list and the velocity rule."""

import pytest

from helpers import at
from ordersieve.operators import risk as R
from ordersieve.operators.ledger import ledger_differences
from ordersieve.operators.velocity import velocity_backtest
from ordersieve.plans import jobs

ROW = "order_id string, user_id string, country_code string, product string, amount double, status string, timestamp timestamp"


def test_lost_and_changed_orders_are_found(spark):
    ledger = spark.createDataFrame([("a", "u", "CR", "p", 1.0, "APPROVED", at(0)), ("b", None, "CR", "p", 1.0, "APPROVED", at(0)),
                                    ("only-stored", "u", "CR", "p", 1.0, "APPROVED", at(0))], ROW)
    records = spark.createDataFrame([
        (1, "a", "u", "US", "p", 9.0, "BLOCKED", at(5)), (2, "a", "u", "CR", "p", 1.0, "APPROVED", at(0)),
        (3, "b", "u", "CR", "p", 2.0, "APPROVED", at(0)), (4, "c", "u", "CR", "p", 1.0, "APPROVED", at(0))],
        "msg_offset long, " + ROW)
    assert {tuple(r) for r in ((r[0], r[1], tuple(r[2]), r[3]) for r in ledger_differences(ledger, records).collect())} == {
        ("b", "different", ("user_id", "amount"), 3), ("c", "missing", (), 4)}


def test_an_upserted_ledger_needs_no_replay(spark, odd_dir):
    records = jobs.normalize_records(spark, odd_dir)
    assert ledger_differences(jobs.upsert_orders(spark, odd_dir), records).isEmpty()


def test_risk_periods_merge_repeats_and_count_their_orders(spark):
    seeded = spark.createDataFrame([("PA", True), ("US", False)], "country_code string, is_risk boolean")
    updates = spark.createDataFrame(
        [(1, at(10), "PA", True), (2, at(20), "PA", True), (3, at(20), "PA", False), (4, at(30), "ZZ", True)],
        "update_id long, posted_at timestamp, country_code string, is_risk boolean")
    orders = spark.createDataFrame(
        [("PA", at(0), 1.005), ("PA", at(19), 2.0), ("PA", at(20), 4.0), ("ZZ", at(29), 8.0), ("pa", at(0), 1.0)],
        "country_code string, ts timestamp, amount double")
    got = {(r.country_code, r.is_risk): (r.valid_from and r.valid_from.timestamp(), r.valid_to and r.valid_to.timestamp(),
                                         r.orders, r.amount)
           for r in R.risk_list_history(orders, seeded, updates).collect()}
    cut, late = at(20).timestamp(), at(30).timestamp()
    assert got == {("PA", True): (None, cut, 2, 3.01), ("PA", False): (cut, None, 1, 4.0),
                   ("US", False): (None, None, 0, 0.0), ("ZZ", True): (late, None, 0, 0.0)}


@pytest.mark.parametrize("window, limit", [(30, 2), (120, 5)])
def test_backtest_follows_the_rule(spark, window, limit):
    rows = [(i, f"u{i % 3}", at((i * i * 7) % 400), 0.1 * i) for i in range(90)]
    orders = spark.createDataFrame(rows, "request_id long, user_id string, ts timestamp, amount double")
    blocked = set()
    for user in {r[1] for r in rows}:
        start, count = None, 0
        for i, _, t, _ in sorted((r for r in rows if r[1] == user), key=lambda r: (r[2], r[0])):
            if start is None or (t - start).total_seconds() >= window:
                start, count = t, 1
            elif count < limit:
                count += 1
            else:
                blocked.add(i)
    row = velocity_backtest(orders, [window], [limit]).first()
    assert (row.approved, row.blocked) == (90 - len(blocked), len(blocked))
    assert row.blocked_users == len({rows[i][1] for i in blocked})
    assert row.blocked_amount == pytest.approx(sum(rows[i][3] for i in blocked), abs=0.006)


def test_backtest_without_orders(spark):
    orders = spark.createDataFrame([], "request_id long, user_id string, ts timestamp, amount double")
    assert tuple(velocity_backtest(orders, [60], [3]).first()) == (60, 3, 0, 0, 0, 0.0)

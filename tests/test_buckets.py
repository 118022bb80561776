"""The bucketed ledger and the report totals that follow it, against a ledger replayed day by day."""

import os
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import brute as B
import pytest
from helpers import at, rows_of
from ordersieve.operators import reports as RP
from ordersieve.plans import jobs
from ordersieve.streaming.buckets import BucketedLedger

ROW = "order_id string, user_id string, country_code string, product string, amount double, status string, reason string, timestamp timestamp"
RECORD = f"msg_offset long, day date, {ROW}"


def _figures(ledger):
    """The three reports of a ledger {key: (country, product, amount, status)}."""
    sums, counts = {}, {}
    for country, product, amount, status in ledger:
        counts[status] = counts.get(status, 0.0) + 1
        if status == "APPROVED" and amount is not None and abs(amount) < float("inf"):
            for group in (("analytics_by_country", country), ("analytics_by_product", product)):
                sums[group] = sums.get(group, Decimal(0)) + Decimal(repr(amount))
    cents = {k: float(v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, v in sums.items()}
    return cents | {("analytics_by_status", s): n for s, n in counts.items()}


def _by_day(stored, records):
    """Replay records (day, offset, order_id, row) over stored [(order_id, row)] and compare the reports of each day."""
    ledger, offsets, found = {}, {}, []
    for order_id, row in stored:
        ledger.setdefault(order_id, []).append(row)
    before = _figures(r for rows in ledger.values() for r in rows)
    for day in sorted({r[0] for r in records}):
        for _, offset, order_id, row in (r for r in records if r[0] == day):
            if offset > offsets.get(order_id, -1):
                offsets[order_id], ledger[order_id] = offset, [row]
        after = _figures(r for rows in ledger.values() for r in rows)
        found += [(day, *g, before.get(g), after.get(g)) for g in before.keys() | after.keys() if before.get(g) != after.get(g)]
        before = after
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_equal_daily_recomputation(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    stored = [(r.order_id, (r.country_code, r.product, r.amount, r.status)) for r in spark.read.parquet(f"{d}/order_ledger.parquet").collect()]
    records = []
    for r in spark.read.parquet(f"{d}/screened_feed.parquet").collect():
        problem, row = B.classify_record(r.value, r.published_at)
        if problem is None:
            records.append((r.published_at.date(), r.msg_offset, row["order_id"],
                            (row["country_code"], row["product"], row["amount"], row["status"])))
    got = jobs.report_changes(spark, d).collect()
    assert rows_of(got) == rows_of(_by_day(stored, records))
    assert got


def _store(spark, folder, rows):
    store = BucketedLedger(spark, str(folder), buckets=8)
    store.create(spark.createDataFrame(rows, ROW))
    return store


def _files(folder):
    return {os.path.join(p, f) for p, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_an_upsert_rewrites_only_the_buckets_it_changes(spark, tmp_path):
    rows = [(f"o{i}", "u", "CR" if i % 2 else None, "p", 0.1 * i, "APPROVED", None, at(i)) for i in range(200)]
    store = _store(spark, tmp_path, rows)
    first = store.latest()
    change = spark.createDataFrame([(5, date(2024, 1, 2), "o7", "u", "US", "p", 1e17, "APPROVED", "OK", at(0)),
                                    (4, date(2024, 1, 3), "o7", "u", "XX", "p", 9.0, "APPROVED", "OK", at(0))], RECORD)
    second = store.upsert(1, change)
    (old, kept), = ((f, b) for f, b in second["buckets"].items() if f in first["buckets"])
    assert len(kept) == len(first["buckets"][old]) - 1
    expected = [r for r in rows if r[0] != "o7"] + [("o7", "u", "US", "p", 1e17, "APPROVED", "OK", at(0))]
    assert rows_of(store.ledger().collect()) == rows_of(expected)
    assert rows_of(store.ledger(first).collect()) == rows_of(rows)
    latest = [r.order_id for r in store.reports()["recent_orders"].collect()]
    assert latest == [f"o{i}" for i in range(199, 189, -1)]
    # The same records again, as a repeated and as a new version, change neither files nor totals.
    before, changes = _files(tmp_path), store.changes().count()
    assert store.upsert(1, change) == second
    again = store.upsert(2, change)
    assert (_files(tmp_path), store.changes().count()) == (before, changes)
    assert again["buckets"] == second["buckets"]


def test_reports_from_totals_equal_reports_from_the_ledger(spark, tmp_path):
    store = _store(spark, tmp_path, [("a", "u", "CR", "p", 1e17, "APPROVED", None, at(0)), ("b", "u", "CR", "p", 0.3, "APPROVED", None, at(0)),
                                     ("c", "u", None, "q", float("nan"), None, None, at(0))])
    store.upsert(1, spark.createDataFrame([(1, date(2024, 1, 1), "a", "u", "CR", "p", -1e-9, "BLOCKED", "X", at(0)),
                                           (2, date(2024, 1, 1), "c", "u", None, "q", 2.5, "APPROVED", "OK", at(0))], RECORD))
    found, ledger = store.reports(), store.ledger()
    expected = {"analytics_by_country": RP.approved_revenue_by_country(ledger), "analytics_by_status": RP.orders_by_status(ledger),
                "analytics_by_product": RP.approved_revenue_by_product(ledger), "recent_orders": RP.recent_orders(ledger)}
    assert {k: rows_of(v.collect()) for k, v in found.items()} == {k: rows_of(v.collect()) for k, v in expected.items()}
    assert rows_of(found["analytics_by_country"].collect()) == rows_of([("CR", 0.3), (None, 2.5)])


def test_an_empty_ledger_and_a_stopped_upsert(spark, tmp_path):
    store = _store(spark, tmp_path, [])
    rows = spark.createDataFrame([(1, date(2024, 1, 1), "a", "u", "CR", "p", 1.0, "APPROVED", "OK", at(0))], RECORD)
    committed, store._commit = store._commit, lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        store.upsert(1, rows)
    store._commit = committed
    assert store.ledger().isEmpty() and store.changes().isEmpty()
    store.upsert(1, rows)
    assert store.ledger().count() == 1
    assert rows_of(store.changes().collect()) == rows_of(
        [(date(2024, 1, 1), s, n, None, 1.0) for s, n in (("analytics_by_country", "CR"), ("analytics_by_status", "APPROVED"),
                                                          ("analytics_by_product", "p"))])


def test_stored_rows_are_shuffled_once_by_an_upsert(spark, tmp_path, monkeypatch):
    rows = [(f"o{i % 150}", "u", "CR", "p", 1.0 * i, "APPROVED", None, at(i)) for i in range(200)]
    store = _store(spark, tmp_path, rows)
    plans, write = [], store._write_buckets

    def watched(rows, *where):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *where)

    monkeypatch.setattr(store, "_write_buckets", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as with more changed orders than fit a broadcast
    try:
        sent = [(i, date(2024, 1, 1 + i % 2), f"o{i}", "u", "US", "p", 2.0, "APPROVED", "OK", at(0)) for i in range(100)]
        store.upsert(1, spark.createDataFrame(sent, RECORD))
        store.upsert(2, spark.createDataFrame([(100, date(2024, 1, 3), "o7", "u", "PA", "p", 3.0, "APPROVED", "OK", at(0))], RECORD))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 2 and not any("Exchange" in plan or "Join" in plan for plan in plans)
    # Orders stored twice are replaced whole, and each replaced row leaves the totals once.
    expected = [r for r in rows if int(r[0][1:]) >= 100] + [r[2:] for r in sent if r[2] != "o7"] + [("o7", "u", "PA", "p", 3.0, "APPROVED", "OK", at(0))]
    assert rows_of(store.ledger().collect()) == rows_of(expected)
    revenue = {r.country_code: r.total_revenue for r in store.reports()["analytics_by_country"].collect()}
    assert revenue == {"CR": sum(r[4] for r in rows if int(r[0][1:]) >= 100), "US": 198.0, "PA": 3.0}

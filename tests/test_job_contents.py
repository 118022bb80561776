"""What the intake, screening and refresh jobs return, against row-by-row statements of the rules."""

import json
import math
from datetime import timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import brute as B
from helpers import at, rows_of
from ordersieve.operators import ledger as LG
from ordersieve.operators import reports as RP
from ordersieve.plans import jobs
from ordersieve.sources.streams import SCREENED_SCHEMA
from test_flow import _saved_states


def _rows(spark, folder, table):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}.parquet").collect()]


def _fields(obj, names):
    return tuple((obj or {}).get(n) if isinstance((obj or {}).get(n), str) else None for n in names)


def _revenue(pairs):
    totals = {}
    with localcontext(prec=700):
        for key, amount in pairs:
            if amount is not None and math.isfinite(amount):
                totals[key] = totals.get(key, Decimal(0)) + Decimal(repr(amount))
        return {k: float(v.quantize(Decimal("0.01"), ROUND_HALF_UP)) for k, v in totals.items()}


def _utc(t):
    return t if t is None or t.tzinfo else t.replace(tzinfo=timezone.utc)


def test_decoded_intake_messages(spark, sf001):
    names = ("order_id", "user_id", "country_code", "product")
    expected = {}
    for r in _rows(spark, sf001, "order_intake"):
        obj = B.strict_object(r["body"])
        expected[r["request_id"]] = (r["topic_partition"], r["msg_key"], obj is None, *_fields(obj, names),
                                     B.amount_of((obj or {}).get("amount")))
    got = {r.request_id: (r.topic_partition, r.msg_key, r.malformed, *(r[n] for n in names), r.amount)
           for r in jobs.decode_intake_stream(spark, sf001).collect()}
    assert got == expected


def test_decoded_screened_records(spark, sf001):
    names = ("order_id", "user_id", "country_code", "product", "status", "reason", "timestamp")
    expected = []
    for r in _rows(spark, sf001, "screened_feed"):
        obj = B.strict_object(r["value"])
        expected.append((r["msg_offset"], r["msg_partition"], obj is None, *_fields(obj, names),
                         B.amount_of((obj or {}).get("amount"))))
    got = [(r.msg_offset, r.msg_partition, r.malformed, *(r[n] for n in names[:-1]), r.timestamp_text, r.amount)
           for r in jobs.decode_screened_stream(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_receipts_and_enriched_orders(spark, sf001):
    accepted = B.validate(_rows(spark, sf001, "order_intake"))
    receipts = jobs.order_receipts(spark, sf001)
    assert sorted((r.request_id, r.status, r.order_id) for r in receipts.collect()) == sorted(
        (o["request_id"], "queued", o["order_id"]) for o in accepted)
    reasons = B.screen(accepted, B.seed([tuple(r.values()) for r in _rows(spark, sf001, "risk_flags")]))
    expected = [(o["request_id"], o["order_id"], o["user_id"], o["country_code"], o["product"], o["amount"],
                 "APPROVED" if reasons[o["request_id"]] == "OK" else "BLOCKED", reasons[o["request_id"]], o["ts"])
                for o in accepted]
    assert rows_of(jobs.enrich_orders(spark, sf001).collect()) == rows_of(expected)
    approved = _revenue((o["country_code"], o["amount"]) for o in accepted if reasons[o["request_id"]] == "OK")
    assert {r[0]: r[1] for r in jobs.approved_revenue_slice(spark, sf001).collect()} == approved


def test_counters_after_all_orders(spark, sf001):
    accepted = B.validate(_rows(spark, sf001, "order_intake"))
    risk = B.seed([tuple(r.values()) for r in _rows(spark, sf001, "risk_flags")])
    saved = _saved_states(spark, sf001)
    _, final = B.velocity([o for o in accepted if risk.get(o["country_code"]) is not True], saved=saved)
    got = {r.user_id: (B.to_us(_utc(r.anchor)), r["count"]) for r in jobs.velocity_state_after(spark, sf001).collect()}
    assert got == saved | final


def test_refreshed_snapshots_hold_the_reports(spark, sf001):
    found = {}
    for r in jobs.refresh_reports(spark, sf001).collect():
        found.setdefault(r.snapshot, []).append(json.loads(r.row))
    for name, job in (("analytics_by_country", jobs.approved_revenue_by_country), ("analytics_by_status", jobs.orders_by_status),
                      ("analytics_by_product", jobs.approved_revenue_by_product)):
        assert rows_of(r.values() for r in found.pop(name)) == rows_of(job(spark, sf001).collect())
    recent = jobs.recent_orders(spark, sf001).collect()
    assert {r["order_id"] for r in found.pop("recent_orders")} == {r.order_id for r in recent} and not found
    final = jobs.upsert_orders(spark, sf001).collect()
    assert {r[0]: r[1] for r in jobs.drain_and_refresh(spark, sf001).collect()} == _revenue(
        (r.country_code, r.amount) for r in final if r.status == "APPROVED")


def test_recent_orders_panel_labels_and_bands(spark):
    # Ledger rows made up for the test.
    rows = [("a", "u", "CR", "CPU", 99.99, "APPROVED", at(3)), ("b", "u", "ZZ", "CPU", 100.0, "BLOCKED", at(2)),
            ("c", "u", None, "CPU", 500.0, "odd", at(1)), ("d", "u", "CR", "CPU", 1.0, "APPROVED", None)]
    ledger = spark.createDataFrame(rows, "order_id string, user_id string, country_code string, product string, amount double, "
                                         "status string, timestamp timestamp")
    got = {r.order_id: r for r in RP.recent_orders_panel(ledger).collect()}
    assert set(got) == {"a", "b", "c"}
    assert "Costa Rica" in got["a"].country_label and got["b"].country_label == "ZZ" and got["c"].country_label is None
    assert got["c"].status_label == "odd" and got["a"].status_label != got["b"].status_label
    assert len({r.band for r in got.values()}) == 3


def test_numbers_in_text_fields_stay_as_written(spark):
    # Records made up for the test; the key also occurs inside another field and inside a text.
    values = ['{"order_id": 1.10, "user_id": 1e300, "product": -0, "country_code": 100000000000000000000}',
              '{"x": {"order_id": 5}, "order_id" : 7.0, "product": "\\"user_id\\": 3", "user_id": 3.50}']
    feed = spark.createDataFrame([(i, 0, None, at(0), v) for i, v in enumerate(values)], SCREENED_SCHEMA)
    got = {r.msg_offset: r for r in LG.normalize_records(feed).collect()}
    assert (got[0].order_id, got[0].user_id, got[0].product, got[0].country_code) == ("1.10", "1e300", "-0", "100000000000000000000")
    assert (got[1].order_id, got[1].user_id) == ("7.0", "3.50")

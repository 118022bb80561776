"""Outgoing messages and intake answers against row-by-row statements of the rules."""

import json
import math
from datetime import datetime, timezone

import brute as B
from ordersieve.plans import jobs


def _iso_to_us(text):
    return B.to_us(datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc))


def test_encode_records_round_trips_ledger_rows(spark, sf001):
    ledger = {r.order_id: r for r in jobs.scan_ledger(spark, sf001).collect()}
    encoded = jobs.encode_records(spark, sf001).collect()
    assert len(encoded) == len(ledger)
    for row in encoded:
        obj = json.loads(row.json)
        src = ledger[row.order_id]
        assert set(obj) == {"order_id", "user_id", "country_code", "product", "amount", "status", "timestamp"}
        for k in ("order_id", "user_id", "country_code", "product", "status"):
            assert obj[k] == src[k]
        a = src.amount
        assert obj["amount"] == (a if a is not None and math.isfinite(a) else None)
        if src.timestamp is None:
            assert obj["timestamp"] is None
        else:
            assert obj["timestamp"].endswith("Z") and _iso_to_us(obj["timestamp"]) == B.to_us(src.timestamp)


def test_accepted_messages_are_numbered_in_time_order_per_country(spark, sf001):
    intake = [r.asDict() for r in spark.read.parquet(f"{sf001}/order_intake.parquet").collect()]
    accepted = B.validate(intake)
    by_key = {}
    for o in accepted:
        by_key.setdefault(o["country_code"], []).append(o)
    expected = {}
    for key, rows in by_key.items():
        rows.sort(key=lambda o: (B.to_us(o["ts"]), o["request_id"]))
        for i, o in enumerate(rows, 1):
            expected[o["request_id"]] = (key, i)
    got = jobs.publish_accepted_orders(spark, sf001).collect()
    assert {r.seq: (r.key, r.position) for r in got} == expected
    for r in got[:200]:
        assert set(json.loads(r.value)) == {"order_id", "user_id", "country_code", "product", "amount"}


def test_intake_answers_every_message_once(spark, sf001):
    intake = [r.asDict() for r in spark.read.parquet(f"{sf001}/order_intake.parquet").collect()]
    got = {r.request_id: (r.outcome, r.order_id, r.errors) for r in jobs.intake_orders(spark, sf001).collect()}
    assert len(got) == len(intake)
    for r in intake:
        errs = B.order_errors(r["body"])
        obj = B.strict_object(r["body"])
        oid = obj.get("order_id") if obj is not None and isinstance(obj.get("order_id"), str) else None
        assert got[r["request_id"]] == ("rejected" if errs else "queued", oid, len(errs))


def test_as_of_lookup_matches_rules(spark, sf001):
    intake = [r.asDict() for r in spark.read.parquet(f"{sf001}/order_intake.parquet").collect()]
    flags = [tuple(r) for r in spark.read.parquet(f"{sf001}/risk_flags.parquet").collect()]
    seeded = B.seed(flags)
    ups = sorted((B.to_us(r.posted_at), r.update_id, r.country_code, r.is_risk)
                 for r in jobs.validate_risk_updates(spark, sf001).collect())
    got = {r.request_id: (r.is_risk, r.update_id) for r in jobs.risk_lookup_as_of(spark, sf001).collect()}
    for o in B.validate(intake):
        t = B.to_us(o["ts"])
        deciding = [u for u in ups if u[2] == o["country_code"] and u[0] <= t]
        if deciding:
            exp = (deciding[-1][3], deciding[-1][1])
        else:
            exp = (seeded.get(o["country_code"]) is True, None)
        assert got[o["request_id"]] == exp


def test_rejection_and_screening_summaries(spark, sf001):
    from collections import Counter

    intake = [r.asDict() for r in spark.read.parquet(f"{sf001}/order_intake.parquet").collect()]
    exp = Counter()
    for r in intake:
        for loc, t in B.order_errors(r["body"]):
            exp[(r["created_at"].date(), loc[-1], t)] += 1
    got = {(r.day, r.field, r.type): r.rejections for r in jobs.rejection_summary(spark, sf001).collect()}
    assert got == dict(exp)
    flags = [tuple(r) for r in spark.read.parquet(f"{sf001}/risk_flags.parquet").collect()]
    accepted = B.validate(intake)
    reasons = B.screen(accepted, B.seed(flags))
    counts = Counter((o["ts"].date(), reasons[o["request_id"]]) for o in accepted)
    got = {(r.day, r.reason): r.orders for r in jobs.screening_summary(spark, sf001).collect()}
    assert got == dict(counts)


def test_screened_messages_carry_the_verdict(spark, sf001):
    screened = {r.request_id: r for r in jobs.screen_orders(spark, sf001).collect()}
    msgs = jobs.publish_screened(spark, sf001).collect()
    assert len(msgs) == len(screened) == len({m.request_id for m in msgs})
    for m in msgs[:500]:
        src = screened[m.request_id]
        obj = json.loads(m.value)
        assert m.key == src.country_code
        assert (obj["order_id"], obj["status"], obj["reason"], obj["amount"]) == (
            src.order_id, src.status, src.reason, src.amount)
        assert _iso_to_us(obj["timestamp"]) == B.to_us(src.ts)

"""The whole order flow against the rules applied row by row."""

import json
import math
from decimal import ROUND_HALF_UP, Decimal

import brute as B
from ordersieve.plans import jobs


def _saved_states(spark, d):
    saved = {}
    for r in spark.read.parquet(f"{d}/velocity_state.parquet").collect():
        try:
            v = json.loads(r.state)
        except (TypeError, ValueError):
            continue
        if (isinstance(v, list) and len(v) == 2 and isinstance(v[0], int) and not isinstance(v[0], bool)
                and B.is_num(v[1])):
            anchor = int((Decimal(repr(v[1])) * 1_000_000).quantize(Decimal(1), ROUND_HALF_UP))
            saved[r.user_id] = (anchor, v[0])
    return saved


def test_order_flow_matches_rules(spark, sf001):
    d = sf001
    intake = [r.asDict() for r in spark.read.parquet(f"{d}/order_intake.parquet").collect()]
    seeded = B.seed([tuple(r) for r in spark.read.parquet(f"{d}/risk_flags.parquet").collect()])
    ups = sorted((B.to_us(r.posted_at), r.update_id, r.country_code, r.is_risk)
                 for r in jobs.validate_risk_updates(spark, d).collect())
    accepted = B.validate(intake)
    reasons, rest = {}, []
    for o in accepted:
        t = B.to_us(o["ts"])
        deciding = [u for u in ups if u[2] == o["country_code"] and u[0] <= t]
        risky = deciding[-1][3] if deciding else seeded.get(o["country_code"]) is True
        if risky:
            reasons[o["request_id"]] = "RISK_COUNTRY"
        else:
            rest.append(o)
    verdicts, _ = B.velocity(rest, saved=_saved_states(spark, d), order="arrival")
    for rid, (_, v) in verdicts.items():
        reasons[rid] = v
    expected = {r.order_id: (r.status, None, r.amount) for r in spark.read.parquet(f"{d}/order_ledger.parquet").collect()}
    for o in sorted(accepted, key=lambda o: o["request_id"]):
        reason = reasons[o["request_id"]]
        expected[o["order_id"]] = ("APPROVED" if reason == "OK" else "BLOCKED", reason, o["amount"])
    got = {r.order_id: (r.status, r.reason, r.amount) for r in jobs.order_flow(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (status, reason, amount) in expected.items():
        g = got[k]
        assert g[0] == status and g[1] == reason
        assert (g[2] is None and amount is None) or g[2] == amount or (math.isnan(g[2]) and math.isnan(amount))

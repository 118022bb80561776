"""Follow-up work on screened orders: histories, lockouts, lost sales and corrected verdicts."""

import json
from decimal import ROUND_HALF_UP, Decimal, localcontext

import brute as B
import pytest
from helpers import at, body, rows_of
from ordersieve.operators import ledger as LG
from ordersieve.operators import risk as R
from ordersieve.operators import validation as V
from ordersieve.operators.customers import customer_lockouts, lost_orders
from ordersieve.plans import jobs
from ordersieve.sources import tables as TB

FIELDS = ("user_id", "country_code", "product", "amount", "status", "reason", "timestamp")


def _table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_order_history_replays_the_records(spark, sf001):
    states = {r.order_id: [(None, None, tuple(r[f] for f in FIELDS))] for r in
              LG.base_rows(TB.stored_ledger(spark, sf001)).collect()}
    records = {}
    for r in _table(spark, sf001, "screened_feed"):
        problem, row = B.classify_record(r["value"], r["published_at"])
        if problem is None:
            row["timestamp"] = row["timestamp"].replace(tzinfo=None)
            records[r["msg_offset"]] = (r["published_at"], row)
    for offset, (published, row) in sorted(records.items()):
        known = states.setdefault(row["order_id"], [])
        values = tuple(row[f] for f in FIELDS)
        if not known or known[-1][2] != values:
            known.append((offset, published, values))
    expected = [(order, n, *values, offset, since, known[n][1] if n < len(known) else None)
                for order, known in states.items() for n, (offset, since, values) in enumerate(known, 1)]
    got = jobs.order_history(spark, sf001)
    assert rows_of(got.collect()) == rows_of(expected)
    last = got.where("valid_to IS NULL").select("order_id", *FIELDS)
    assert rows_of(last.collect()) == rows_of(jobs.upsert_orders(spark, sf001).select("order_id", *FIELDS).collect())


def test_order_history_with_repeated_keys(spark, odd_dir):
    got = jobs.order_history(spark, odd_dir)
    assert got.groupBy("order_id", "state").count().where("order_id IS NOT NULL AND count > 1").isEmpty()
    assert not got.isEmpty()


def _lockouts(rows):
    """Runs of blocked orders, read one user after the other."""
    users = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        users.setdefault(r["user_id"], []).append(r)
    for user, mine in users.items():
        run = []
        for r in [*mine, None]:
            if r is not None and r["status"] == "BLOCKED":
                run.append(r)
                continue
            if run:
                last = {o["order_id"]: Decimal(repr(o["amount"])) for o in run}
                with localcontext(prec=700):
                    worth = float(sum(last.values()).quantize(Decimal("0.01"), ROUND_HALF_UP))
                yield (user, run[0]["request_id"], run[0]["ts"], len(run), len(last), worth,
                       sorted({o["reason"] for o in run}), r and r["ts"])
            run = []


def test_lockouts(spark, sf001):
    screened = [r.asDict() for r in jobs.screen_orders(spark, sf001).collect()]
    got = jobs.customer_lockouts(spark, sf001).collect()
    assert rows_of(got) == rows_of(_lockouts(screened))
    assert sum(r.messages for r in got) == sum(r["status"] == "BLOCKED" for r in screened)


def test_lockouts_of_one_busy_user(spark):
    rows = [(i, f"o{i % 50}", "" if i % 3 else "u", 0.005 * i, at(i // 2), "BLOCKED" if i * i % 7 < 4 else "APPROVED", f"R{i % 2}")
            for i in range(400)]
    schema = "request_id long, order_id string, user_id string, amount double, ts timestamp, status string, reason string"
    orders = spark.createDataFrame(rows, schema)
    expected = _lockouts([r.asDict() for r in orders.collect()])
    assert rows_of(customer_lockouts(orders).collect()) == rows_of(expected)
    assert customer_lockouts(orders.where("false")).isEmpty()


def _lost(messages):
    decoded = [(m, B.strict_object(m["body"]) or {}, B.order_errors(m["body"])) for m in messages]
    accepted = {o["order_id"] for _, o, errors in decoded if not errors}
    refused = {}
    for m, o, errors in sorted(decoded, key=lambda d: d[0]["request_id"]):
        if errors and isinstance(o.get("order_id"), str) and o["order_id"] not in accepted:
            refused.setdefault(o["order_id"], []).append((m, o, errors))
    for order, sent in refused.items():
        times = [m["created_at"] for m, _, _ in sent]
        m, o, errors = sent[-1]
        user = o.get("user_id")
        user = user if isinstance(user, str) else json.dumps(user) if B.is_num(user) else None
        yield order, user, len(sent), min(times), max(times), m["request_id"], sorted(f"{loc[-1]}:{kind}" for loc, kind in errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_orders(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = jobs.lost_orders(spark, d).collect()
    assert got and rows_of(got) == rows_of(_lost(_table(spark, d, "order_intake")))


def test_an_order_is_not_lost_if_any_message_got_in(spark):
    # Made-up messages: "a" got in once, "" never did.
    good = dict(user_id="u", country_code="CR", product="p", amount=1)
    bodies = [body(order_id="a", **good), body(order_id="a"), body(order_id="", **good | {"user_id": 1.5, "amount": 0}), "{", None]
    rows = spark.createDataFrame([(i, at(i), b) for i, b in enumerate(bodies)], "request_id long, created_at timestamp, body string")
    row, = lost_orders(V.decode_orders(rows)).collect()
    assert (row.order_id, row.user_id, row.messages, row.last_request_id) == ("", "1.5", 1, 2)
    assert row.problems == ["amount:greater_than", "user_id:string_type"]


def test_corrections_for_late_orders(spark, sf001, tmp_path):
    accepted = V.validate_orders(TB.order_intake(spark, sf001, "bot_intake"))
    flagged = R.risk_lookup_as_of(accepted, R.seed_risk_countries(TB.risk_flags(spark, sf001)),
                                  V.validate_risk_updates(TB.risk_updates(spark, sf001)))
    orders = [r.asDict() for r in flagged.where("NOT is_risk").collect()]
    saved = {r.user_id: (r.s_anchor_us, r.s_count) for r in
             jobs.VE.parse_saved_state(TB.velocity_state(spark, sf001, "bot_state")).collect()}
    live, settled = (B.velocity(orders, saved=saved, order=order)[0] for order in ("arrival", "time"))
    expected = [(o["request_id"], o["order_id"], o["user_id"], o["country_code"], o["product"], o["amount"], o["ts"],
                 live[o["request_id"]][1], settled[o["request_id"]][1]) for o in orders
                if live[o["request_id"]][1] != settled[o["request_id"]][1]]
    topic = str(tmp_path / "topic")
    got = jobs.late_order_corrections(spark, sf001, topic).collect()
    assert got and rows_of(got) == rows_of(expected)
    sent = {r.request_id: (r.key, json.loads(r.value)["reason"]) for r in spark.read.parquet(topic).collect()}
    assert sent == {r.request_id: (r.country_code, r.settled_reason) for r in got}

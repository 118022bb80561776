"""Order and risk-request validation: one changed field per made-up message, and the full tables."""

import json

import pytest

import brute as B
from helpers import at
from ordersieve.operators import validation as V

GOOD = {"order_id": "o1", "user_id": "u1", "country_code": "CR", "product": "Laptop", "amount": 12.5}


def _with(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


# Made-up message bodies, each changing one thing in a valid order.
BODIES = [
    json.dumps(GOOD),
    json.dumps(GOOD)[:-7],                                 # truncated
    _with(order_id=KeyError),
    _with(order_id=None),
    _with(user_id=7),
    _with(product=KeyError),
    _with(product=None),
    _with(product=""),
    _with(country_code="CRI"),
    _with(country_code="C"),
    _with(country_code="pa"),
    _with(country_code="ÇR"),
    _with(amount=0),
    _with(amount=-5),
    _with(amount="12.5"),
    _with(amount="abc"),
    _with(amount=None),
    _with(amount="Infinity"),
    _with(amount="-infinity"),
    _with(amount="NaN"),
    _with(amount=KeyError),
    _with(amount=True),
    _with(amount=1e300),
    json.dumps(GOOD)[:-1] + ', "coupon": "X"}',              # extra key
    '{"order_id": "a", "order_id": "b", "user_id": "u", "country_code": "CR", "product": "p", "amount": 1}',
    '{"order_id": "a", "user_id": "u", "country_code": "CR", "product": "p", "amount": NaN}',
    '{"order_id": "a", "user_id": "u", "country_code": "CR", "product": "p", "amount": 1e400}',
    '[1, 2]',
    '"text"',
    '{"order_id": "a", "user_id": "u", "country_code": "CR", "product": "p", "amount": 1}x',
    '  {"order_id": "a", "user_id": "u", "country_code": "CR", "product": "p", "amount": 2}  ',
    "",
    json.dumps(GOOD) + "}",                                 # stray closing brace
    json.dumps(GOOD) + " " + json.dumps(GOOD),              # two objects
    json.dumps(GOOD)[:-1] + ', "note": "a } b ] {"}',        # brackets inside a string
    json.dumps(GOOD)[:-1] + ', "extra": {"k": [1, {"j": 2}]}}',  # nested extra key
    json.dumps(GOOD) + "," + json.dumps(GOOD),              # two objects joined by a comma
    json.dumps(GOOD)[:-1] + ', "items": [{"a": 1}, {"b": [2, {"c": 3}]}]}',  # array of objects
]


@pytest.fixture(scope="module")
def intake(spark):
    rows = [(i, at(i), 0, "CR", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "request_id long, created_at timestamp, topic_partition int, "
                                       "msg_key string, body string")


def test_made_up_bodies_accept_and_reject_like_the_rules(intake):
    got = {r.request_id: (r.amount, r.country_code) for r in V.validate_orders(intake).collect()}
    rows = [{"request_id": i, "created_at": at(i), "body": b} for i, b in enumerate(BODIES)]
    expected = {o["request_id"]: (o["amount"], o["country_code"]) for o in B.validate(rows)}
    assert got == expected
    assert 14 in got and got[14][0] == 12.5          # amount as decimal text
    assert 17 not in got and 25 not in got           # Infinity text, NaN token
    assert 24 not in got and 29 not in got           # repeated key, trailing text


def test_rejection_rows_name_each_failing_field(intake):
    got = {(r.request_id, tuple(r.loc)): r.type for r in V.order_rejections(intake).collect()}
    expected = {}
    for i, b in enumerate(BODIES):
        for loc, t in B.order_errors(b):
            expected[(i, loc)] = t
    assert got == expected
    assert got[(3, ("body", "order_id"))] == "string_type"
    assert got[(8, ("body", "country_code"))] == "string_too_long"
    assert got[(15, ("body", "amount"))] == "float_parsing"
    assert got[(20, ("body", "amount"))] == "missing"
    assert got[(1, ("body",))] == "json_invalid"


def test_strict_amount_rejects_text(intake):
    strict = {r.request_id for r in V.validate_orders(intake, strict=True).collect()}
    lenient = {r.request_id for r in V.validate_orders(intake).collect()}
    assert strict < lenient and 14 not in strict


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_tables_match_rules(spark, data_root, which):
    d = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{d}/order_intake.parquet")
    rows = [r.asDict() for r in raw.collect()]
    expected = {o["request_id"] for o in B.validate(rows)}
    assert {r.request_id for r in V.validate_orders(raw).collect()} == expected
    rej = {(r.request_id, tuple(r.loc)): r.type for r in V.order_rejections(raw).collect()}
    exp_rej = {(r["request_id"], loc): t for r in rows for loc, t in B.order_errors(r["body"])}
    assert rej == exp_rej


def test_risk_requests(spark):
    # Made-up change requests.
    bodies = ['{"country_code": "US", "is_risk": true}', '{"country_code": "CL", "is_risk": "false"}',
              '{"country_code": "CO", "is_risk": 0}', '{"country_code": "PE", "is_risk": "Yes"}',
              '{"country_code": "HN", "is_risk": "maybe"}', '{"country_code": "MX", "is_risk": null}',
              '{"country_code": "VE"}', '{"country_code": "GTI", "is_risk": false}',
              '{"country_code": "gt", "is_risk": "on"}', '{"country_code": "NI",',
              '{"country_code": "CO", "is_risk": 2}', '{"country_code": "CO", "is_risk": true, "note": "x"}']
    df = spark.createDataFrame([(i, at(i), b) for i, b in enumerate(bodies)],
                               "update_id long, posted_at timestamp, body string")
    got = {r.update_id: (r.country_code, r.is_risk) for r in V.validate_risk_updates(df).collect()}
    assert got == {0: ("US", True), 1: ("CL", False), 2: ("CO", False), 3: ("PE", True), 8: ("gt", True),
                   11: ("CO", True)}


def _random_body(rnd):
    """A made-up order body: random field types, then maybe one corruption."""
    values = ["o1", "", "ÇR", "CR", "pa", "CRI", " C", "マウス", 7, -1, 0, 12.5, 1e300, True, None, [1], {"k": 1},
              "12.5", "abc", "Infinity", "-inf", "NaN", " 3", "1e3", ".5", "5."]
    fields = ["order_id", "user_id", "country_code", "product", "amount", "note"]
    good = {"order_id": ["o1", "", "ORD-7"], "user_id": ["u1", "ü"], "country_code": ["CR", "pa", "ÇR", "zz"],
            "product": ["Laptop", "", "マウス", "Keyboard "], "amount": [12.5, 1, "12.5", "1e3", 1e300, ".5"],
            "note": ["x"]}
    mutate = rnd.choice(fields) if rnd.random() < 0.5 else None
    parts = []
    for f in fields:
        if f == mutate and rnd.random() < 0.2:
            continue                                             # key left out
        v = rnd.choice(values) if f == mutate else rnd.choice(good[f])
        parts.append(f"{json.dumps(f)}: {json.dumps(v, ensure_ascii=rnd.random() < 0.5)}")
    if rnd.random() < 0.05 and parts:
        parts.append(parts[0])                                   # a repeated key
    text = "{" + ", ".join(parts) + "}"
    roll = rnd.random()
    if roll < 0.05:
        text = text[: rnd.randrange(len(text))]                  # truncated
    elif roll < 0.08:
        text = text + rnd.choice(["}", "]", " x", ', {"a": 1}', ",1", "  "])
    elif roll < 0.10:
        text = text.replace("12.5", "NaN")
    return text


def test_random_bodies_follow_the_rules(spark):
    import random

    rnd = random.Random(11)
    bodies = [_random_body(rnd) for _ in range(400)]
    df = spark.createDataFrame([(i, at(i), 0, "CR", b) for i, b in enumerate(bodies)],
                               "request_id long, created_at timestamp, topic_partition int, msg_key string, body string")
    got = {(r.request_id, tuple(r.loc)): r.type for r in V.order_rejections(df).collect()}
    expected = {(i, loc): t for i, b in enumerate(bodies) for loc, t in B.order_errors(b)}
    assert got == expected
    accepted = {r.request_id for r in V.validate_orders(df).collect()}
    assert accepted == {i for i, b in enumerate(bodies) if not B.order_errors(b)}
    assert 10 < len(accepted) < 390


def test_message_is_parsed_once(spark):
    messages = spark.range(3).selectExpr("id AS request_id", "CAST(id AS STRING) AS body")
    plan = V.decode_orders(messages)._jdf.queryExecution().optimizedPlan().toString()
    # The other parse is for text that has a closing bracket.
    assert plan.count("parseJson(concat([") == 1

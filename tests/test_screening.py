"""Screening rules: hand-made edge cases, the full tables against row-by-row rules, chunking."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute as B
from helpers import at, body, rows_of
from ordersieve.config import ScreeningConfig
from ordersieve.operators import reports as RP
from ordersieve.operators import risk as R
from ordersieve.operators import screening as SC
from ordersieve.operators import validation as V
from ordersieve.operators import velocity as VE
from ordersieve.plans import jobs

# (order_id, user_id, t seconds, country, product, amount, expected reason)
CASES = [
    ("o01", "u1", 0, "CR", "Laptop", 1200.50, "OK"),
    ("o02", "u1", 10, "PA", "Phone", 800.00, "RISK_COUNTRY"),
    ("o03", "u1", 20, "US", "Mouse", 25.25, "OK"),
    ("o04", "u1", 50, "MX", "Laptop", 999.99, "OK"),
    ("o05", "u1", 59.999, "CR", "Phone", 500.00, "HIGH_VELOCITY"),
    ("o06", "u1", 60, "CR", "Mouse", 100.00, "OK"),
    ("o07", "u1", 61, "US", "Phone", 99.99, "OK"),
    ("o08", "u1", 62, "PA", "Laptop", 3000.00, "RISK_COUNTRY"),
    ("o09", "u2", 50, "ZZ", "Mouse", 10.00, "OK"),
    ("o10", "u2", 55, "pa", "Phone", 450.00, "OK"),
    ("o11", "u2", 65, "CR", "Laptop", 1500.00, "OK"),
    ("o12", "u2", 70, "CR", "Mouse", 40.00, "HIGH_VELOCITY"),
    ("o13", "u2", 110, "US", "Phone", 300.00, "OK"),
]


def _intake(spark):
    rows = [(i + 1, at(t), 0, cc, body(order_id=o, user_id=u, country_code=cc, product=p, amount=a))
            for i, (o, u, t, cc, p, a, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "request_id long, created_at timestamp, topic_partition int, "
                                       "msg_key string, body string")


def _empty_flags(spark):
    return spark.createDataFrame([], "country_code string, is_risk boolean")


def _screened(spark, cfg=ScreeningConfig()):
    accepted = V.validate_orders(_intake(spark))
    return SC.screen_orders(accepted, R.seed_risk_countries(_empty_flags(spark)), cfg)


def test_hand_made_reasons(spark):
    got = {r.order_id: r.reason for r in _screened(spark).collect()}
    assert got == {c[0]: c[6] for c in CASES}


def test_hand_made_reasons_when_every_user_is_chunked(spark):
    got = {r.order_id: r.reason for r in _screened(spark, ScreeningConfig(hot_user_rows=2)).collect()}
    assert got == {c[0]: c[6] for c in CASES}


def test_reports_over_hand_made_ledger(spark):
    ledger = _screened(spark).select("order_id", "user_id", "country_code", "product", "amount", "status",
                                     F.col("ts").alias("timestamp"))
    rev = {r[0]: r[1] for r in RP.revenue_by_country(ledger).collect()}
    assert rev == {"PA": 3800.00, "CR": 3340.50, "MX": 999.99, "pa": 450.00, "US": 425.24, "ZZ": 10.00}
    assert {r[0]: r[1] for r in RP.orders_by_status(ledger).collect()} == {"APPROVED": 9, "BLOCKED": 4}
    assert {r[0]: r[1] for r in RP.revenue_by_product(ledger).collect()} == {
        "Laptop": 6700.49, "Phone": 2149.99, "Mouse": 175.25}
    assert {r[0]: r[1] for r in RP.approved_revenue_by_country(ledger).collect()} == {
        "CR": 2800.50, "MX": 999.99, "pa": 450.00, "US": 425.24, "ZZ": 10.00}
    assert {r[0]: r[1] for r in RP.approved_revenue_by_product(ledger).collect()} == {
        "Laptop": 3700.49, "Phone": 849.99, "Mouse": 135.25}
    assert RP.kpi_total_revenue(ledger).first()[0] == 4685.73
    assert RP.kpi_total_orders(ledger).first()[0] == 13
    assert RP.kpi_average_ticket(ledger).first()[0] == 699.998
    assert tuple(RP.refresh_summary(ledger).first()) == (5, 3, 13)
    recent = RP.recent_orders(ledger).orderBy(F.desc("timestamp"), F.desc("order_id"))
    assert [r.order_id for r in recent.collect()] == ["o13", "o12", "o11", "o08", "o07", "o06", "o05", "o10",
                                                       "o09", "o04"]


def test_amount_limit_blocks_before_velocity(spark):
    cfg = ScreeningConfig(max_amount=1000.0)
    got = {r.order_id: r.reason for r in _screened(spark, cfg).collect()}
    assert got["o01"] == "SUSPICIOUS_AMOUNT" and got["o11"] == "SUSPICIOUS_AMOUNT"
    assert got["o02"] == "RISK_COUNTRY"
    # o01 used no allowance, so o05 is now the third order of u1's window.
    assert got["o05"] == "OK"
    infinite = {r.order_id: r.reason for r in _screened(spark, ScreeningConfig(max_amount=float("inf"))).collect()}
    assert infinite == {c[0]: c[6] for c in CASES}


def test_screening_matches_rules_on_tables(spark, sf001):
    intake = [r.asDict() for r in spark.read.parquet(f"{sf001}/order_intake.parquet").collect()]
    flags = [tuple(r) for r in spark.read.parquet(f"{sf001}/risk_flags.parquet").collect()]
    expected = B.screen(B.validate(intake), B.seed(flags))
    got = {r.request_id: r.reason for r in jobs.screen_orders(spark, sf001).collect()}
    assert got == expected


def test_chunked_velocity_equals_single_scan(spark, sf001):
    nonrisky = jobs._nonrisky(spark, sf001)
    saved = jobs._saved(spark, sf001)
    for order in ("time", "arrival"):
        whole = VE.anchored_velocity(nonrisky, ScreeningConfig(hot_user_rows=10 ** 9), order=order, saved=saved)
        split = VE.anchored_velocity(nonrisky, ScreeningConfig(hot_user_rows=20), order=order, saved=saved)
        cols = ["request_id", "anchor", "verdict", "velocity_count"]
        assert rows_of(whole.select(*cols).collect()) == rows_of(split.select(*cols).collect())


def test_calendar_minute_ranks(spark, sf001):
    got = jobs.calendar_minute_velocity(spark, sf001)
    w = F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.partitionBy("user_id", "minute_start")
        .orderBy("ts", "request_id"))
    ref = (jobs._nonrisky(spark, sf001)
           .withColumn("minute_start", F.date_trunc("minute", "ts")).withColumn("rank", w))
    assert rows_of(got.select("request_id", "minute_start", "rank").collect()) == rows_of(
        ref.select("request_id", "minute_start", "rank").collect())
    assert got.where((F.col("rank") > 3) != (F.col("verdict") == "HIGH_VELOCITY")).count() == 0


def _sequential(times, W, M, entry):
    state = entry
    out = []
    for t in times:
        if state is None or t - state[0] >= W:
            state = (t, 1)
        elif state[1] < M:
            state = (state[0], state[1] + 1)
        out.append(state)
    return state


def _compose(chunks, W, M, entry):
    state = entry
    for c in chunks:
        runs = VE.chunk_summary(np.asarray(c, dtype=np.int64), W, M)
        if state is None:
            run = next(r for r in runs if r[0] is None)
        else:
            run = next(r for r in runs if (r[0] is None or r[0] < state[0]) and (r[1] is None or state[0] <= r[1]))
        if run[4]:
            c0 = state[1]
            state = (state[0], c0 if c0 >= M else min(M, c0 + run[5]))
        else:
            state = (run[2], run[3])
    return state


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=1, max_size=60), st.lists(st.integers(1, 8), min_size=1, max_size=10),
       st.booleans(), st.one_of(st.none(), st.tuples(st.integers(-100, 300), st.integers(0, 5))))
def test_chunk_summaries_compose_to_sequential_scan(times, cuts, sort, entry):
    """Cutting a user's orders anywhere and composing chunk summaries gives the sequential exit state."""
    if sort:
        times = sorted(times)
    chunks, i = [], 0
    for c in cuts:
        if i >= len(times):
            break
        chunks.append(times[i:i + c])
        i += c
    if i < len(times):
        chunks.append(times[i:])
    assert _compose(chunks, 60, 3, entry) == _sequential(times, 60, 3, entry)


def test_a_user_with_a_third_of_all_orders(spark):
    """Made-up orders: one bot sends a third of them in bursts; the rest are spread over 300 users."""
    import random

    rnd = random.Random(7)
    rows, rid = [], 0
    t = 0.0
    for _ in range(3000):
        t += rnd.choice([0.5, 1, 5, 20, 61, 300])
        rid += 1
        rows.append((rid, "bot", at(t)))
    for _ in range(6000):
        rid += 1
        rows.append((rid, f"u{rnd.randrange(300)}", at(rnd.uniform(0, 40_000))))
    rnd.shuffle(rows)
    orders = spark.createDataFrame(rows, "request_id long, user_id string, ts timestamp")
    # The bot's saved window opens after its first order; another user starts at its limit.
    saved_rows = [("bot", B.to_us(at(10)), 2), ("u1", B.to_us(at(-5)), 3)]
    saved = spark.createDataFrame(saved_rows, "user_id string, s_anchor_us long, s_count long")
    expected, _ = B.velocity([{"request_id": r, "user_id": u, "ts": ts} for r, u, ts in rows],
                             saved={u: (a, c) for u, a, c in saved_rows})
    got = VE.anchored_velocity(orders, ScreeningConfig(hot_user_rows=400), saved=saved)
    assert {r.request_id: (B.to_us(r.anchor), r.verdict) for r in got.collect()} == expected


def test_velocity_passes_other_columns_through_unchanged(spark):
    large = 2**60 + 1
    orders = spark.sql(f"""SELECT * FROM VALUES (1L, 'a', timestamp'2025-03-01 00:00:00', {large}L),
        (2L, 'a', timestamp'2025-03-01 00:00:01', CAST(NULL AS BIGINT)), (3L, 'b', NULL, 5L) AS t(request_id, user_id, ts, reference)""")
    judged = VE.anchored_velocity(orders.coalesce(1)).orderBy("request_id").collect()
    assert [(r.reference, r.velocity_count, r.verdict) for r in judged] == [(large, 1, "OK"), (None, 2, "OK"), (5, 1, "OK")]
    assert judged[2].anchor is None

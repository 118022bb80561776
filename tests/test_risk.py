"""Risk list: seeding, change history and as-of lookups."""

from pyspark.sql import functions as F

from helpers import at
from ordersieve.operators import risk as R


def _updates(spark):
    return spark.createDataFrame([(1, at(20), "US", True), (2, at(30), "PA", False)],
                                 "update_id long, posted_at timestamp, country_code string, is_risk boolean")


def test_lookup_as_of_applies_requests_from_their_posting_time(spark):
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    orders = spark.createDataFrame([(1, "US", at(19)), (2, "US", at(20)), (3, "PA", at(29)), (4, "PA", at(30)),
                                    (5, "ZZ", at(40)), (6, "pa", at(40))],
                                   "request_id long, country_code string, ts timestamp")
    got = {r.request_id: (r.is_risk, r.update_id) for r in R.risk_lookup_as_of(orders, seeded, _updates(spark)).collect()}
    assert got == {1: (False, None), 2: (True, 1), 3: (True, None), 4: (False, 2), 5: (False, None),
                   6: (False, None)}


def test_reseeding_forces_four_and_keeps_other_edits(spark):
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    current = R.current_risk_list(seeded, _updates(spark)).select("country_code", "is_risk")
    reseeded = {r[0]: r[1] for r in R.seed_risk_countries(current).collect()}
    assert reseeded["PA"] is True and reseeded["US"] is True
    again = {r[0]: r[1] for r in R.seed_risk_countries(R.seed_risk_countries(current)).collect()}
    assert again == reseeded


def test_seed_keeps_stored_flags_and_exact_codes(spark):
    stored = spark.createDataFrame([("US", True), ("PA", False), ("pa", True), ("DO", True)],
                                   "country_code string, is_risk boolean")
    got = {r[0]: r[1] for r in R.seed_risk_countries(stored).collect()}
    assert got["US"] is True and got["PA"] is True and got["pa"] is True and got["DO"] is True
    assert got["CR"] is False and len(got) == 15


def test_same_time_requests_take_the_greater_id(spark):
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    ups = spark.createDataFrame([(5, at(10), "CR", True), (3, at(10), "CR", False)],
                                "update_id long, posted_at timestamp, country_code string, is_risk boolean")
    orders = spark.createDataFrame([(1, "CR", at(10))], "request_id long, country_code string, ts timestamp")
    row = R.risk_lookup_as_of(orders, seeded, ups).first()
    assert (row.is_risk, row.update_id) == (True, 5)
    cur = {r.country_code: (r.is_risk, r.last_update_id) for r in R.current_risk_list(seeded, ups).collect()}
    assert cur["CR"] == (True, 5) and cur["PA"] == (True, None)


def test_lookup_join_is_broadcast(spark):
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    orders = spark.range(10).select(F.col("id").alias("request_id"),
                                    F.when(F.col("id") % 2 == 0, "CR").otherwise("PA").alias("country_code"))
    plan = R.risk_country_lookup(orders, seeded)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_change_log_appends_each_request_once(spark, tmp_path):
    ups = _updates(spark)
    log = str(tmp_path / "log")
    R.append_to_change_log(ups, log)
    again = R.append_to_change_log(ups.unionByName(ups), log)
    assert sorted(r.update_id for r in again.collect()) == [1, 2]
    more = spark.createDataFrame([(3, at(40), "CR", True)],
                                 "update_id long, posted_at timestamp, country_code string, is_risk boolean")
    assert sorted(r.update_id for r in R.append_to_change_log(more, log).collect()) == [1, 2, 3]


def test_as_of_lookup_over_a_long_change_log(spark):
    import random

    from helpers import at
    from ordersieve.operators import risk as R

    # Requests and orders made up for the test; many share a time, one country has most of the requests.
    rng = random.Random(4)
    requests = [(i, at(rng.randrange(3000)), rng.choice(["CR"] * 8 + ["US", "MX"]), rng.random() < 0.5) for i in range(2000)]
    orders = [(i, at(rng.randrange(-50, 3100)), rng.choice(["CR", "US", "MX", "PA", None])) for i in range(3000)]
    seeded = spark.createDataFrame([("PA", True), ("CR", False)], "country_code string, is_risk boolean")
    found = R.risk_lookup_as_of(
        spark.createDataFrame(orders, "request_id long, ts timestamp, country_code string"), seeded,
        spark.createDataFrame(requests, "update_id long, posted_at timestamp, country_code string, is_risk boolean"))
    expected = {}
    for i, t, country in orders:
        last = max(((p, u, risky) for u, p, c, risky in requests if c == country and p <= t), default=None)
        expected[i] = (last[2], last[1]) if last else (country == "PA", None)
    assert {r.request_id: (r.is_risk, r.update_id) for r in found.collect()} == expected and found.count() == len(orders)

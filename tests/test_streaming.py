"""Streams equal their batch forms, however the input is cut into micro-batches."""

from pyspark.sql import functions as F

from ordersieve import cli
from ordersieve.config import ScreeningConfig
from ordersieve.operators import ledger as LG
from ordersieve.operators import risk as R
from ordersieve.operators import screening as SC
from ordersieve.operators import validation as V
from ordersieve.operators import velocity as VE
from ordersieve.sources import streams as ST
from ordersieve.streaming import drain as DR
from ordersieve.streaming.runs import REQUESTS_SCHEMA, RunStore
from ordersieve.streaming.screener import screen_order_stream, start_screener


def _split(df, key, path, parts):
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(path)


def _no_requests(spark):
    return spark.createDataFrame([], REQUESTS_SCHEMA)


def test_velocity_stream_equals_arrival_order_batch(spark, sf001, tmp_path):
    intake = spark.read.parquet(f"{sf001}/order_intake.parquet")
    src = str(tmp_path / "intake")
    _split(intake, "request_id", src, 5)
    seeded = R.seed_risk_countries(spark.read.parquet(f"{sf001}/risk_flags.parquet"))
    # Busy users are cut into chunks of 50 orders, and the pieces of the counters folded on the way.
    store = RunStore(spark, str(tmp_path / "work"), ScreeningConfig(hot_user_rows=50), fold_every=2)
    ST.run_to_completion(start_screener(store, src + "/", lambda: (seeded, _no_requests(spark)), max_files_per_trigger=1))
    assert store.runs() == [0, 1, 2, 3, 4] and len(store.latest()["counters"]) < 4
    got = {r.request_id: (r.verdict, r.anchor) for r in store.velocity_verdicts().collect()}
    nonrisky = R.risk_country_lookup(V.validate_orders(intake), seeded).where(~F.col("is_risk")).drop("is_risk")
    ref = VE.anchored_velocity(nonrisky, order="arrival").select("request_id", "verdict", "anchor")
    assert got == {r.request_id: (r.verdict, r.anchor) for r in ref.collect()}


def test_screener_stream_equals_batch_with_history_and_saved_state(spark, sf001, tmp_path):
    intake = spark.read.parquet(f"{sf001}/order_intake.parquet")
    src = str(tmp_path / "intake")
    _split(intake, "request_id", src, 4)
    flags = spark.read.parquet(f"{sf001}/risk_flags.parquet")
    updates = V.validate_risk_updates(spark.read.parquet(f"{sf001}/risk_updates.parquet"))
    state = spark.read.parquet(f"{sf001}/velocity_state.parquet")

    def risk_list():
        return R.seed_risk_countries(flags), updates

    got = screen_order_stream(spark, src + "/", str(tmp_path / "work"), risk_list, state, max_files_per_trigger=1)
    ref = SC.screen_with_risk_history(V.validate_orders(intake), R.seed_risk_countries(flags), updates,
                                      ScreeningConfig(), saved=VE.parse_saved_state(state), order="arrival")
    assert {r.request_id: r.reason for r in got.collect()} == {r.request_id: r.reason for r in ref.collect()}


def test_drain_over_many_batches_equals_one_upsert(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/screened_feed.parquet")
    src = str(tmp_path / "feed")
    _split(feed, "msg_offset", src, 4)
    stored = spark.read.parquet(f"{sf001}/order_ledger.parquet")
    final = DR.drain_to_ledger(spark, src + "/", LG.base_rows(stored), str(tmp_path / "work"),
                               max_files_per_trigger=1, compact_every=2)
    ref = LG.upsert_orders(stored, feed)
    assert final.exceptAll(ref).count() == 0 and ref.exceptAll(final).count() == 0
    store = DR.LedgerStore(spark, str(tmp_path / "work" / "ledger"))
    assert store.base_version() == 3


def test_risk_request_posted_mid_stream_applies_without_restart(spark, sf001, tmp_path):
    from helpers import at

    intake = spark.read.parquet(f"{sf001}/order_intake.parquet")
    src = str(tmp_path / "intake")
    _split(intake, "request_id", src, 3)
    flags = spark.read.parquet(f"{sf001}/risk_flags.parquet")
    log = str(tmp_path / "change-log")
    spark.createDataFrame([], "update_id long, posted_at timestamp, country_code string, is_risk boolean") \
        .write.parquet(log)
    calls = []

    def risk_list():
        calls.append(1)
        if len(calls) == 2:
            # Made-up request, posted while the stream runs: CR becomes risky from the start of time.
            spark.createDataFrame([(999, at(-10 ** 8), "CR", True)],
                                  "update_id long, posted_at timestamp, country_code string, is_risk boolean") \
                .write.mode("append").parquet(log)
        return R.seed_risk_countries(flags), spark.read.parquet(log)

    store = RunStore(spark, str(tmp_path / "work"))
    ST.run_to_completion(start_screener(store, src + "/", risk_list, max_files_per_trigger=1))
    first = store.verdicts([0]).where(F.col("country_code") == "CR")
    later = store.verdicts([1, 2]).where(F.col("country_code") == "CR")
    assert first.count() > 0 and later.count() > 0
    assert first.where("reason = 'RISK_COUNTRY'").count() == 0
    assert later.where("reason <> 'RISK_COUNTRY'").count() == 0


def _orders(spark, rows):
    """Order messages made up for the test, from (request_id, user, seconds)."""
    from helpers import at, body

    return spark.createDataFrame(
        [(i, at(t), 0, "CR", body(order_id=f"o{i}", user_id=user, country_code="CR", product="CPU", amount=1.5))
         for i, user, t in rows], ST.INTAKE_SCHEMA)


def test_closed_windows_are_given_up_and_late_orders_judged(spark, tmp_path):
    store = RunStore(spark, str(tmp_path / "work"), evict_after_seconds=60)
    seeded = spark.createDataFrame([("CR", False)], "country_code string, is_risk boolean")
    batches = ([(i, "a", 0) for i in range(4)] + [(4, "b", 0)], [(5, "b", 1000), (6, "c", 990)], [(7, "a", 1), (8, "c", 1049)])
    for run, rows in enumerate(batches):
        store.screen(run, _orders(spark, rows), seeded, _no_requests(spark))
    held = [sorted(r.user_id for r in store.counters(store.record(run)).collect()) for run in range(3)]
    # Event time stands at 0, 1000 and 1049 s.
    assert held == [["a", "b"], ["b", "c"], ["b", "c"]]
    got = {r.request_id: r.reason for r in store.verdicts().collect()}
    assert got == {i: "HIGH_VELOCITY" if i == 3 else "OK" for i in range(9)}


def test_kafka_records_become_messages(spark):
    # Records as the Kafka source gives them, made up for the test.
    raw = spark.createDataFrame(
        [(bytearray(b"CR"), bytearray('{"a": "é"}'.encode()), "orders", 3, 70_000, "2025-03-30 00:00:01"),
         (None, None, "orders", 4, 70_000, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp string",
    ).withColumn("timestamp", F.to_timestamp("timestamp"))
    for schema in (ST.INTAKE_SCHEMA, ST.SCREENED_SCHEMA):
        got = ST.kafka_messages(raw, schema)
        want = spark.createDataFrame([], schema)
        assert got.dtypes == want.dtypes
    rows = ST.kafka_messages(raw, ST.INTAKE_SCHEMA).orderBy("request_id").collect()
    assert [(r.topic_partition, r.msg_key, r.body) for r in rows] == [(3, "CR", '{"a": "é"}'), (4, None, None)]
    assert rows[0].request_id < rows[1].request_id
    assert V.decode_orders(ST.kafka_messages(raw, ST.INTAKE_SCHEMA)).count() == 2


def test_screen_command_goes_on_where_it_stopped(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    intake = spark.read.parquet(f"{data}/order_intake.parquet")
    src, work = str(tmp_path / "intake"), str(tmp_path / "work")
    middle = intake.agg(F.expr("percentile(request_id, 0.5)")).first()[0]
    cli.main(["risk", data, work])
    for half in (intake.where(F.col("request_id") <= middle), intake.where(F.col("request_id") > middle)):
        half.write.mode("append").parquet(src)
        cli.main(["screen", src + "/", work, data, "--cycles", "1"])
    ref = SC.screen_with_risk_history(
        V.validate_orders(intake), R.seed_risk_countries(spark.read.parquet(f"{data}/risk_flags.parquet")),
        V.validate_risk_updates(spark.read.parquet(f"{data}/risk_updates.parquet")),
        saved=VE.parse_saved_state(spark.read.parquet(f"{data}/velocity_state.parquet")), order="arrival")
    store = RunStore(spark, work)
    got = store.verdicts()
    assert store.runs() == [0, 1]
    assert sorted((r.request_id, r.reason) for r in got.collect()) == sorted(
        (r.request_id, r.reason) for r in ref.collect())

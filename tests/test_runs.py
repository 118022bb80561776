"""Screening runs that continue each other, their snapshots, and the replay of a topic."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import at, body
from ordersieve.operators import ledger as LG
from ordersieve.operators import risk as R
from ordersieve.operators import screening as SC
from ordersieve.operators import validation as V
from ordersieve.operators import velocity as VE
from ordersieve.plans import jobs
from ordersieve.plans.refresh import refresh_once
from ordersieve.plans.replay import replay_orders
from ordersieve.session import materialize, scratch_space, work_root
from ordersieve.sources import snapshots as SN
from ordersieve.sources import streams as ST
from ordersieve.sources import tables as TB
from ordersieve.streaming.runs import REQUESTS_SCHEMA, RunStore


class Stop(Exception):
    pass


class StoppingStore(RunStore):
    """Fails in its n-th write, with some rows already on disk."""

    writes_left = 0

    def write(self, rows, folder):
        self.writes_left -= 1
        if self.writes_left == 0:
            rows.limit(1).write.parquet(f"{self.root}/{folder}")
            raise Stop
        return super().write(rows, folder)


@pytest.fixture(scope="module")
def parts(spark):
    """Order messages made up for the test in three parts, a broken one and a resent order among them."""
    def order(i, user, t, country="CR", order_id=None):
        return (i, at(t), 0, country, body(order_id=order_id or f"o{i}", user_id=user, country_code=country, product="CPU",
                                           amount=i + 0.5))
    rows = [[order(1, "a", 0), order(2, "a", 1), order(3, "b", 1, "PA"), (4, at(2), 0, "CR", "{")],
            [order(5, "a", 3), order(6, "a", 4), order(7, "c", 5, "US"), order(8, "b", 6, order_id="o1")],
            [order(9, "a", 59), order(10, "a", 60), order(11, "c", 70, "US"), order(12, "b", 71, order_id="stored")]]
    return [spark.createDataFrame(part, ST.INTAKE_SCHEMA) for part in rows]


def _screen_all(spark, store, parts):
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    # US becomes risky at 60 s; both requests are made up.
    requests = spark.createDataFrame([(1, at(60), "US", True), (2, at(61), "GT", True)], REQUESTS_SCHEMA)
    saved = spark.createDataFrame([("c", json.dumps([3, at(0).timestamp()])), ("x", "[1, 5]")], "user_id string, state string")
    ledger = spark.createDataFrame([("stored", "z", "CR", "CPU", 1.0, "APPROVED", None, at(-5)), ("old", *[None] * 7)],
                                   LG.LEDGER_SCHEMA)
    for run, messages in enumerate(parts):
        store.screen(run, messages, seeded, requests.limit(1 + run), saved_state=saved, ledger=ledger)
    last = store.latest()
    return (sorted(map(tuple, store.verdicts().collect())), sorted(map(tuple, store.messages().collect())),
            sorted(map(tuple, store.counters(last).collect())), sorted(map(tuple, store.risk_list(last)[1].collect())),
            sorted(map(tuple, store.ledger(last).collect()), key=str))


def test_runs_stopped_in_any_write_end_as_if_never_stopped(spark, parts, tmp_path):
    whole = _screen_all(spark, RunStore(spark, str(tmp_path / "whole")), parts)
    reasons = {v[0]: v[-1] for v in whole[0]}
    assert reasons == {1: "OK", 2: "OK", 3: "RISK_COUNTRY", 5: "OK", 6: "HIGH_VELOCITY", 7: "HIGH_VELOCITY", 8: "OK",
                       9: "HIGH_VELOCITY", 10: "OK", 11: "RISK_COUNTRY", 12: "OK"}
    assert [u[0] for u in whole[2]] == ["a", "b", "c", "x"] and len(whole[4]) == 11
    for n in (2, 8, 15):
        root = str(tmp_path / f"stop-{n}")
        store = StoppingStore(spark, root, fold_every=1)
        store.writes_left = n
        with pytest.raises(Stop):
            _screen_all(spark, store, parts)
        assert _screen_all(spark, RunStore(spark, root, fold_every=1), parts) == whole
        assert RunStore(spark, root).runs() == [0, 1, 2]


def test_a_run_cannot_be_committed_twice(spark, tmp_path):
    path = str(tmp_path / "1.json")
    ST.write_text_once(spark, path, '{"é": 1}')
    with pytest.raises(FileExistsError):
        ST.write_text_once(spark, path, "{}")
    assert ST.read_text(spark, path) == '{"é": 1}' and ST.read_text(spark, path + "x") is None


def test_scratch_space_is_empty_afterwards(spark):
    before = set(ST.list_subdirs(spark, work_root(spark)))
    with scratch_space(spark):
        assert materialize(spark.range(5), "numbers").count() == 5
        assert set(ST.list_subdirs(spark, work_root(spark))) != before
    assert set(ST.list_subdirs(spark, work_root(spark))) == before


def test_scheduled_runs_equal_one_run_and_are_not_repeated(spark, sf001, tmp_path):
    work = str(tmp_path / "runs")
    rows = jobs.scheduled_screening_runs(spark, sf001, work=work).collect()
    one = SC.screen_with_risk_history(
        V.validate_orders(TB.order_intake(spark, sf001, "bot_intake")), R.seed_risk_countries(TB.risk_flags(spark, sf001)),
        V.validate_risk_updates(TB.risk_updates(spark, sf001)),
        saved=VE.parse_saved_state(TB.velocity_state(spark, sf001, "bot_state"))).collect()
    assert sorted(tuple(r)[:-1] for r in rows) == sorted(map(tuple, one)) and {r.run for r in rows} == {1, 2, 3}
    store = RunStore(spark, work)
    logged = [r.update_id for r in store.risk_list(store.latest())[1].collect()]
    assert len(logged) == len(set(logged)) > 0
    assert sorted(map(tuple, jobs.scheduled_screening_runs(spark, sf001, work=work).collect())) == sorted(map(tuple, rows))


def test_snapshot_history_lists_complete_versions(spark, data_root, tmp_path):
    rows = {r.ledger_version: r for r in jobs.snapshot_history(spark, f"{data_root}/odd").collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5] and sorted(r.version for r in rows.values()) == [1, 2, 3, 4, 5, 6]
    final = jobs.upsert_orders(spark, f"{data_root}/odd")
    assert rows[5].orders == final.count() and rows[5].recent_orders == 10
    assert rows[5].analytics_by_status == final.select("status").distinct().count()
    assert rows[0].orders == TB.stored_ledger(spark, f"{data_root}/odd").count()

    root = str(tmp_path / "snapshots")
    assert SN.snapshot_history(spark, root).collect() == []
    statuses = spark.createDataFrame([("APPROVED", 3), ("BLOCKED", 4)], SN.REPORT_SCHEMAS["analytics_by_status"])
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception, match="stopped"):
        SN.publish_snapshots({"analytics_by_status": statuses, "recent_orders": broken}, root, 1, 7)
    assert SN.snapshot_history(spark, root).collect() == []
    for version, ledger_version in ((1, 7), (2, 8)):
        SN.publish_snapshots({"analytics_by_status": statuses.limit(version)}, root, version, ledger_version)
    assert [(r.ledger_version, r.version, r.analytics_by_status, r.orders)
            for r in SN.snapshot_history(spark, root).orderBy("version").collect()] == [(7, 1, 1, 3), (8, 2, 2, 7)]
    assert SN.read_snapshot(spark, root, "analytics_by_status", 1).count() == 1


def test_replay_answers_every_accepted_record(spark, tmp_path):
    # Broker records made up for the test: offsets repeat between partitions, two share a time.
    def record(partition, offset, t, **order):
        value = body(**({"order_id": "o", "user_id": "u", "country_code": "CR", "product": "CPU", "amount": 2.5} | order))
        return bytearray(b"XX"), bytearray(value, "utf-8"), partition, offset, at(t)
    records = spark.createDataFrame(
        [record(1, 0, 5), record(0, 1, 5), record(0, 0, 1), record(2, 0, 9), record(2, 1, 8, country_code="PA"),
         record(1, 1, 2, amount=-1), (None, None, 0, 2, at(3))],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp")
    seeded = R.seed_risk_countries(spark.createDataFrame([], "country_code string, is_risk boolean"))
    out = replay_orders(records, seeded, spark.createDataFrame([], REQUESTS_SCHEMA), quarantine_path=str(tmp_path / "q"),
                        output_path=str(tmp_path / "out"))
    got = {(r.partition, r.offset): (r.topic, r.key, json.loads(r.value)["reason"]) for r in out.collect()}
    topic = "orders-processed"
    assert got == {(0, 0): (topic, "CR", "OK"), (0, 1): (topic, "CR", "OK"), (1, 0): (topic, "CR", "OK"),
                   (2, 0): (topic, "CR", "HIGH_VELOCITY"), (2, 1): (topic, "PA", "RISK_COUNTRY")}
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
    assert {(r.partition, r.offset) for r in spark.read.parquet(str(tmp_path / "q")).collect()} == {(1, 1), (0, 2)}


def test_a_large_run_is_folded_into_the_ledger(spark, parts, tmp_path):
    store = RunStore(spark, str(tmp_path / "work"))
    _screen_all(spark, store, parts[:1])
    record = store.record(0)
    assert record["ledger_records"] == []
    assert sorted(r.order_id for r in store.ledger(record).collect()) == ["o1", "o2", "o3", "old", "stored"]


def test_a_refresh_computes_an_upserted_ledger_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    ledger = spark.createDataFrame([(f"o{i}", "u", "CR", "CPU", 1.0, "APPROVED", None, at(i)) for i in range(3)], LG.LEDGER_SCHEMA)
    refresh_once(ledger.mapInPandas(counted, LG.LEDGER_SCHEMA), str(tmp_path / "snapshots"), computed=True)
    assert read.value == 3

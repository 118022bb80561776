"""Jobs over enough rows, users and files that work is spread over several tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersieve.config import ScreeningConfig
from ordersieve.operators.ranking import rank_within_key
from ordersieve.operators.velocity import anchored_velocity, parse_saved_state
from ordersieve.plans import jobs
from ordersieve.sources.snapshots import publish_snapshots, read_snapshot
from ordersieve.sources.streams import SCREENED_SCHEMA
from ordersieve.streaming import drain as DR


@pytest.mark.parametrize("partitions", ["8", "50"])
def test_every_accepted_order_is_published_in_order(spark, data_root, partitions):
    folder = f"{data_root}/sf0.1"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        published = jobs.publish_accepted_orders(spark, folder)
        assert published.count() == jobs.validate_orders(spark, folder).count()
        right = F.row_number().over(Window.partitionBy("key").orderBy("ts", "seq"))
        assert published.withColumn("right", right).where("position <> right").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ranks_hold_for_one_large_key(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 3 > 0, "hot").alias("k"), F.hash("id").alias("x"), "id")
    ranked = rank_within_key(rows, ["k"], ["x", "id"])
    right = F.row_number().over(Window.partitionBy("k").orderBy("x", "id"))
    assert ranked.count() == 200_000 and ranked.withColumn("right", right).where("rank <> right").isEmpty()


@pytest.mark.parametrize("order", ["time", "arrival"])
def test_steady_users_are_chunked_with_saved_state(spark, order):
    # Made-up orders: three accounts that order every 18 s, two with a state saved later than their first orders.
    first_id = 2 ** 53
    orders = spark.range(0, 30_000, numPartitions=4).select(
        (F.col("id") + first_id).alias("request_id"), F.concat(F.lit("bot"), F.col("id") % 3).alias("user_id"),
        F.timestamp_seconds(1_743_000_000 + F.col("id") * 6 - F.when(F.col("id") % 50 == 7, 900).otherwise(0)).alias("ts"))
    saved = parse_saved_state(spark.createDataFrame(
        [("bot0", "[2, 1743060000.5]"), ("bot1", "[3,1743000010] "), ("bot2", "[1, 1743060000] junk"),
         ("x", "[2, 1e20]"), ("y", "[[2, 3]]")], "user_id string, state string"))
    assert sorted(r.user_id for r in saved.collect()) == ["bot0", "bot1"]
    whole = anchored_velocity(orders, ScreeningConfig(), order=order, saved=saved)
    chunked = anchored_velocity(orders, ScreeningConfig(hot_user_rows=700), order=order, saved=saved)
    assert whole.count() == 30_000 and whole.exceptAll(chunked).isEmpty()
    assert whole.agg(F.min("request_id"), F.countDistinct("request_id")).first()[:] == (first_id, 30_000)


RECORD = ("order_id string, user_id string, country_code string, product string, amount double, status string, "
          "reason string, timestamp timestamp")


def test_an_old_record_never_replaces_a_newer_one(spark, tmp_path):
    def record(offset, status):
        return spark.createDataFrame([("a", status)], "order_id string, status string").selectExpr(
            f"{offset}L AS msg_offset", "order_id", "'u' AS user_id", "'US' AS country_code", "'CPU' AS product",
            "1.0D AS amount", "status", "'OK' AS reason", "timestamp'2025-03-01' AS timestamp")
    for compacting in (False, True):
        store = DR.LedgerStore(spark, str(tmp_path / str(compacting)))
        store.ensure_base(spark.createDataFrame([], RECORD))
        for batch, (offset, status) in enumerate([(5, "BLOCKED"), (1, "APPROVED"), (5, "BLOCKED")]):
            store.write_batch(record(offset, status), batch)
            if compacting:
                store.compact()
            assert [r.status for r in store.current().collect()] == ["BLOCKED"]


def test_a_damaged_file_fails_the_drain(spark, data_root, tmp_path):
    feed = spark.read.schema(SCREENED_SCHEMA).parquet(f"{data_root}/sf0.001/screened_feed.parquet")
    feed.repartition(2).write.parquet(str(tmp_path / "feed"))
    part = sorted((tmp_path / "feed").glob("part-*"))[0]
    whole = part.read_bytes()
    part.write_bytes(whole[:len(whole) // 2])
    for checksum in (tmp_path / "feed").glob(".part-*.crc"):
        checksum.write_bytes(b"")
    base = spark.createDataFrame([], RECORD)
    with pytest.raises(Exception):
        DR.drain_to_ledger(spark, str(tmp_path / "feed"), base, str(tmp_path / "work"))


def test_a_batch_from_one_file_is_decoded_by_several_tasks(spark, data_root, tmp_path):
    feed = spark.read.schema(SCREENED_SCHEMA).parquet(f"{data_root}/sf0.001/screened_feed.parquet").coalesce(1)
    store = DR.LedgerStore(spark, str(tmp_path / "ledger"))
    DR.drain_batch_fn(store, str(tmp_path / "quarantine"))(feed, 0)
    assert len(list((tmp_path / "ledger/batches/batch_id=0").glob("part-*"))) > 1


def test_a_published_version_never_changes(spark, tmp_path):
    def report(n):
        return {"analytics_by_status": spark.createDataFrame([("APPROVED", n)], "status string, total_orders bigint")}
    root = str(tmp_path)
    publish_snapshots(report(1), root, version=3)
    publish_snapshots(report(2), root, version=3)
    assert read_snapshot(spark, root, "analytics_by_status").first().total_orders == 1
    publish_snapshots(report(2), root, version=4)
    assert read_snapshot(spark, root, "analytics_by_status").first().total_orders == 2


def test_each_ledger_folder_has_its_own_table(spark, data_root):
    for name in ("sf0.001", "sf0.01"):
        stored = spark.read.parquet(f"{data_root}/{name}/order_ledger.parquet").count()
        assert jobs.create_ledger(spark, f"{data_root}/{name}").count() == stored


def test_average_ticket_keeps_all_digits(spark):
    from ordersieve.functions.money import exact_mean
    amounts = spark.createDataFrame([(100.0,), (0.0,), (0.0,)], "amount double")
    assert exact_mean(amounts, F.col("amount"), "mean").first()[0] == 100 / 3


def test_busy_account_gets_the_same_verdicts_in_chunks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    whole = jobs.velocity_hot_user_chunks(spark, folder)
    chunked = jobs.velocity_hot_user_chunks(spark, folder, hot_user_rows=150)
    assert whole.count() > 1_000 and whole.exceptAll(chunked).isEmpty() and chunked.exceptAll(whole).isEmpty()


def test_resent_orders_equal_a_plain_grouping(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.screen_orders(spark, folder).toPandas().sort_values("request_id")
    want = {}
    for order_id, own in rows.groupby("order_id"):
        if len(own) > 1:
            ends = own.iloc[[0, -1]]
            want[order_id] = (len(own), len(own[["user_id", "country_code", "product", "amount"]].drop_duplicates()),
                              *ends.request_id, *ends.amount, *ends.reason)
    got = {r[0]: tuple(r[1:]) for r in jobs.resent_order_audit(spark, folder).collect()}
    assert want and got == want

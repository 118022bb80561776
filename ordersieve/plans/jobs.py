"""Runnable jobs over a folder of order-screening tables, one per report or step.

Each job takes a SparkSession and the folder holding the Parquet tables
(``order_intake``, ``screened_feed``, ``order_ledger``, ``velocity_state``,
``risk_flags``, ``risk_updates``) and returns a DataFrame. Jobs that write
(quarantines, ledger batches, snapshots, streaming checkpoints) use a fresh
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.config import ScreeningConfig
from ordersieve.operators import customers as CU
from ordersieve.operators import ledger as LG
from ordersieve.operators import reports as RP
from ordersieve.operators import risk as R
from ordersieve.operators import screening as SC
from ordersieve.operators import validation as V
from ordersieve.operators import velocity as VE
from ordersieve.plans import flow as FL
from ordersieve.plans import intake as IN
from ordersieve.plans import messages as MS
from ordersieve.plans import refresh as RF
from ordersieve.session import ensure_utc, materialize, new_work_dir
from ordersieve.sources import snapshots as SN
from ordersieve.sources import streams as ST
from ordersieve.sources import tables as TB
from ordersieve.streaming import drain as DR
from ordersieve.streaming.buckets import BucketedLedger
from ordersieve.streaming.runs import REQUESTS_SCHEMA, RunStore
from ordersieve.streaming.screener import screen_order_stream as run_screener
from ordersieve.streaming.screener import start_screener

# Report options used when a job runs with its defaults.
PERIOD = ("2025-03-30T00:00:00Z", "2025-03-31T00:00:00Z")
REPORT_COUNTRIES = ("CR", "PA", "pa", "US")
REPORT_STATUSES = ("APPROVED", "BLOCKED")
AMOUNT_LIMIT = 3000.0


def _ledger(spark: SparkSession, d: str) -> DataFrame:
    ensure_utc(spark)
    return LG.scan_ledger(TB.typed_ledger(TB.stored_ledger(spark, d)))


def _accepted(spark: SparkSession, d: str) -> DataFrame:
    ensure_utc(spark)
    return V.validate_orders(TB.order_intake(spark, d))


def _seeded(spark: SparkSession, d: str) -> DataFrame:
    return R.seed_risk_countries(TB.risk_flags(spark, d))


def _updates(spark: SparkSession, d: str) -> DataFrame:
    return V.validate_risk_updates(TB.risk_updates(spark, d))


def _saved(spark: SparkSession, d: str) -> DataFrame:
    return VE.parse_saved_state(TB.velocity_state(spark, d))


def _live_risk_list(spark: SparkSession, d: str):
    """A callable re-reading the risk tables, so each micro-batch sees newly posted requests."""
    def risk_list():
        return _seeded(spark, d), _updates(spark, d)
    return risk_list


def _nonrisky(spark: SparkSession, d: str) -> DataFrame:
    flagged = R.risk_country_lookup(_accepted(spark, d), _seeded(spark, d))
    return flagged.where(~F.col("is_risk")).drop("is_risk")


# Snapshots and dashboard ------------------------------------------------------

def publish_snapshots(spark: SparkSession, d: str) -> DataFrame:
    """Refresh once: the four dashboard reports from one ledger version, published as a new version.

    Returns the rows written per report.
    """
    return RF.refresh_once(_ledger(spark, d), new_work_dir(spark, "snapshots"))


def read_snapshot(spark: SparkSession, d: str, name: str = "analytics_by_country") -> DataFrame:
    """Publish one refresh, then read the named report from the newest complete snapshot version."""
    root = new_work_dir(spark, "snapshots")
    RF.refresh_once(_ledger(spark, d), root)
    return SN.read_snapshot(spark, root, name)


def refresh_reports(spark: SparkSession, d: str) -> DataFrame:
    """One refresh cycle; returns every published snapshot row as JSON, timestamps as ISO UTC text."""
    root = new_work_dir(spark, "snapshots")
    RF.refresh_once(_ledger(spark, d), root)
    return SN.snapshot_rows(spark, root)


#: Ends of the periods whose screened records reach the ledger together, but the last.
INSTALMENT_ENDS = ("2025-03-08T00:00:00Z", "2025-03-15T00:00:00Z", "2025-03-22T00:00:00Z", "2025-03-29T00:00:00Z")


def snapshot_history(spark: SparkSession, d: str, ends: tuple[str, ...] = INSTALMENT_ENDS) -> DataFrame:
    """Every stored snapshot version, after refreshes between instalments of screened records."""
    ensure_utc(spark)
    work = new_work_dir(spark, "snapshot-history")
    store = DR.LedgerStore(spark, f"{work}/ledger")
    store.ensure_base(LG.base_rows(TB.stored_ledger(spark, d)))
    RF.refresh_once(store.after_batch(-1), f"{work}/snapshots", version=1, ledger_version=0)
    feed, bounds = TB.screened_feed(spark, d), [None, *(F.to_timestamp(F.lit(end)) for end in ends), None]
    for batch, (start, end) in enumerate(zip(bounds, bounds[1:])):
        part = feed if start is None else feed.where(F.col("published_at") >= start)
        part = part if end is None else part.where(F.col("published_at") < end)
        store.write_batch(LG.normalize_records(part, distinct=False), batch)
        RF.refresh_once(store.after_batch(batch), f"{work}/snapshots", version=batch + 2, ledger_version=batch + 1,
                        computed=True)
    return SN.snapshot_history(spark, f"{work}/snapshots")


def report_changes(spark: SparkSession, d: str, ends: tuple[str, ...] = INSTALMENT_ENDS) -> DataFrame:
    """What each day's screened orders changed in the dashboard's totals, kept up to date from changed orders alone.

    Each refresh takes the whole days since the one before, goes on from its
    totals and publishes the reports.
    """
    ensure_utc(spark)
    work = new_work_dir(spark, "bucketed-ledger")
    store = BucketedLedger(spark, f"{work}/ledger", buckets=16)
    store.create(LG.base_rows(TB.stored_ledger(spark, d)))
    records = LG.normalize_records(TB.screened_feed(spark, d), distinct=False, also=("published_at",)).withColumn(
        "day", F.to_date("published_at"))
    records = materialize(records, "records-by-day")
    bounds = [None, *(F.to_timestamp(F.lit(end)) for end in ends), None]
    for version, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
        part = records if start is None else records.where(F.col("published_at") >= start)
        record = store.upsert(version, part if end is None else part.where(F.col("published_at") < end))
        SN.publish_snapshots(store.reports(record), f"{work}/snapshots", version, ledger_version=version)
    return store.changes()


def encode_records(spark: SparkSession, d: str) -> DataFrame:
    """Each ledger row as a JSON message (nulls kept, non-finite amounts as null, ISO UTC time)."""
    return RP.encode_records(_ledger(spark, d))


def iso_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """The ledger's mixed timestamp texts read as instants and written back as ISO-8601 UTC."""
    ensure_utc(spark)
    return RP.iso_timestamps(TB.stored_ledger(spark, d))


def display_labels(spark: SparkSession, d: str) -> DataFrame:
    """Country and status display labels for each ledger row."""
    return RP.display_labels(_ledger(spark, d))


def threshold_bands(spark: SparkSession, d: str) -> DataFrame:
    """Colour band of each ledger amount: below 100, 100 up to 500, 500 and above."""
    return RP.threshold_bands(_ledger(spark, d))


def kpi_tiles(spark: SparkSession, d: str) -> DataFrame:
    """The three KPI tiles (approved revenue, total orders, average ticket) with bands, from one ledger version."""
    return RP.kpi_tiles(_ledger(spark, d))


def labelled_country_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Approved revenue per country with the country's display label."""
    return RP.labelled_country_revenue(_ledger(spark, d))


def labelled_status_share(spark: SparkSession, d: str) -> DataFrame:
    """Order count and share per status with the chart's status labels."""
    return RP.labelled_status_share(_ledger(spark, d))


def approx_distinct_users_by_country(spark: SparkSession, d: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per country."""
    return RP.approx_distinct_users_by_country(_ledger(spark, d))


def approx_amount_quantiles_by_product(spark: SparkSession, d: str) -> DataFrame:
    """Approximate p50/p90/p99 of approved amounts per product, to spot odd prices."""
    return RP.approx_amount_quantiles_by_product(_ledger(spark, d))


def recent_orders_panel(spark: SparkSession, d: str) -> DataFrame:
    """The ten latest orders with labels and amount bands, as the dashboard shows them."""
    return RP.recent_orders_panel(_ledger(spark, d))


# Intake -----------------------------------------------------------------------

def validate_orders(spark: SparkSession, d: str) -> DataFrame:
    """Raw order messages that pass the order schema, as typed orders."""
    return _accepted(spark, d)


def order_rejections(spark: SparkSession, d: str) -> DataFrame:
    """One row per failing field check of each rejected order message, as written to the quarantine."""
    return materialize(V.order_rejections(TB.order_intake(spark, d)), "rejected-orders")


def rejection_summary(spark: SparkSession, d: str) -> DataFrame:
    """Rejected intake messages per UTC day, field and error type."""
    intake = TB.order_intake(spark, d)
    return RP.rejection_summary(V.order_rejections(intake), intake)


def screening_summary(spark: SparkSession, d: str) -> DataFrame:
    """Screening verdicts per UTC day and reason, with the amounts they carry."""
    return RP.screening_summary(SC.screen_orders(_accepted(spark, d), _seeded(spark, d)))


def lost_orders(spark: SparkSession, d: str) -> DataFrame:
    """Rejected orders that no later or earlier message got through, to save the sale."""
    ensure_utc(spark)
    return CU.lost_orders(materialize(V.decode_orders(TB.order_intake(spark, d)), "decoded"))


def order_receipts(spark: SparkSession, d: str) -> DataFrame:
    """A queued receipt per accepted order message."""
    return V.order_receipts(_accepted(spark, d))


def strict_amount_validation(spark: SparkSession, d: str) -> DataFrame:
    """Order validation where an amount sent as text is rejected."""
    ensure_utc(spark)
    return V.validate_orders(TB.order_intake(spark, d), strict=True)


def decode_intake_stream(spark: SparkSession, d: str) -> DataFrame:
    """The order topic read as a stream from the start and decoded into typed columns, dropping none."""
    ensure_utc(spark)
    work = new_work_dir(spark, "decode-intake")
    stream = ST.read_message_stream(spark, TB.table_path(d, "order_intake"), ST.INTAKE_SCHEMA)
    decoded = V.decode_orders(stream).select(
        "request_id", "topic_partition", "msg_key", "created_at", "malformed",
        "order_id", "user_id", "country_code", "product", "amount")
    q = (decoded.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(f"{work}/out"))
    ST.run_to_completion(q)
    return spark.read.schema(decoded.schema).parquet(f"{work}/out")


def publish_accepted_orders(spark: SparkSession, d: str) -> DataFrame:
    """Accepted orders written as JSON messages keyed by country, numbered in time order per key."""
    return MS.publish_accepted_orders(_accepted(spark, d), new_work_dir(spark, "orders-topic"))


def intake_orders(spark: SparkSession, d: str) -> DataFrame:
    """The intake job: publish accepted orders, quarantine rejects, answer every message."""
    ensure_utc(spark)
    work = new_work_dir(spark, "intake")
    out = IN.intake_orders(TB.order_intake(spark, d), f"{work}/published", f"{work}/quarantine")
    out.write.parquet(f"{work}/outcomes")
    return spark.read.parquet(f"{work}/outcomes")


def approved_revenue_slice(spark: SparkSession, d: str) -> DataFrame:
    """Validate, screen and report approved revenue per country straight from intake."""
    ensure_utc(spark)
    return FL.approved_revenue_slice(TB.order_intake(spark, d), TB.risk_flags(spark, d))


def order_flow(spark: SparkSession, d: str, work: str | None = None) -> DataFrame:
    """The whole flow: intake, streaming screening, upsert into the ledger, report refresh; returns the ledger.

    With the ``work`` folder of a run that stopped, it goes on from there.
    """
    ensure_utc(spark)
    store = RunStore(spark, work or new_work_dir(spark, "order-flow"))
    return FL.order_flow(store, TB.table_path(d, "order_intake"), _live_risk_list(spark, d), TB.velocity_state(spark, d),
                         TB.stored_ledger(spark, d))


# Drain and ledger ---------------------------------------------------------------

def decode_screened_stream(spark: SparkSession, d: str) -> DataFrame:
    """The screened topic read as its own stream and decoded, redeliveries included."""
    ensure_utc(spark)
    work = new_work_dir(spark, "decode-screened")
    stream = ST.read_message_stream(spark, TB.table_path(d, "screened_feed"), ST.SCREENED_SCHEMA)
    decoded = LG.decode_screened(stream).select(
        "msg_offset", "msg_partition", "msg_key", "published_at", "malformed", "order_id", "user_id",
        "country_code", "product", "amount", "status", "reason", "timestamp_text")
    q = (decoded.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .trigger(availableNow=True).start(f"{work}/out"))
    ST.run_to_completion(q)
    return spark.read.schema(decoded.schema).parquet(f"{work}/out")


def normalize_records(spark: SparkSession, d: str) -> DataFrame:
    """Screened records as ledger rows (plus reason), one per msg_offset."""
    ensure_utc(spark)
    return LG.normalize_records(TB.screened_feed(spark, d))


def skip_malformed(spark: SparkSession, d: str) -> DataFrame:
    """Screened records that cannot become ledger rows, with the first failing check, as written to the quarantine."""
    ensure_utc(spark)
    return materialize(LG.skip_malformed(TB.screened_feed(spark, d)), "malformed-records")


def upsert_orders(spark: SparkSession, d: str) -> DataFrame:
    """The stored ledger with every screened record upserted by order_id, written as its new version."""
    ensure_utc(spark)
    return materialize(LG.upsert_orders(TB.stored_ledger(spark, d), TB.screened_feed(spark, d)), "ledger-version")


def order_history(spark: SparkSession, d: str) -> DataFrame:
    """Every state each order has had in the ledger, and since when."""
    ensure_utc(spark)
    records = LG.normalize_records(TB.screened_feed(spark, d), also=("published_at",))
    return LG.order_history(LG.base_rows(TB.stored_ledger(spark, d)), records)


def ledger_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    """Screened orders that the ledger lacks or holds with other values, as after a lost write."""
    ensure_utc(spark)
    records = LG.normalize_records(TB.screened_feed(spark, d), distinct=False)
    return LG.ledger_differences(TB.typed_ledger(TB.stored_ledger(spark, d)), records)


def approved_only_ledger(spark: SparkSession, d: str) -> DataFrame:
    """As upsert_orders, storing only records whose status is APPROVED."""
    ensure_utc(spark)
    return LG.upsert_orders(TB.stored_ledger(spark, d), TB.screened_feed(spark, d), approved_only=True)


def drain_to_ledger(spark: SparkSession, d: str) -> DataFrame:
    """The drain worker over all available screened records; returns the final ledger."""
    ensure_utc(spark)
    base = LG.base_rows(TB.stored_ledger(spark, d))
    return DR.drain_to_ledger(spark, TB.table_path(d, "screened_feed"), base, new_work_dir(spark, "drain"))


def drain_and_refresh(spark: SparkSession, d: str) -> DataFrame:
    """The drain refreshing the reports after every micro-batch; returns approved revenue per country."""
    ensure_utc(spark)
    work = new_work_dir(spark, "drain-refresh")
    base = LG.base_rows(TB.stored_ledger(spark, d))

    def refresh(ledger: DataFrame, batch_id: int) -> None:
        RF.refresh_once(ledger, f"{work}/snapshots", version=int(batch_id) + 1, computed=True)

    final = DR.drain_to_ledger(spark, TB.table_path(d, "screened_feed"), base, work, after_batch=refresh)
    return RP.approved_revenue_by_country(final)


def create_ledger(spark: SparkSession, d: str, buckets: int = 3) -> DataFrame:
    """Create the bucketed ledger table when absent; an existing table is returned unchanged."""
    ensure_utc(spark)
    # One table per ledger folder.
    table = "order_ledger_" + hashlib.sha1(d.rstrip("/").encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=TB.table_path(d, "order_ledger"), source="parquet")
    return LG.create_ledger(spark, table, new_work_dir(spark, "ledger-table"), buckets)


def scan_ledger(spark: SparkSession, d: str) -> DataFrame:
    """The ledger with typed columns, registered as the order_ledger view."""
    return _ledger(spark, d)


def ledger_compaction(spark: SparkSession, d: str, buckets: int = 3) -> DataFrame:
    """Upserted ledger written as a new bucketed table version."""
    ensure_utc(spark)
    work = new_work_dir(spark, "ledger-compaction")
    rows = LG.upsert_orders(TB.stored_ledger(spark, d), TB.screened_feed(spark, d))
    name = "order_ledger_" + work.rsplit("-", 1)[-1]
    return LG.write_bucketed_version(rows, name, f"{work}/v1", buckets)


# Reports ----------------------------------------------------------------------

def revenue_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Revenue per country over all statuses, to cents, highest first."""
    return RP.revenue_by_country(_ledger(spark, d))


def orders_by_status(spark: SparkSession, d: str) -> DataFrame:
    """Order count per status."""
    return RP.orders_by_status(_ledger(spark, d))


def revenue_by_product(spark: SparkSession, d: str) -> DataFrame:
    """Revenue per product over all statuses, to cents, highest first."""
    return RP.revenue_by_product(_ledger(spark, d))


def approved_orders(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows whose status is exactly APPROVED."""
    return RP.approved_orders(_ledger(spark, d))


def approved_revenue_by_country(spark: SparkSession, d: str) -> DataFrame:
    """Approved revenue per country, to cents, highest first."""
    return RP.approved_revenue_by_country(_ledger(spark, d))


def approved_revenue_by_product(spark: SparkSession, d: str) -> DataFrame:
    """Approved revenue per product, to cents, highest first."""
    return RP.approved_revenue_by_product(_ledger(spark, d))


def kpi_total_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Sum of the rounded per-country approved totals."""
    return RP.kpi_total_revenue(_ledger(spark, d))


def kpi_total_orders(spark: SparkSession, d: str) -> DataFrame:
    """Number of ledger orders, any status."""
    return RP.kpi_total_orders(_ledger(spark, d))


def kpi_average_ticket(spark: SparkSession, d: str) -> DataFrame:
    """Exact mean amount of the ten most recent orders."""
    return RP.kpi_average_ticket(_ledger(spark, d))


def status_share(spark: SparkSession, d: str) -> DataFrame:
    """Order count and percentage per status."""
    return RP.status_share(_ledger(spark, d))


def refresh_summary(spark: SparkSession, d: str) -> DataFrame:
    """Countries and products with approved revenue, and total orders."""
    return RP.refresh_summary(_ledger(spark, d))


def recent_orders(spark: SparkSession, d: str) -> DataFrame:
    """The ten most recent orders, newest first."""
    return RP.recent_orders(_ledger(spark, d))


def recent_orders_view(spark: SparkSession, d: str, column: str = "status", value: str = "BLOCKED") -> DataFrame:
    """Recent orders filtered after the limit by one column value, with the shown count."""
    return RP.recent_orders_view(_ledger(spark, d), column, value)


def orders_by_status_reason(spark: SparkSession, d: str) -> DataFrame:
    """Order counts per status and reason over the upserted ledger."""
    ensure_utc(spark)
    return RP.orders_by_status_reason(LG.upsert_orders(TB.stored_ledger(spark, d), TB.screened_feed(spark, d)))


def top_products(spark: SparkSession, d: str, limit: int = 5) -> DataFrame:
    """The products with the highest approved revenue, ranked."""
    return RP.top_products(_ledger(spark, d), limit)


def revenue_in_period(spark: SparkSession, d: str, since: str = PERIOD[0], until: str = PERIOD[1]) -> DataFrame:
    """Approved revenue per country for orders screened in [since, until)."""
    return RP.revenue_in_period(_ledger(spark, d), since, until)


def filtered_reports(spark: SparkSession, d: str) -> DataFrame:
    """Orders and revenue per country and status, restricted to chosen values."""
    return RP.filtered_reports(_ledger(spark, d), REPORT_COUNTRIES, REPORT_STATUSES)


def ledger_sql_reports(spark: SparkSession, d: str) -> DataFrame:
    """The three saved SQL reports stacked as (report, group_value, value)."""
    _ledger(spark, d)
    timings: dict[str, float] = {}
    return RF.ledger_sql_reports(spark, "order_ledger", timings)


def sql_report(spark: SparkSession, d: str, name: str = "revenue_by_country") -> DataFrame:
    """One saved SQL report run over the ledger view."""
    _ledger(spark, d)
    return RF.saved_report(spark, name, "order_ledger")


# Risk list --------------------------------------------------------------------

def seed_risk_countries(spark: SparkSession, d: str) -> DataFrame:
    """The stored risk list merged with the fixed seed, stored as the current list."""
    path = new_work_dir(spark, "risk-list")
    _seeded(spark, d).write.parquet(path)
    return spark.read.parquet(path)


def validate_risk_updates(spark: SparkSession, d: str) -> DataFrame:
    """Risk-list change requests that pass the schema."""
    ensure_utc(spark)
    return _updates(spark, d)


def update_risk_countries(spark: SparkSession, d: str) -> DataFrame:
    """Accepted change requests appended to the change log and echoed back."""
    ensure_utc(spark)
    accepted = _updates(spark, d)
    work = new_work_dir(spark, "risk-changes")
    R.append_to_change_log(accepted, f"{work}/change-log")
    V.risk_update_rejections(TB.risk_updates(spark, d)).write.parquet(f"{work}/rejected")
    return R.update_risk_countries(accepted)


def current_risk_list(spark: SparkSession, d: str) -> DataFrame:
    """The seeded list with every accepted request applied, last write per country winning."""
    ensure_utc(spark)
    return R.current_risk_list(_seeded(spark, d), _updates(spark, d))


def risk_list_history(spark: SparkSession, d: str) -> DataFrame:
    """When each country was on or off the risk list, and the orders and money each period touched."""
    return R.risk_list_history(_accepted(spark, d), _seeded(spark, d), _updates(spark, d))


def risk_country_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Risk flag of each accepted order against the seeded list."""
    flagged = R.risk_country_lookup(_accepted(spark, d), _seeded(spark, d))
    return flagged.select("request_id", "country_code", "is_risk")


def risk_lookup_as_of(spark: SparkSession, d: str) -> DataFrame:
    """Risk flag of each accepted order as the list stood at the order's time."""
    tagged = R.risk_lookup_as_of(_accepted(spark, d), _seeded(spark, d), _updates(spark, d))
    return tagged.select("request_id", "ts", "country_code", "is_risk", "update_id")


# Screening --------------------------------------------------------------------

def velocity_check(spark: SparkSession, d: str) -> DataFrame:
    """The anchored velocity verdict of each non-risky accepted order."""
    return VE.velocity_check(_nonrisky(spark, d))


def velocity_rule_backtest(spark: SparkSession, d: str) -> DataFrame:
    """What other windows and limits of the velocity rule would have blocked on past orders."""
    return VE.velocity_backtest(_nonrisky(spark, d))


def velocity_hot_user_chunks(spark: SparkSession, d: str, hot_user_rows: int = 200_000) -> DataFrame:
    """Velocity verdicts for a log in which one account never stops ordering, from saved counters of any time."""
    ensure_utc(spark)
    accepted = V.validate_orders(TB.order_intake(spark, d, "bot_intake"))
    nonrisky = R.risk_country_lookup(accepted, _seeded(spark, d)).where(~F.col("is_risk"))
    saved = VE.parse_saved_state(TB.velocity_state(spark, d, "bot_state"))
    return VE.velocity_check(nonrisky, ScreeningConfig(hot_user_rows=hot_user_rows), saved=saved)


def calendar_minute_velocity(spark: SparkSession, d: str) -> DataFrame:
    """Velocity variant counting orders per UTC calendar minute."""
    return VE.calendar_minute_velocity(_nonrisky(spark, d))


def screen_orders(spark: SparkSession, d: str) -> DataFrame:
    """Country rule, then velocity rule, for every accepted order."""
    return SC.screen_orders(_accepted(spark, d), _seeded(spark, d))


def resent_order_audit(spark: SparkSession, d: str) -> DataFrame:
    """Orders sent more than once, with their first and last amount and verdict by arrival."""
    return RP.resent_orders(screen_orders(spark, d))


def customer_lockouts(spark: SparkSession, d: str) -> DataFrame:
    """Times in which a customer got no order through, with their worth and end."""
    return CU.customer_lockouts(screen_orders(spark, d))


def enrich_orders(spark: SparkSession, d: str) -> DataFrame:
    """Screened orders as the screener passes them on, with the screening time."""
    return SC.enrich_orders(SC.screen_orders(_accepted(spark, d), _seeded(spark, d)))


def publish_screened(spark: SparkSession, d: str) -> DataFrame:
    """Every screened order written as a JSON message keyed by country."""
    screened = SC.screen_orders(_accepted(spark, d), _seeded(spark, d))
    topic = new_work_dir(spark, "screened-topic")
    MS.publish_screened(screened, topic)
    return spark.read.parquet(topic)


def screening_with_risk_history(spark: SparkSession, d: str) -> DataFrame:
    """Screening with the risk list as it stood at each order's time."""
    return SC.screen_with_risk_history(_accepted(spark, d), _seeded(spark, d), _updates(spark, d))


def amount_limit_screening(spark: SparkSession, d: str, max_amount: float = AMOUNT_LIMIT) -> DataFrame:
    """Screening with a price limit between the country and velocity rules."""
    return SC.screen_orders(_accepted(spark, d), _seeded(spark, d), ScreeningConfig(max_amount=max_amount))


def resume_screening(spark: SparkSession, d: str) -> DataFrame:
    """Screening that starts each user from the saved velocity counters."""
    return SC.screen_orders(_accepted(spark, d), _seeded(spark, d), saved=_saved(spark, d))


def velocity_state_after(spark: SparkSession, d: str) -> DataFrame:
    """Per-user velocity counters after all accepted orders, as saved for a restart."""
    saved = _saved(spark, d)
    scored = VE.anchored_velocity(_nonrisky(spark, d).select("request_id", "user_id", "ts"), saved=saved)
    return materialize(VE.final_state(scored, saved), "velocity-state")


def velocity_check_stream(spark: SparkSession, d: str, evict_after_seconds: float | None = None) -> DataFrame:
    """The velocity rule over the order topic as a stream, counters kept between micro-batches."""
    ensure_utc(spark)
    store = RunStore(spark, new_work_dir(spark, "velocity-stream"), evict_after_seconds=evict_after_seconds)
    requests = spark.createDataFrame([], REQUESTS_SCHEMA)
    ST.run_to_completion(start_screener(store, TB.table_path(d, "order_intake"), lambda: (_seeded(spark, d), requests)))
    return store.velocity_verdicts()


def velocity_state_expiry(spark: SparkSession, d: str, evict_after_seconds: float = 60.0) -> DataFrame:
    """The streaming velocity rule giving up the counters of closed windows; late orders still get a verdict."""
    return velocity_check_stream(spark, d, evict_after_seconds)


def screen_order_stream(spark: SparkSession, d: str) -> DataFrame:
    """The screening worker as chained streaming queries; returns every verdict."""
    ensure_utc(spark)
    return run_screener(spark, TB.table_path(d, "order_intake"), new_work_dir(spark, "screener"),
                        _live_risk_list(spark, d), TB.velocity_state(spark, d))


def late_order_corrections(spark: SparkSession, d: str, topic: str | None = None) -> DataFrame:
    """Live verdicts that change once late orders are taken at their own time, published like any verdict."""
    ensure_utc(spark)
    work = new_work_dir(spark, "late-orders")
    state = TB.velocity_state(spark, d, "bot_state")
    live = run_screener(spark, TB.table_path(d, "bot_intake"), f"{work}/live", _live_risk_list(spark, d), state)
    found = materialize(SC.settled_corrections(live, saved=VE.parse_saved_state(state)), "corrections")
    status = F.when(F.col("settled_reason") == "OK", SC.APPROVED).otherwise(SC.BLOCKED)
    MS.publish_screened(found.withColumns({"status": status, "reason": F.col("settled_reason")}), topic or f"{work}/topic")
    return found


# Runs that continue each other -------------------------------------------------

#: Ends of the scheduled runs but the last.
RUN_ENDS = ("2025-03-11T00:00:00Z", "2025-03-21T00:00:00Z")


def scheduled_screening_runs(spark: SparkSession, d: str, ends: tuple[str, ...] = RUN_ENDS,
                             work: str | None = None) -> DataFrame:
    """Screening as scheduled runs over closed periods, each going on from what the run before stored.

    With the ``work`` folder of earlier runs, those are not repeated.
    """
    ensure_utc(spark)
    store = RunStore(spark, work or new_work_dir(spark, "scheduled-screening"), order="time")
    intake, requests = TB.order_intake(spark, d, "bot_intake"), _updates(spark, d)
    bounds = [None, *(F.to_timestamp(F.lit(end)) for end in ends), None]
    found = []
    for run, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
        period, posted = intake, requests
        if start is not None:
            period = period.where(F.col("created_at") >= start)
        if end is not None:
            period, posted = period.where(F.col("created_at") < end), posted.where(F.col("posted_at") < end)
        verdicts = FL.scheduled_run(store, run, period, TB.risk_flags(spark, d), posted,
                                    TB.velocity_state(spark, d, "bot_state"))
        found.append(verdicts.withColumn("run", F.lit(run)))
    return reduce(DataFrame.unionByName, found)

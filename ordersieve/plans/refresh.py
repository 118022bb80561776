"""The report refresh job and the saved ad-hoc report job.

A refresh reads one ledger version, computes the four dashboard reports from
it and publishes them together as one snapshot version. A failed cycle
publishes nothing; the previous complete version stays visible.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators import reports as RP
from ordersieve.session import materialize, scratch_space
from ordersieve.sources import snapshots as S

log = logging.getLogger(__name__)


def compute_reports(ledger: DataFrame) -> dict[str, DataFrame]:
    """The four dashboard reports from one ledger version (each computed on its own)."""
    return {
        "analytics_by_country": RP.approved_revenue_by_country(ledger),
        "analytics_by_status": RP.orders_by_status(ledger),
        "analytics_by_product": RP.approved_revenue_by_product(ledger),
        "recent_orders": RP.recent_orders(ledger),
    }


def refresh_once(ledger: DataFrame, snapshot_root: str, version: int | None = None,
                 ledger_version: int | None = None, computed: bool = False) -> DataFrame:
    """Compute the four reports from one ledger version and publish them; returns the manifest.

    ``ledger`` reads immutable files listed when it was created, so every
    report sees the same version without copying it. The three grouped reports
    come from one scan (grouping sets); only their small result is cached
    while the snapshots are written. Recent orders is a distributed top-k.

    A ``computed`` ledger is not stored yet, such as the result of an upsert.
    It is written once for all reports, and the copy is deleted afterwards.
    """
    if computed:
        with scratch_space(ledger.sparkSession):
            copy = materialize(ledger.select(*RP.LEDGER_VIEW_COLUMNS), "ledger-to-report")
            return refresh_once(copy, snapshot_root, version, ledger_version)
    aggregates = RP.dashboard_aggregates(ledger).persist()
    try:
        reports = RP.split_dashboard_aggregates(aggregates)
        reports["recent_orders"] = RP.recent_orders(ledger)
        return S.publish_snapshots(reports, snapshot_root, version, ledger_version)
    finally:
        aggregates.unpersist()


def refresh_loop(load_ledger, snapshot_root: str, interval_seconds: float = 5.0, cycles: int | None = None) -> int:
    """Refresh again and again; a failed cycle is logged and the next one runs.

    ``load_ledger`` returns the current ledger DataFrame. Returns the number of
    successful cycles.
    """
    done = 0
    n = 0
    while cycles is None or n < cycles:
        n += 1
        try:
            refresh_once(load_ledger(), snapshot_root)
            done += 1
        except Exception:
            log.exception("report refresh failed; keeping the last good snapshots")
        if cycles is None or n < cycles:
            time.sleep(interval_seconds)
    return done


def saved_report(spark: SparkSession, name: str, view: str = "order_ledger") -> DataFrame:
    """Run one saved SQL query over the registered ledger view."""
    return spark.sql(RP.SAVED_QUERIES[name].format(view=view))


def ledger_sql_reports(spark: SparkSession, view: str = "order_ledger", timings: dict | None = None) -> DataFrame:
    """The three saved queries stacked as (report, group_value, value).

    When ``timings`` is given, each query is run and written once, and its
    elapsed seconds are recorded there.
    """
    parts = []
    for name, key, val in (("revenue_by_country", "country_code", "total_revenue"),
                           ("orders_by_status", "status", "total_orders"),
                           ("revenue_by_product", "product", "total_revenue")):
        df = saved_report(spark, name, view)
        if timings is not None:
            t0 = time.perf_counter()
            df = materialize(df, name.replace("_", "-"))
            timings[name] = time.perf_counter() - t0
            log.info("saved query %s took %.3f s", name, timings[name])
        parts.append(df.select(F.lit(name).alias("report"), F.col(key).alias("group_value"),
                               F.col(val).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

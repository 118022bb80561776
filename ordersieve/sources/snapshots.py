"""Versioned report snapshots that readers see only when complete.

Each attempt at a refresh writes its reports to a folder of its own and then a
manifest row per report, with that folder, under ``manifest/v=<version>``.
Readers take the newest version present in the manifest, so an attempt that
was cut off is never read, and a version never changes once it is published.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.timestamps import to_iso_utc
from ordersieve.sources.streams import path_exists

REPORT_SCHEMAS = {
    "analytics_by_country": "country_code string, total_revenue double",
    "analytics_by_status": "status string, total_orders bigint",
    "analytics_by_product": "product string, total_revenue double",
    "recent_orders": ("order_id string, user_id string, country_code string, product string, amount double, "
                      "status string, timestamp timestamp"),
}


MANIFEST_SCHEMA = "snapshot string, rows bigint, folder string, ledger_version bigint, orders bigint"


def _latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(f"{root}/manifest").agg(F.max("v")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return None if row is None or row[0] is None else int(row[0])


def publish_snapshots(reports: dict[str, DataFrame], root: str, version: int | None = None,
                      ledger_version: int | None = None) -> DataFrame:
    """Write the reports as one new version, unless it is published already; returns its (snapshot, rows).

    The manifest also keeps the version of the ledger that the reports were
    computed from, and how many orders it held by the report of statuses.
    """
    spark = next(iter(reports.values())).sparkSession
    if version is None:
        latest = _latest_version(spark, root)
        version = max(int(time.time() * 1000), (latest or 0) + 1)
    manifest = f"{root}/manifest/v={version}"
    if not path_exists(spark, f"{manifest}/_SUCCESS"):
        counts, attempt = [], uuid.uuid4().hex[:12]
        for name, df in reports.items():
            folder = f"data/v={version}/{attempt}/{name}"
            df.write.parquet(f"{root}/{folder}")
            counts.append((name, spark.read.parquet(f"{root}/{folder}").count(), folder))
        orders = None
        if "analytics_by_status" in reports:
            stored = spark.read.parquet(f"{root}/data/v={version}/{attempt}/analytics_by_status")
            orders = stored.agg(F.coalesce(F.sum("total_orders"), F.lit(0))).first()[0]
        spark.createDataFrame([(*c, ledger_version, orders) for c in counts], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(manifest)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).select("snapshot", "rows")


def read_snapshot(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The named report from a complete version, by default the newest; empty and typed before any."""
    version = _latest_version(spark, root) if version is None else version
    if version is None:
        return spark.createDataFrame([], REPORT_SCHEMAS[name])
    entry = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root}/manifest/v={version}").where(
        F.col("snapshot") == name).first()
    if entry is None:
        return spark.createDataFrame([], REPORT_SCHEMAS[name])
    return spark.read.schema(REPORT_SCHEMAS[name]).parquet(f"{root}/{entry.folder}")


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest complete version as (snapshot, row JSON) pairs."""
    frames = []
    for name in REPORT_SCHEMAS:
        df = read_snapshot(spark, root, name)
        cols = [to_iso_utc(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        frames.append(df.select(F.lit(name).alias("snapshot"),
                                F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per complete snapshot version: ledger_version, version, rows of each report, orders in the ledger."""
    if _latest_version(spark, root) is None:
        found = spark.createDataFrame([], f"{MANIFEST_SCHEMA}, v bigint")
    else:
        found = spark.read.schema(f"{MANIFEST_SCHEMA}, v bigint").parquet(f"{root}/manifest")
    return found.groupBy("ledger_version", F.col("v").alias("version"), "orders").agg(
        *(F.sum(F.when(F.col("snapshot") == name, F.col("rows"))).alias(name) for name in REPORT_SCHEMAS)
    ).select("ledger_version", "version", *REPORT_SCHEMAS, "orders")

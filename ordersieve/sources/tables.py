"""Readers for the order-screening tables stored as Parquet.

Only the columns a job needs are selected, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.timestamps import parse_iso

TABLES = ("order_intake", "screened_feed", "order_ledger", "velocity_state", "risk_flags", "risk_updates")

LEDGER_COLUMNS = ("order_id", "user_id", "country_code", "product", "amount", "status", "timestamp")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Large inputs arrive in thousands of splits and are left alone; a small
    file (one row group) would otherwise leave the CPU-heavy JSON decoding to
    a single task. The round-robin shuffle then moves only that small input.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def order_intake(spark: SparkSession, data_dir: str, table: str = "order_intake") -> DataFrame:
    """Raw order messages: request_id, created_at, topic_partition, msg_key, body."""
    return spread_small_input(read_table(spark, data_dir, table)).select(
        F.col("request_id").cast("bigint"),
        F.col("created_at").cast("timestamp"),
        F.col("topic_partition").cast("int"),
        F.col("msg_key").cast("string"),
        F.col("body").cast("string"),
    )


def screened_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened records: msg_offset, msg_partition, msg_key, published_at, value."""
    return spread_small_input(read_table(spark, data_dir, "screened_feed")).select(
        F.col("msg_offset").cast("bigint"),
        F.col("msg_partition").cast("int"),
        F.col("msg_key").cast("string"),
        F.col("published_at").cast("timestamp"),
        F.col("value").cast("string"),
    )


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger as stored, with the timestamp still as text."""
    return read_table(spark, data_dir, "order_ledger").select(*LEDGER_COLUMNS)


def typed_ledger(ledger_text: DataFrame) -> DataFrame:
    """Ledger rows with the timestamp read as an instant (null when unreadable)."""
    return ledger_text.select(
        "order_id", "user_id", "country_code", "product",
        F.col("amount").cast("double"), "status",
        parse_iso(F.col("timestamp")).alias("timestamp"),
    )


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_flags").select(
        F.col("country_code").cast("string"), F.col("is_risk").cast("boolean"))


def risk_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_updates").select(
        F.col("update_id").cast("bigint"), F.col("posted_at").cast("timestamp"),
        F.col("body").cast("string"))


def velocity_state(spark: SparkSession, data_dir: str, table: str = "velocity_state") -> DataFrame:
    return read_table(spark, data_dir, table).select(
        F.col("user_id").cast("string"), F.col("state").cast("string"))

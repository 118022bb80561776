"""The risk list: seeding, change requests, lookups and as-of lookups.

The risk list maps an exact country code (case and spaces count) to a flag.
Seeding forces four countries risky and adds nine others as not risky only
when absent. Change requests are kept as an append-only log; the request with
the greatest (posted_at, update_id) for a country wins, and it applies to
orders at or after its posting time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import exact_totals
from ordersieve.operators.joins import broadcast_if_small, join_periods
from ordersieve.sources.streams import path_exists

# Countries forced risky by every seeding run.
FORCED_RISKY = ("PA", "SV", "CL", "NI")
# Countries added as not risky when the stored list lacks them.
DEFAULT_SAFE = ("CR", "US", "MX", "AR", "BR", "CO", "PE", "GT", "HN")


def seed_frame(spark: SparkSession) -> DataFrame:
    rows = [(c, True, True) for c in FORCED_RISKY] + [(c, False, False) for c in DEFAULT_SAFE]
    return spark.createDataFrame(rows, "country_code string, seed_risk boolean, forced boolean")


def seed_risk_countries(stored: DataFrame) -> DataFrame:
    """Merge the fixed seed into the stored list; idempotent."""
    spark = stored.sparkSession
    seed = seed_frame(spark)
    merged = stored.join(seed, "country_code", "full_outer")
    return merged.select(
        "country_code",
        F.when(F.col("forced"), F.lit(True))
        .otherwise(F.coalesce(F.col("is_risk"), F.col("seed_risk"))).alias("is_risk"),
    )


def latest_requests(accepted_updates: DataFrame) -> DataFrame:
    """Per country, the deciding request: greatest (posted_at, update_id)."""
    return accepted_updates.groupBy("country_code").agg(
        F.max_by(F.struct("is_risk", "update_id"), F.struct("posted_at", "update_id")).alias("w")
    ).select("country_code", F.col("w.is_risk").alias("is_risk"), F.col("w.update_id").alias("last_update_id"))


def current_risk_list(seeded: DataFrame, accepted_updates: DataFrame) -> DataFrame:
    """Seeded list with every accepted request applied, the last write per country winning."""
    latest = latest_requests(accepted_updates).withColumnRenamed("is_risk", "req_risk")
    return seeded.join(latest, "country_code", "full_outer").select(
        "country_code",
        F.coalesce(F.col("req_risk"), F.col("is_risk")).alias("is_risk"),
        "last_update_id",
    )


def risk_country_lookup(orders: DataFrame, seeded: DataFrame) -> DataFrame:
    """Add ``is_risk`` (never null) by exact country code against a fixed list."""
    flags = broadcast_if_small(seeded.select("country_code", F.col("is_risk").alias("_flag")))
    return (orders.join(flags, "country_code", "left")
            .withColumn("is_risk", F.coalesce(F.col("_flag"), F.lit(False))).drop("_flag"))


def risk_intervals(accepted_updates: DataFrame) -> DataFrame:
    """Validity ranges [valid_from, valid_to) of each request, per country.

    Two requests posted at the same time give the earlier one an empty range,
    so the greater update_id decides from that instant on.
    """
    w = Window.partitionBy("country_code").orderBy("posted_at", "update_id")
    return accepted_updates.select(
        "country_code", "update_id", "is_risk",
        F.col("posted_at").alias("valid_from"),
        F.lead("posted_at").over(w).alias("valid_to"),
    )


def risk_lookup_as_of(orders: DataFrame, seeded: DataFrame, accepted_updates: DataFrame,
                      time_col: str = "ts") -> DataFrame:
    """Add ``is_risk`` and the deciding ``update_id`` as the list stood at each order's time."""
    ranges = risk_intervals(accepted_updates).select(
        "country_code", F.col("update_id").alias("_r_id"), F.col("is_risk").alias("_r_risk"), "valid_from", "valid_to")
    tagged = join_periods(orders, ranges, "country_code", F.col(time_col)).drop("valid_from", "valid_to")
    flags = broadcast_if_small(seeded.select(F.col("country_code").alias("_s_cc"), F.col("is_risk").alias("_s_risk")))
    tagged = tagged.join(flags, F.col("country_code") == F.col("_s_cc"), "left")
    return tagged.select(
        *orders.columns,
        F.coalesce(F.col("_r_risk"), F.col("_s_risk"), F.lit(False)).alias("is_risk"),
        F.col("_r_id").alias("update_id"),
    )


def risk_periods(seeded: DataFrame, accepted_updates: DataFrame) -> DataFrame:
    """Per country, the longest periods [valid_from, valid_to) with one flag.

    The seeded flag opens with a null valid_from; the last period has a null
    valid_to. A request that repeats the current flag opens no period, and of
    requests posted at the same time only the last counts.
    """
    posted = accepted_updates.groupBy("country_code", F.col("posted_at").alias("valid_from")).agg(
        F.max_by("is_risk", "update_id").alias("is_risk"))
    flags = seeded.select("country_code", F.lit(None).cast("timestamp").alias("valid_from"), "is_risk").unionByName(posted)
    w = Window.partitionBy("country_code").orderBy(F.asc_nulls_first("valid_from"))
    changes = flags.withColumn("_before", F.lag("is_risk").over(w)).where(~F.col("_before").eqNullSafe(F.col("is_risk")))
    return changes.select("country_code", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "is_risk")


def risk_list_history(orders: DataFrame, seeded: DataFrame, accepted_updates: DataFrame) -> DataFrame:
    """Each risk period with the number and amount of the orders made in it; periods without orders stay."""
    periods = risk_periods(seeded, accepted_updates)
    touched = join_periods(orders.select("country_code", "ts", "amount"), periods, "country_code", F.col("ts"), "inner").select(
        *periods.columns, "amount", F.lit(1).alias("_n"))
    opened = periods.select("*", F.lit(None).cast("double").alias("amount"), F.lit(0).alias("_n"))
    return exact_totals(touched.unionByName(opened), periods.columns, F.col("amount"), "total", orders=F.col("_n")).select(
        *periods.columns, "orders", F.coalesce("total", F.lit(0.0)).alias("amount"))


def update_risk_countries(accepted_updates: DataFrame) -> DataFrame:
    """Echo of each accepted request, as the change-request endpoint answers."""
    return accepted_updates.select("update_id", F.lit("updated").alias("status"), "country_code", "is_risk")


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every request in the change log; none before the first append."""
    schema = "update_id bigint, posted_at timestamp, country_code string, is_risk boolean"
    if not path_exists(spark, f"{log_path}/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)


def append_to_change_log(accepted_updates: DataFrame, log_path: str) -> DataFrame:
    """Append requests not yet in the change log (by update_id); return the whole log.

    The log is a Parquet folder; a request already logged is skipped, so a
    retried append adds nothing.
    """
    spark = accepted_updates.sparkSession
    fresh = accepted_updates
    if path_exists(spark, f"{log_path}/_SUCCESS"):
        logged = spark.read.parquet(log_path).select("update_id")
        fresh = accepted_updates.join(logged, "update_id", "left_anti")
    fresh = fresh.dropDuplicates(["update_id"])
    fresh.write.mode("append").parquet(log_path)
    return spark.read.parquet(log_path)

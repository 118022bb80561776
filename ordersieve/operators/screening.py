"""Screening: risky country first, then an optional price limit, then velocity.

The first rule that hits sets the reason. Orders blocked by an earlier rule
use no velocity allowance, so the velocity rule runs over the remaining
orders only. Screening time is the order's own time, never the wall clock,
so a rerun gives the same verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.operators import risk as R
from ordersieve.operators.velocity import anchored_velocity
from ordersieve.session import materialize

RISK_COUNTRY = "RISK_COUNTRY"
SUSPICIOUS_AMOUNT = "SUSPICIOUS_AMOUNT"
APPROVED, BLOCKED = "APPROVED", "BLOCKED"

SCREENED_COLUMNS = ("request_id", "order_id", "user_id", "country_code", "product", "amount", "ts",
                    "status", "reason")


def apply_rules(flagged: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                saved: DataFrame | None = None, order: str = "time") -> DataFrame:
    """Screen orders that already carry ``is_risk``; adds status and reason.

    anchor and velocity_count hold the user's counters after the order, null
    where the velocity rule was not reached.
    """
    pre_reason = F.when(F.col("is_risk"), F.lit(RISK_COUNTRY))
    if cfg.max_amount is not None:
        pre_reason = pre_reason.when(F.col("amount") > F.lit(float(cfg.max_amount)), F.lit(SUSPICIOUS_AMOUNT))
    # Both branches below read the flagged orders; decode them once.
    staged = materialize(flagged.withColumn("_pre", pre_reason), "screening-input")
    early = staged.where(F.col("_pre").isNotNull()).withColumn("reason", F.col("_pre"))
    rest = staged.where(F.col("_pre").isNull())
    checked = anchored_velocity(rest, cfg, saved=saved, order=order, materialize=False).withColumn("reason", F.col("verdict"))
    cols = [*flagged.columns, "reason"]
    both = early.select(*cols).unionByName(checked.select(*cols, "anchor", "velocity_count"), allowMissingColumns=True)
    return both.withColumn(
        "status", F.when(F.col("reason") == "OK", F.lit(APPROVED)).otherwise(F.lit(BLOCKED)))


def screen_orders(accepted: DataFrame, seeded: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                  saved: DataFrame | None = None, order: str = "time") -> DataFrame:
    """Screen accepted orders against a fixed (seeded) risk list."""
    flagged = R.risk_country_lookup(accepted, seeded)
    return apply_rules(flagged, cfg, saved=saved, order=order).select(*SCREENED_COLUMNS)


def screen_with_risk_history(accepted: DataFrame, seeded: DataFrame, accepted_updates: DataFrame,
                             cfg: ScreeningConfig = DEFAULT_SCREENING, *, saved: DataFrame | None = None,
                             order: str = "time") -> DataFrame:
    """Screen with the risk list as it stood at each order's time."""
    flagged = R.risk_lookup_as_of(accepted, seeded, accepted_updates).drop("update_id")
    return apply_rules(flagged, cfg, saved=saved, order=order).select(*SCREENED_COLUMNS)


def settled_corrections(live: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                        saved: DataFrame | None = None) -> DataFrame:
    """Verdicts of live screening that differ once every order is taken at its own time.

    Live screening counts an order in the window open on its arrival. Here the
    orders that reached the velocity rule are judged again by time, from the
    same ``saved`` counters. Those whose reason changes are returned, each with
    its live_reason and settled_reason.
    """
    reached = live.where(~F.col("reason").isin(RISK_COUNTRY, SUSPICIOUS_AMOUNT)).withColumnRenamed("reason", "live_reason")
    settled = anchored_velocity(reached.drop("status"), cfg, saved=saved)
    return settled.where(F.col("verdict") != F.col("live_reason")).select(
        "request_id", "order_id", "user_id", "country_code", "product", "amount", "ts", "live_reason",
        F.col("verdict").alias("settled_reason"))


def enrich_orders(screened: DataFrame) -> DataFrame:
    """The screener's outgoing record: order fields, status, reason, screened_at."""
    return screened.select("request_id", "order_id", "user_id", "country_code", "product", "amount",
                           "status", "reason", F.col("ts").alias("screened_at"))

"""The intake job: validate, publish accepted orders, quarantine rejects, answer each message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators import validation as V
from ordersieve.plans.messages import publish_accepted_orders
from ordersieve.session import materialize


def intake_outcomes(decoded: DataFrame) -> DataFrame:
    """One row per message: request_id, outcome, order_id, errors."""
    return decoded.select(
        "request_id",
        F.when(F.col("accepted"), F.lit("queued")).otherwise(F.lit("rejected")).alias("outcome"),
        "order_id",
        F.size("errors").cast("long").alias("errors"),
    )


def intake_orders(intake: DataFrame, publish_path: str | None = None,
                  quarantine_path: str | None = None, strict: bool = False) -> DataFrame:
    """Validate every message; publish accepted ones; quarantine rejects with their error rows."""
    # Three outputs read the decoded messages; decode them once. Only rejected
    # messages keep their body (for the quarantine), so nothing is joined back.
    decoded = materialize(
        V.decode_orders(intake, strict=strict).withColumn("body", F.when(~F.col("accepted"), F.col("body"))),
        "intake-decoded")
    if publish_path is not None:
        accepted = decoded.where(F.col("accepted")).select(
            "request_id", F.col("created_at").alias("ts"), *V.ORDER_COLUMNS)
        publish_accepted_orders(accepted, publish_path)
    if quarantine_path is not None:
        (decoded.where(~F.col("accepted")).select("request_id", "body", "created_at", "errors")
         .write.mode("overwrite").parquet(quarantine_path))
    return intake_outcomes(decoded)

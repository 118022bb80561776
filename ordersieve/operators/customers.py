"""What customers met: times in which none of their orders passed, and orders that never got in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions import jsonfields as J
from ordersieve.functions.money import exact_totals
from ordersieve.operators.ranking import rank_within_key


def customer_lockouts(screened: DataFrame) -> DataFrame:
    """One row per unbroken run of a user's blocked orders, by time, with the order that ended it.

    All blocked orders of a run have the same number of approved ones before
    them, and so has the approved order that ends it. That number comes from two
    ranks, which spread a busy user over many tasks.
    """
    rows = screened.select("request_id", "order_id", "user_id", "amount", "ts", "status", "reason")
    placed = rank_within_key(rows, ["user_id"], ["ts", "request_id"], "_place")
    placed = rank_within_key(placed, ["user_id", "status"], ["ts", "request_id"], "_same")
    blocked = F.col("status") == "BLOCKED"
    run = ["user_id", "_run"]
    # Each order once a run, with its last amount; the order that ends the run is a row of its own.
    orders = placed.withColumn("_run", F.when(blocked, F.col("_place") - F.col("_same")).otherwise(F.col("_same") - 1)).groupBy(
        *run, "order_id", blocked.alias("blocked")).agg(
            F.count("*").alias("messages"), F.max_by("amount", "_place").alias("amount"),
            F.min(F.struct("ts", "request_id")).alias("first"), F.collect_set("reason").alias("reasons"))
    found = orders.groupBy(*run).agg(
        F.min(F.when(F.col("blocked"), F.col("first"))).alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("blocked"), F.col("reasons")))))).alias("reasons"),
        F.min(F.when(~F.col("blocked"), F.col("first.ts"))).alias("passed_at")).where("first IS NOT NULL")
    sums = exact_totals(orders.where("blocked"), run, F.col("amount"), "amount", messages=F.col("messages"), orders=F.lit(1))
    return found.join(sums, run).select(
        "user_id", F.col("first.request_id").alias("first_request_id"), F.col("first.ts").alias("blocked_from"), "messages",
        F.col("orders").cast("bigint").alias("orders"), "amount", "reasons", "passed_at")


def lost_orders(decoded: DataFrame) -> DataFrame:
    """Orders that were sent but never accepted, with what was wrong with the last message.

    ``decoded`` are messages as ``decode_orders`` returns them, with their body.
    A message without a readable order_id names no order.
    """
    last = F.max_by(F.struct("request_id", "body", "errors"), "request_id").alias("last")
    refused = decoded.where("NOT accepted AND order_id IS NOT NULL").groupBy("order_id").agg(
        F.count("*").alias("messages"), F.min("created_at").alias("first_sent"), F.max("created_at").alias("last_sent"), last)
    lost = refused.join(decoded.where("accepted").select("order_id").distinct(), "order_id", "left_anti").select("*", "last.*")

    def sender(o, k):
        sent = (k["user_id"] == "STRING") | J.is_number_kind(k["user_id"])
        return {"user_id": F.when(sent, J.text_value(o, "user_id", k["user_id"], F.col("body")))}

    problems = F.transform("errors", lambda e: F.concat_ws(":", F.element_at(e["loc"], -1), e["type"]))
    return J.decode_once(lost, "body", ("user_id",), sender).select(
        "order_id", "user_id", "messages", "first_sent", "last_sent", F.col("request_id").alias("last_request_id"),
        F.array_sort(problems).alias("problems"))

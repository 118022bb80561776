"""Outgoing messages: accepted orders and screened verdicts, keyed by country.

Messages are JSON objects. Within a key they are written in (ts, seq) order:
the data is range-partitioned on (key, ts, seq) and sorted within
partitions, so a busy country spans several files in order instead of one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.timestamps import to_iso_utc
from ordersieve.operators.ranking import rank_within_key
from ordersieve.sources.streams import write_messages


def accepted_messages(accepted: DataFrame) -> DataFrame:
    """(seq, key, value, ts) per accepted order; value holds exactly the five order fields."""
    value = F.to_json(F.struct("order_id", "user_id", "country_code", "product", "amount"))
    return accepted.select(F.col("request_id").alias("seq"), F.col("country_code").alias("key"),
                           value.alias("value"), "ts")


def publish_accepted_orders(accepted: DataFrame, out_path: str | None = None) -> DataFrame:
    """Messages with their 1-based position within the key; optionally written in order."""
    msgs = rank_within_key(accepted_messages(accepted), ["key"], ["ts", "seq"], "position")
    if out_path is not None:
        # Files follow each other in the order of (key, ts, seq), and so do the messages in each.
        msgs.repartitionByRange("key", "ts", "seq").sortWithinPartitions("key", "ts", "seq").write.mode("overwrite").parquet(out_path)
        return msgs.sparkSession.read.parquet(out_path).select("seq", "key", "value", "ts", "position")
    return msgs.select("seq", "key", "value", "ts", "position")


def screened_messages(screened: DataFrame) -> DataFrame:
    """(request_id, key, value) per screened order, blocked ones too."""
    value = F.to_json(F.struct("order_id", "user_id", "country_code", "product", "amount", "status", "reason",
                               to_iso_utc(F.col("ts")).alias("timestamp")))
    return screened.select("request_id", F.col("country_code").alias("key"), value.alias("value"))


def publish_screened(screened: DataFrame, out_path: str | None = None, transport: str = "files",
                     kafka_options: dict | None = None) -> DataFrame:
    """Append every verdict, blocked ones too, to the screened topic or folder."""
    msgs = screened_messages(screened)
    if out_path is not None:
        write_messages(msgs, out_path, transport=transport, kafka_options=kafka_options)
    return msgs

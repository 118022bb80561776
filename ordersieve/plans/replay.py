"""Replay of the order topic from the broker's own records.

A record has key and value (bytes), partition, offset and timestamp. Offsets
repeat between partitions; records are taken by (timestamp, partition, offset),
and each verdict keeps the position of the record that it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.operators import screening as SC
from ordersieve.operators import validation as V
from ordersieve.plans.messages import screened_messages
from ordersieve.session import materialize
from ordersieve.sources.streams import write_messages

SCREENED_TOPIC = "orders-processed"
#: A message's number is its partition, then its offset in so many bits.
OFFSET_BITS = 44


def read_topic(spark: SparkSession, topic: str, kafka_options: dict) -> DataFrame:
    """All records that the broker holds of a topic, from the earliest offsets."""
    options = {"startingOffsets": "earliest", "endingOffsets": "latest", "subscribe": topic, **kafka_options}
    return spark.read.format("kafka").options(**options).load()


def replay_orders(records: DataFrame, seeded: DataFrame, requests: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                  quarantine_path: str | None = None, output_path: str | None = None,
                  kafka_options: dict | None = None) -> DataFrame:
    """Screen a topic's records again: (partition, offset, topic, key, value) per accepted one, blocked ones too.

    The risk list holds as it stood at each record's timestamp. Rejected
    records go to ``quarantine_path``, verdicts to ``output_path`` or, with
    ``kafka_options``, to the screened topic of that broker.
    """
    number = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS).bitwiseOR(F.col("offset").cast("bigint"))
    messages = records.select(
        number.alias("request_id"), F.col("timestamp").alias("created_at"), F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("body"))
    decoded = materialize(V.decode_orders(messages), "replay-decoded")

    def placed(rows: DataFrame, *columns) -> DataFrame:
        return rows.select(F.shiftright("request_id", OFFSET_BITS).cast("int").alias("partition"),
                           F.col("request_id").bitwiseAND(F.lit((1 << OFFSET_BITS) - 1)).alias("offset"), *columns)

    if quarantine_path is not None:
        placed(decoded.where("not accepted"), "created_at", "body", "errors").write.parquet(quarantine_path)
    accepted = decoded.where("accepted").select("request_id", F.col("created_at").alias("ts"), *V.ORDER_COLUMNS)
    screened = SC.screen_with_risk_history(accepted, seeded, requests, cfg)
    out = materialize(placed(screened_messages(screened), F.lit(SCREENED_TOPIC).alias("topic"), "key", "value"), "replayed")
    if kafka_options is not None:
        write_messages(out, SCREENED_TOPIC, transport="kafka", kafka_options=kafka_options)
    elif output_path is not None:
        write_messages(out, output_path)
    return out

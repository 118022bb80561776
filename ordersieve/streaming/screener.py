"""The screening worker: order messages as a stream, a committed run for each micro-batch.

The stream's checkpoint and the run store lie in one work folder. A batch that
was cut off is read again with the same messages and number; if its run had
been committed, it is not screened a second time. Reports and messages to a
broker follow the commit and are made up for after a stop.

A micro-batch is screened by the batch rules, which cut a very busy user into
chunks, so no task holds all of one user's orders. Risk-list changes are read
again for every batch and take effect without a restart.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.plans.refresh import refresh_once
from ordersieve.sources.streams import INTAKE_SCHEMA, read_message_stream, run_to_completion, write_messages
from ordersieve.streaming.runs import RunStore

#: Returns (seeded list, change requests accepted so far).
RiskList = Callable[[], tuple[DataFrame, DataFrame]]


def start_screener(store: RunStore, intake_path: str, risk_list: RiskList, saved_state: DataFrame | None = None, *,
                   ledger: DataFrame | None = None, max_files_per_trigger: int | None = None, available_now: bool = True,
                   processing_time: str = "3 seconds", topic: str | None = None,
                   kafka_options: dict | None = None) -> StreamingQuery:
    """Start screening all messages from where the store's last run ended.

    With a ``ledger`` to start from, every run also upserts its verdicts and
    refreshes the reports under ``snapshots``. With ``available_now`` false
    the query runs until it is stopped. With a ``topic``, verdicts also go to
    Kafka, where a batch that was stopped can repeat its messages; the ledger
    keeps one record per order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        record = store.screen(int(batch_id), batch, *risk_list(), saved_state=saved_state, ledger=ledger)
        if topic is not None:
            sent = store.spark.read.parquet(f"{store.root}/{record['messages']}")
            write_messages(sent, topic, transport="kafka", kafka_options=kafka_options)
        if ledger is not None:
            refresh_once(store.ledger(record), f"{store.root}/snapshots", version=record["run"] + 1,
                         ledger_version=record["run"] + 1, computed=bool(record["ledger_records"]))

    stream = read_message_stream(store.spark, intake_path, INTAKE_SCHEMA, max_files_per_trigger=max_files_per_trigger,
                                 kafka_options=kafka_options)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{store.root}/checkpoint")
            .trigger(**trigger).start())


def screen_order_stream(spark: SparkSession, intake_path: str, work: str, risk_list: RiskList,
                        saved_state: DataFrame | None = None, cfg: ScreeningConfig = DEFAULT_SCREENING,
                        **options) -> DataFrame:
    """Screen all messages that are there and return every verdict. ``options`` are those of ``start_screener``."""
    store = RunStore(spark, work, cfg)
    run_to_completion(start_screener(store, intake_path, risk_list, saved_state, **options))
    return store.verdicts()


def screen_forever(spark: SparkSession, intake_path: str, work: str, risk_list: RiskList,
                   saved_state: DataFrame | None = None, *, interval: float = 3.0, cycles: int | None = None,
                   **options) -> None:
    """Screen new messages every ``interval`` seconds, without end or for a number of cycles.

    A restart with the same ``work`` folder goes on where the last run stopped,
    velocity counters included. ``options`` are those of ``screen_order_stream``.
    """
    done = 0
    while cycles is None or done < cycles:
        if done:
            time.sleep(interval)
        screen_order_stream(spark, intake_path, work, risk_list, saved_state, **options)
        done += 1

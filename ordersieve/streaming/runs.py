"""Screening in runs that continue each other, whatever stops them.

A run screens some order messages: a micro-batch of a stream, or what a
scheduled job finds. All it writes goes to a folder of its own. A small record
then commits the run: it names the folders that hold the verdicts, every
user's counters, the risk list with its change requests and the ledger as they
stand after it. The next run starts from that record. A run that was cut off
has no record, so nobody reads its folder, and repeating a committed run
changes nothing.

Counters and ledger grow by what a run touches. Every ``fold_every`` runs the
pieces are folded into one; the ledger also when the records since the last
time are half as many as its rows, so that large runs are not upserted again
by every reader. One worker writes to a store at a time.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.operators import ledger as LG
from ordersieve.operators import risk as R
from ordersieve.operators import validation as V
from ordersieve.operators.screening import SCREENED_COLUMNS, apply_rules
from ordersieve.operators.velocity import final_state, parse_saved_state
from ordersieve.plans.intake import intake_outcomes
from ordersieve.plans.messages import screened_messages
from ordersieve.session import materialize, scratch_space
from ordersieve.sources.streams import list_files, read_text, write_text_once
from ordersieve.sources.tables import spread_small_input

COUNTERS_SCHEMA = "user_id string, s_anchor_us bigint, s_count bigint"
REQUESTS_SCHEMA = "update_id bigint, posted_at timestamp, country_code string, is_risk boolean"
VERDICTS_SCHEMA = ("request_id bigint, order_id string, user_id string, country_code string, product string, amount double, "
                   "ts timestamp, status string, reason string, anchor timestamp, velocity_count bigint")


class RunStore:
    """What committed screening runs have left: verdicts, counters, risk list and ledger.

    ``order`` is "arrival" for streams (orders count as they arrive) or "time"
    for runs over closed periods. With ``evict_after_seconds``, the counters of
    a window that opened so long before the newest order are given up, which
    bounds what is kept. If that is no less than the rule's window, only orders
    that come later than that can tell. They still get a verdict, as the first
    of a new window.
    """

    def __init__(self, spark: SparkSession, root: str, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                 order: str = "arrival", fold_every: int = 50, evict_after_seconds: float | None = None):
        self.spark, self.root, self.cfg, self.order, self.fold_every = spark, root.rstrip("/"), cfg, order, fold_every
        self.evict_after_us = None if evict_after_seconds is None else int(evict_after_seconds * 1_000_000)

    def runs(self) -> list[int]:
        """Committed runs, oldest first."""
        names = list_files(self.spark, f"{self.root}/commits")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def record(self, run: int) -> dict | None:
        """The record of a committed run."""
        text = read_text(self.spark, f"{self.root}/commits/{run}.json")
        return None if text is None else json.loads(text)

    def latest(self) -> dict | None:
        runs = self.runs()
        return self.record(runs[-1]) if runs else None

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in folders))

    def write(self, rows: DataFrame, folder: str) -> str:
        """Store rows in a folder that no committed run names yet."""
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def counters(self, record: dict) -> DataFrame:
        """Each user's (s_anchor_us, s_count) after the run: the latest of its pieces."""
        pieces = [self._read(COUNTERS_SCHEMA, [folder]).withColumn("piece", F.lit(i))
                  for i, folder in enumerate(record["counters"])]
        last = F.max_by(F.struct("s_anchor_us", "s_count"), "piece").alias("s")
        found = reduce(DataFrame.unionByName, pieces).groupBy("user_id").agg(last).select("user_id", "s.*")
        if self.evict_after_us is None or record["newest_us"] is None:
            return found
        return found.where(F.col("s_anchor_us") > record["newest_us"] - self.evict_after_us)

    def risk_list(self, record: dict) -> tuple[DataFrame, DataFrame]:
        """(seeded list, accepted change requests) that the run went by."""
        return (self._read("country_code string, is_risk boolean", [record["risk_list"]]),
                self._read(REQUESTS_SCHEMA, record["risk_changes"]))

    def verdicts(self, runs: list[int] | None = None) -> DataFrame:
        """The verdicts of all committed runs, or of some."""
        records = [self.record(run) for run in (self.runs() if runs is None else runs)]
        return self._read(VERDICTS_SCHEMA, [r["verdicts"] for r in records]).select(*SCREENED_COLUMNS)

    def velocity_verdicts(self) -> DataFrame:
        """What the velocity rule said of the orders that reached it, with the start of the window they counted in."""
        records = [self.record(run) for run in self.runs()]
        return self._read(VERDICTS_SCHEMA, [r["verdicts"] for r in records]).where("anchor is not null").select(
            "request_id", "user_id", "ts", "anchor", F.col("reason").alias("verdict"))

    def messages(self) -> DataFrame:
        """The verdicts as published: (request_id, key, value)."""
        return self._read("request_id bigint, key string, value string",
                          [self.record(run)["messages"] for run in self.runs()])

    def versioned_ledger(self, record: dict) -> DataFrame:
        """The ledger after the run, with the request_id that each row came with (null for the first ledger's)."""
        base = self._read(LG.LEDGER_SCHEMA + ", request_id bigint", [record["ledger"]])
        if not record["ledger_records"]:
            return base
        records = self._read(VERDICTS_SCHEMA, record["ledger_records"]).withColumnRenamed("ts", "timestamp")
        return LG.upsert(base, records, "request_id")

    def ledger(self, record: dict) -> DataFrame:
        """The ledger as it stood after the run."""
        return self.versioned_ledger(record).select(*LG.LEDGER_COLUMNS)

    def screen(self, run: int, messages: DataFrame, seeded: DataFrame, requests: DataFrame, *,
               saved_state: DataFrame | None = None, ledger: DataFrame | None = None) -> dict:
        """Screen the messages as one run and commit it; returns its record.

        ``seeded`` (risk list), ``saved_state`` (counters as text) and
        ``ledger`` (rows) are where the first run starts; later runs go on from
        the run before. ``requests`` holds the change requests accepted so far;
        those not yet logged join the log.
        """
        done = self.record(run)
        if done is not None:
            return done
        before, own = self.latest(), f"runs/{run}-{uuid.uuid4().hex[:12]}"
        with scratch_space(self.spark):
            record = {"run": run} | self._start(own, before, seeded, saved_state, ledger)
            logged = self._read(REQUESTS_SCHEMA, record["risk_changes"]).select("update_id")
            fresh = materialize(requests.join(logged, "update_id", "left_anti").dropDuplicates(["update_id"]), "requests")
            if not fresh.isEmpty():
                record["risk_changes"] = [*record["risk_changes"], self.write(fresh, f"{own}/risk-changes")]

            decoded = materialize(V.decode_orders(spread_small_input(messages)).withColumn(
                "body", F.when(~F.col("accepted"), F.col("body"))), "decoded")
            record["quarantine"] = self.write(
                decoded.where("not accepted").select("request_id", "created_at", "body", "errors"), f"{own}/quarantine")
            record["outcomes"] = self.write(intake_outcomes(decoded), f"{own}/outcomes")
            accepted = decoded.where("accepted").select("request_id", F.col("created_at").alias("ts"), *V.ORDER_COLUMNS)

            flagged = R.risk_lookup_as_of(accepted, *self.risk_list(record)).drop("update_id")
            known = self.counters(record).join(accepted.select("user_id").distinct(), "user_id", "left_semi")
            judged = apply_rules(flagged, self.cfg, saved=known, order=self.order)
            record["verdicts"] = self.write(judged.select(*SCREENED_COLUMNS, "anchor", "velocity_count"), f"{own}/verdicts")
            verdicts = self._read(VERDICTS_SCHEMA, [record["verdicts"]])
            record["messages"] = self.write(screened_messages(verdicts), f"{own}/messages")
            touched = final_state(verdicts.where("anchor is not null"), order=self.order).select(
                "user_id", F.unix_micros("anchor").alias("s_anchor_us"), F.col("count").alias("s_count"))
            record["counters"] = [*record["counters"], self.write(touched, f"{own}/counters")]
            times = [record["newest_us"], verdicts.agg(F.unix_micros(F.max("ts"))).first()[0]]
            record["newest_us"] = max((t for t in times if t is not None), default=None)
            if "ledger" in record:
                record["ledger_records"] = [*record["ledger_records"], record["verdicts"]]
            self._fold(own, record)
            write_text_once(self.spark, f"{self.root}/commits/{run}.json", json.dumps(record))
        return record

    def _start(self, own: str, before: dict | None, seeded: DataFrame, saved_state: DataFrame | None,
               ledger: DataFrame | None) -> dict:
        if before is not None:
            kept = ("risk_list", "risk_changes", "counters", "newest_us", "ledger", "ledger_records")
            return {k: before[k] for k in kept if k in before}
        saved = self._read(COUNTERS_SCHEMA, []) if saved_state is None else parse_saved_state(saved_state)
        start = {"risk_list": self.write(seeded, f"{own}/risk-list"), "risk_changes": [], "newest_us": None,
                 "counters": [self.write(saved, f"{own}/first-counters")]}
        if ledger is not None:
            rows = ledger.select(*LG.LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("request_id"))
            start |= {"ledger": self.write(rows, f"{own}/first-ledger"), "ledger_records": []}
        return start

    def _fold(self, own: str, record: dict) -> None:
        """Write long lists of pieces as one."""
        if len(record["counters"]) > self.fold_every:
            record["counters"] = [self.write(self.counters(record), f"{own}/all-counters")]
        if len(record["risk_changes"]) > self.fold_every:
            record["risk_changes"] = [self.write(self.risk_list(record)[1], f"{own}/all-risk-changes")]
        pieces = record.get("ledger_records", ())
        if len(pieces) > self.fold_every or pieces and self._outgrown(record):
            record["ledger"] = self.write(self.versioned_ledger(record), f"{own}/ledger")
            record["ledger_records"] = []

    def _outgrown(self, record: dict) -> bool:
        """Whether the records that are not in the stored ledger yet are half as many as its rows."""
        new, stored = (self._read("order_id string", folders).count() for folders in (record["ledger_records"], [record["ledger"]]))
        return new > 0 and 2 * new >= stored

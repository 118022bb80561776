"""The drain: screened records -> quarantine or ledger, in micro-batches.

Each micro-batch is classified; bad records go to a quarantine folder and
the rest, normalised, are written to the ledger store as batch ``N``. Writes
overwrite ``batch_id=N``, so a retried batch replaces its own output and a
restart from the checkpoint neither loses nor doubles records. The current
ledger is the base table plus all batches, latest record per order_id by
msg_offset, which equals one upsert over all records whatever the batch
sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.operators import ledger as LG
from ordersieve.sources.streams import (SCREENED_SCHEMA, list_subdirs, path_exists, read_message_stream,
                                        run_to_completion)
from ordersieve.sources.tables import spread_small_input

RECORD_SCHEMA = ("msg_offset bigint, order_id string, user_id string, country_code string, product string, "
                 "amount double, status string, reason string, timestamp timestamp")


class LedgerStore:
    """A ledger kept as versioned base tables plus append-only, idempotent batches.

    ``base/v=N`` holds the ledger with every batch up to N folded in (N = -1
    for the starting table); ``batches/batch_id=M`` holds one micro-batch of
    records. The current ledger is the newest complete base plus the batches
    after it. Rows keep the version of the record they came from, so an old
    record that is delivered again never replaces a newer row, compacted or
    not. ``compact`` writes a new base version, hashed by order_id, and never
    touches a version that readers may be using.
    """

    def __init__(self, spark: SparkSession, root: str, version_col: str = "msg_offset"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version_col = version_col

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    def _complete(self, folder: str, prefix: str) -> list[int]:
        out = []
        for name in list_subdirs(self.spark, folder):
            if name.startswith(prefix) and path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                out.append(int(name[len(prefix):]))
        return sorted(out)

    def base_version(self) -> int | None:
        versions = self._complete(self.base_path, "v=")
        return versions[-1] if versions else None

    def ensure_base(self, rows: DataFrame) -> None:
        """Store the starting ledger once; an existing base is left untouched."""
        if self.base_version() is None:
            (rows.select(*LG.LEDGER_COLUMNS, F.lit(None).cast("bigint").alias(self.version_col))
             .write.mode("overwrite").parquet(f"{self.base_path}/v=-1"))

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{self.batches_path}/batch_id={int(batch_id)}")

    def records(self, after: int = -1, schema: str = RECORD_SCHEMA, until: int | None = None) -> DataFrame:
        ids = [b for b in self._complete(self.batches_path, "batch_id=") if b > after and (until is None or b <= until)]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.batches_path}/batch_id={b}" for b in ids])

    def current(self) -> DataFrame:
        """The ledger with every complete batch applied."""
        return self._versioned().select(*LG.LEDGER_COLUMNS)

    def after_batch(self, batch_id: int) -> DataFrame:
        """The ledger as it stood after a batch; -1 stands for the starting table."""
        base = max(v for v in self._complete(self.base_path, "v=") if v <= batch_id)
        rows = self.spark.read.parquet(f"{self.base_path}/v={base}")
        schema = RECORD_SCHEMA.replace("msg_offset", self.version_col)
        return LG.upsert(rows, self.records(base, schema, batch_id), self.version_col).select(*LG.LEDGER_COLUMNS)

    def _versioned(self) -> DataFrame:
        v = self.base_version()
        base = self.spark.read.parquet(f"{self.base_path}/v={v}")
        schema = RECORD_SCHEMA.replace("msg_offset", self.version_col)
        return LG.upsert(base, self.records(v, schema), self.version_col)

    def compact(self) -> int | None:
        """Fold every complete batch into a new base version; returns that version."""
        batches = self._complete(self.batches_path, "batch_id=")
        v = self.base_version()
        if not batches or batches[-1] <= (v if v is not None else -1):
            return v
        target = batches[-1]
        # The shuffle's partition count, or adaptive execution, sizes the tasks by the ledger.
        (self._versioned().repartition("order_id").sortWithinPartitions("order_id")
         .write.mode("overwrite").parquet(f"{self.base_path}/v={target}"))
        return target


def drain_batch_fn(store: LedgerStore, quarantine_path: str, approved_only: bool = False,
                   after_batch: Callable[[DataFrame, int], None] | None = None, compact_every: int | None = None):
    """The foreachBatch body of the drain; compacts the store every ``compact_every`` batches."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = LG.classify_screened(spread_small_input(batch)).persist()
        try:
            (classified.where(F.col("problem").isNotNull())
             .select("msg_offset", "published_at", "value", "problem")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={int(batch_id)}"))
            records = classified.where(F.col("problem").isNull()).select("msg_offset", *LG._normalized_columns())
            if approved_only:
                records = records.where(F.col("status") == "APPROVED")
            store.write_batch(records, batch_id)
        finally:
            classified.unpersist()
        if compact_every and (int(batch_id) + 1) % int(compact_every) == 0:
            store.compact()
        if after_batch is not None:
            after_batch(store.current(), batch_id)
    return handle


def start_drain(spark: SparkSession, feed_path: str, store: LedgerStore, work: str, *,
                approved_only: bool = False, max_files_per_trigger: int | None = None,
                after_batch: Callable[[DataFrame, int], None] | None = None,
                available_now: bool = True, processing_time: str = "3 seconds", compact_every: int | None = None,
                kafka_options: dict | None = None):
    """Start the drain query; its checkpoint under ``work`` holds the consumed positions."""
    stream = read_message_stream(spark, feed_path, SCREENED_SCHEMA, max_files_per_trigger=max_files_per_trigger,
                                 kafka_options=kafka_options)
    writer = (stream.writeStream.foreachBatch(drain_batch_fn(store, f"{work}/quarantine", approved_only, after_batch,
                                                             compact_every))
              .option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def drain_to_ledger(spark: SparkSession, feed_path: str, base_ledger: DataFrame, work: str, *,
                    approved_only: bool = False, max_files_per_trigger: int | None = None,
                    after_batch: Callable[[DataFrame, int], None] | None = None,
                    compact_every: int | None = None) -> DataFrame:
    """Drain all available screened records into the ledger; return the final ledger."""
    store = LedgerStore(spark, f"{work}/ledger")
    store.ensure_base(base_ledger)
    q = start_drain(spark, feed_path, store, work, approved_only=approved_only,
                    max_files_per_trigger=max_files_per_trigger, after_batch=after_batch,
                    compact_every=compact_every)
    run_to_completion(q)
    return store.current()

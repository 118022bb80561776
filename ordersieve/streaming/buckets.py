"""A ledger in buckets, with reports that follow it.

Orders are dealt to buckets by their order_id. An upsert reads and rewrites only
the buckets that hold changed orders; all others keep their files. What changed
also updates the report totals, and each bucket keeps its latest orders beside it,
so a refresh of the reports does not read the ledger. A bucket's rows are shuffled
once: rows that an upsert replaces are written beside the new ones, marked as such,
so that the totals can take them back. The next upsert of the bucket drops them.

Everything an upsert writes goes to a folder of its own. A small record then
commits the version: it names the folder that each bucket is in, the totals and what changed in them. A cut-off upsert has no record and nobody reads
its folder; repeating a committed one changes nothing. One worker writes at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersieve.operators import totals as T
from ordersieve.operators.ledger import LEDGER_COLUMNS, LEDGER_SCHEMA
from ordersieve.operators.reports import recent_orders
from ordersieve.session import materialize, scratch_space
from ordersieve.sources.streams import list_files, read_text, write_text_once

ROW_SCHEMA = f"{LEDGER_SCHEMA}, msg_offset bigint"
#: A ``replaced`` row is no longer in the ledger; ``since`` is the day from which the order's new rows stand.
STORED_SCHEMA = f"{ROW_SCHEMA}, replaced boolean, since date"
CHANGES_SCHEMA = "day date, snapshot string, name string, before double, after double"
#: Latest orders that each bucket keeps: as many as the report shows.
RECENT = 10


class BucketedLedger:
    """Versions of a ledger in ``buckets`` buckets; version 0 is the ledger it starts from.

    A bucket is written by one task, so choose their number for buckets of at
    most about a gigabyte. It cannot be changed later.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def record(self, version: int) -> dict | None:
        """The record of a committed version."""
        text = read_text(self.spark, f"{self.root}/versions/{version}.json")
        return None if text is None else json.loads(text)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        names = list_files(self.spark, f"{self.root}/versions")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def latest(self) -> dict:
        return self.record(self.versions()[-1])

    def _read(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{folder}" for folder in folders))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _stored(self, record: dict, buckets: set[int] | None = None, part: str = "ledger") -> DataFrame:
        return self._read(STORED_SCHEMA, [f"{folder}/{part}/bucket={b}" for folder, held in record["buckets"].items()
                                          for b in held if buckets is None or b in buckets])

    def _rows(self, record: dict, buckets: set[int] | None = None, part: str = "ledger") -> DataFrame:
        return self._stored(record, buckets, part).where("replaced IS NOT TRUE").drop("replaced", "since")

    def ledger(self, record: dict | None = None) -> DataFrame:
        """The ledger as a version holds it, the latest by default."""
        return self._rows(record or self.latest()).select(*LEDGER_COLUMNS)

    def totals(self, record: dict | None = None) -> DataFrame:
        """The totals behind the reports, see ``operators.totals``."""
        return self._read(T.TOTALS_SCHEMA, [(record or self.latest())["totals"]])

    def reports(self, record: dict | None = None) -> dict[str, DataFrame]:
        """The four dashboard reports of a version, from its totals and each bucket's latest orders."""
        record = record or self.latest()
        return T.reports_from(self.totals(record)) | {"recent_orders": recent_orders(self._rows(record, part="recent"), RECENT)}

    def changes(self) -> DataFrame:
        """What each day changed in the reports, over all versions."""
        records = [self.record(v) for v in self.versions()]
        return self._read(CHANGES_SCHEMA, [r["changes"] for r in records if r["changes"]])

    def _write_buckets(self, rows: DataFrame, own: str, buckets: set[int]) -> None:
        """Write whole buckets; a ``new`` row, with the day ``since`` which it counts, replaces the others of its order."""
        same_order = Window.partitionBy("bucket", "order_id")
        replaced = F.col("order_id").isNotNull() & ~F.col("new") & F.bool_or("new").over(same_order)
        (rows.withColumn("bucket", self._bucket()).repartition("bucket")
         .withColumns({"replaced": replaced, "since": F.min("since").over(same_order)}).drop("new")
         .sortWithinPartitions("bucket", "order_id").write.partitionBy("bucket").parquet(f"{self.root}/{own}/ledger"))
        written = self._rows({"buckets": {own: sorted(buckets)}}).withColumn("bucket", self._bucket())
        newest = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("timestamp"), F.desc("order_id"))
        (written.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= RECENT).drop("_n")
         .write.partitionBy("bucket").parquet(f"{self.root}/{own}/recent"))

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def _commit(self, version: int, record: dict) -> dict:
        write_text_once(self.spark, f"{self.root}/versions/{version}.json", json.dumps(record))
        return record

    def create(self, rows: DataFrame) -> dict:
        """Store the ledger to start from and its totals; an existing one is left untouched."""
        done = self.record(0)
        if done is not None:
            return done
        own = f"data/0-{uuid.uuid4().hex[:12]}"
        held = self._buckets_of(rows)
        self._write_buckets(_unchanged(rows.select(*LEDGER_COLUMNS, F.lit(None).cast("bigint").alias("msg_offset"))), own, held)
        record = {"version": 0, "buckets": {own: sorted(held)}, "totals": f"{own}/totals", "changes": None}
        T.totals_of(self._rows(record).withColumn("sign", F.lit(1))).write.parquet(f"{self.root}/{own}/totals")
        return self._commit(0, record)

    def upsert(self, version: int, records: DataFrame) -> dict:
        """Store the records of one or more whole days as the next version; returns its record.

        ``records`` has msg_offset, the ledger's columns and ``day``. An order
        takes its record of the greatest msg_offset so far; an older one that
        comes later changes nothing.
        """
        done = self.record(version)
        if done is not None:
            return done
        before, own = self.latest(), f"data/{version}-{uuid.uuid4().hex[:12]}"
        with scratch_space(self.spark):
            columns = [*LEDGER_COLUMNS[1:], "msg_offset"]
            # One row per order and day leaves the map side, however often an order was sent.
            sent = materialize(records.groupBy("order_id", "day").agg(F.max_by(F.struct(*columns), "msg_offset").alias("r"))
                               .select("order_id", "day", "r.*"), "sent")
            stored = self._rows(before, self._buckets_of(sent))
            states = materialize(_new_states(sent, stored), "states")
            changed = self._buckets_of(states)
            if not changed:
                return self._commit(version, before | {"version": version, "changes": None})

            last = states.where("until IS NULL").select("order_id", *columns, "since", F.lit(True).alias("new"))
            self._write_buckets(_unchanged(self._rows(before, changed)).unionByName(last), own, changed)
            replaced = self._stored({"buckets": {own: sorted(changed)}}).where("replaced").withColumn("day", F.col("since"))
            groups = ("day", "country_code", "product", "status", "amount")
            moves = (states.select(*groups, F.lit(1).alias("sign"))
                     .unionByName(states.where("until IS NOT NULL").withColumn("day", F.col("until")).select(*groups, F.lit(-1).alias("sign")))
                     .unionByName(replaced.select(*groups, F.lit(-1).alias("sign"))))
            steps = materialize(T.totals_of(moves, "day"), "steps")
            T.add_totals(self.totals(before), steps).write.parquet(f"{self.root}/{own}/totals")
            T.changed_figures(self.totals(before), steps).write.parquet(f"{self.root}/{own}/changes")
            kept = {folder: [b for b in held if b not in changed] for folder, held in before["buckets"].items()}
            return self._commit(version, {
                "version": version, "buckets": {f: held for f, held in kept.items() if held} | {own: sorted(changed)},
                "totals": f"{own}/totals", "changes": f"{own}/changes"})


def _unchanged(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"since": F.lit(None).cast("date"), "new": F.lit(False)})


def _new_states(sent: DataFrame, stored: DataFrame) -> DataFrame:
    """The records that replaced an order's row, with the day ``until`` which they stood (null for the last).

    ``since`` is the day of the order's first one.
    """
    days = Window.partitionBy("order_id").orderBy("day")
    # Rows of the first ledger have no offset and are older than any record.
    known = stored.where("msg_offset IS NOT NULL").groupBy("order_id").agg(F.max("msg_offset").alias("_stored"))
    earlier = F.max("msg_offset").over(days.rowsBetween(Window.unboundedPreceding, -1))
    newest = F.greatest(F.col("_stored"), F.col("_earlier"))
    return (sent.withColumn("_earlier", earlier).join(known, "order_id", "left")
            .where(newest.isNull() | (F.col("msg_offset") > newest)).drop("_stored", "_earlier")
            .withColumns({"until": F.lead("day").over(days), "since": F.min("day").over(Window.partitionBy("order_id"))}))

"""The keyed order ledger: decoding screened records, normalisation, upserts.

A ledger row is the latest record per ``order_id``. Without a table format
that supports MERGE, an upsert is "append, then keep the latest version per
key": a union of the base table and the new records, reduced per key with
``max_by`` (a partial aggregate, so even a hot key is combined map-side).
Applying the same records again yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions import jsonfields as J
from ordersieve.functions.timestamps import parse_iso
from ordersieve.operators.joins import fits_broadcast
from ordersieve.operators.ranking import rank_within_key
from ordersieve.session import materialize
from ordersieve.sources.tables import typed_ledger

LEDGER_COLUMNS = ("order_id", "user_id", "country_code", "product", "amount", "status", "reason", "timestamp")
LEDGER_SCHEMA = ("order_id string, user_id string, country_code string, product string, amount double, status string, "
                 "reason string, timestamp timestamp")
_FIELDS = ("order_id", "user_id", "country_code", "product", "amount", "status", "reason", "timestamp")
#: So many records are upserted without shuffling the ledger: their keys take a few megabytes.
FEW_RECORDS = 100_000


def decode_screened(feed: DataFrame) -> DataFrame:
    """Decode every screened record (copies included) into typed text fields.

    Adds malformed, the string fields (null unless a JSON string), amount
    (JSON number or decimal text), timestamp_text, and private per-field kinds,
    texts and the time used by normalisation.
    """
    def build(o: Column, k: dict[str, Column]) -> dict[str, Column]:
        text_fields = ("order_id", "user_id", "country_code", "product", "status", "reason")
        return {
            "malformed": o.isNull(),
            **{f: J.string_value(o, f, k[f]) for f in text_fields},
            "amount": F.col("_v_amount"),
            "timestamp_text": J.string_value(o, "timestamp", k["timestamp"]),
            "_time": F.col("_v_time"),
            **{f"_t_{f}": J.text_value(o, f, k[f], F.col("value")) for f in text_fields},
            **{f"_k_{f}": k[f] for f in _FIELDS},
        }

    def values(o: Column, k: dict[str, Column]) -> dict[str, Column]:
        return {"_v_amount": J.amount_value(o, "amount", k["amount"]),
                "_v_time": parse_iso(J.string_value(o, "timestamp", k["timestamp"]))}

    return J.decode_once(feed, "value", _FIELDS, build, values)


def _kind(f: str) -> Column:
    return F.col(f"_k_{f}")


def _problem(d: DataFrame) -> Column:
    amount_ok = (_kind("amount") == "absent") | J.is_finite(F.col("amount"))
    ts_ok = _kind("timestamp").isin("absent", "null") | (
        (_kind("timestamp") == "STRING") & F.col("_time").isNotNull())
    return (
        F.when(F.col("malformed"), F.lit("not_json"))
        .when(_kind("order_id").isin("absent", "null"), F.lit("no_order_id"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(~ts_ok, F.lit("bad_timestamp"))
    )


def classify_screened(feed: DataFrame) -> DataFrame:
    """Decoded records with ``problem`` (null when the record can become a ledger row)."""
    d = decode_screened(feed)
    return d.withColumn("problem", _problem(d))


def _normalized_columns() -> list[Column]:
    return [
        F.col("_t_order_id").alias("order_id"),
        *[F.coalesce(F.col(f"_t_{f}"), F.lit("")).alias(f) for f in ("user_id", "country_code", "product")],
        F.when(_kind("amount") == "absent", F.lit(0.0)).otherwise(F.col("amount")).alias("amount"),
        F.coalesce(F.col("_t_status"), F.lit("UNKNOWN")).alias("status"),
        F.col("_t_reason").alias("reason"),
        F.when(_kind("timestamp").isin("absent", "null"), F.col("published_at"))
        .otherwise(F.col("_time")).alias("timestamp"),
    ]


def normalize_records(feed: DataFrame, distinct: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Screened records as ledger rows plus reason, one per msg_offset.

    Absent text keys become "", an absent amount 0.0, an absent or null status
    UNKNOWN, an absent or null timestamp the record's publication time. ``also``
    names columns of the feed to keep.
    """
    src = feed.dropDuplicates(["msg_offset"]) if distinct else feed
    c = classify_screened(src)
    return c.where(F.col("problem").isNull()).select("msg_offset", *also, *_normalized_columns())


def skip_malformed(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that cannot become ledger rows, with the first failing check."""
    src = feed.dropDuplicates(["msg_offset"]) if distinct else feed
    c = classify_screened(src)
    return c.where(F.col("problem").isNotNull()).select("msg_offset", "published_at", "value", "problem")


def base_rows(stored_text: DataFrame) -> DataFrame:
    """The stored ledger as upserts read it: timestamp as an instant, reason null."""
    return typed_ledger(stored_text).select(
        "order_id", "user_id", "country_code", "product", "amount", "status",
        F.lit(None).cast("string").alias("reason"), "timestamp")


def upsert(base: DataFrame, records: DataFrame, version_col: str = "msg_offset", few: bool | None = None) -> DataFrame:
    """Latest row per order_id: the record with the greatest ``version_col`` replaces the base row.

    When the base has ``version_col`` too, a record replaces its row only if it
    is newer, and the result keeps the column; rows without a version are
    older than any record.

    Only the incoming records are reduced per key (``max_by``, a partial
    aggregate, so a hot key is combined map-side). Base rows are kept by an
    anti-join against the updated keys. The keys of a ``few`` records (counted
    unless the caller knows) are broadcast, so the large ledger is not
    shuffled. The keys of many would fill every task's memory: they are merged
    with the ledger, and both uses of the reduced records share one shuffle.
    """
    versioned = version_col in base.columns
    few = fits_broadcast(records, FEW_RECORDS) if few is None else few
    cols = [c for c in LEDGER_COLUMNS if c != "order_id"] + [version_col] * versioned
    latest = records.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max_by(F.struct(*cols), F.col(version_col).cast("long")).alias("_row"))
    stored = base.select("order_id", *cols)
    replaced = F.col("b.order_id") == F.col("l.order_id")
    if versioned:
        held, sent = F.col(f"b.{version_col}"), F.col(f"l._row.{version_col}")
        outdated = replaced & (held >= sent)
        replaced = replaced & (held.isNull() | (sent > held))
    if few:
        keys = F.broadcast(latest.alias("l"))
    else:
        # Asking for the whole row keeps this side equal to the other use of the records, which lets Spark share the shuffle.
        keys, replaced = latest.alias("l").hint("merge"), replaced & F.col("l._row").isNotNull()
    kept = stored.alias("b").join(keys, replaced, "left_anti")
    if versioned:
        newer = stored.where(F.col(version_col).isNotNull()).select("order_id", version_col)
        latest = latest.alias("l").join(newer.alias("b"), outdated, "left_anti")
    return kept.unionByName(latest.select("order_id", *[F.col(f"_row.{c}").alias(c) for c in cols]))


def upsert_orders(stored_text: DataFrame, feed: DataFrame, approved_only: bool = False) -> DataFrame:
    """Upsert normalized screened records into the stored ledger by order_id."""
    records = normalize_records(feed, distinct=False)
    if approved_only:
        records = records.where(F.col("status") == "APPROVED")
    # Messages are counted without decoding them.
    return upsert(base_rows(stored_text), records, few=fits_broadcast(feed, FEW_RECORDS))


def order_history(base: DataFrame, records: DataFrame) -> DataFrame:
    """Every state that an order had in the ledger: its row in ``base``, then each record that changed it.

    ``records`` are normalised, one per msg_offset, with published_at. A record
    equal to the state before it opens none. The last state up to an offset is
    the order's row at that time. An order's records are put in order by ranks,
    so one that is sent again without end is spread over many tasks.
    """
    cols = LEDGER_COLUMNS[1:]
    opened = {"msg_offset": F.lit(None).cast("bigint"), "published_at": F.lit(None).cast("timestamp")}
    rows = base.select(*LEDGER_COLUMNS).withColumns(opened).unionByName(records.select(*LEDGER_COLUMNS, *opened))
    placed = materialize(rank_within_key(rows, ["order_id"], ["msg_offset"], "_place"), "order-records")
    before = placed.select("order_id", (F.col("_place") + 1).alias("_place"), F.struct(*cols).alias("_before"))
    # A row without a state before it differs from null.
    changes = placed.join(before, ["order_id", "_place"], "left").where(~F.struct(*cols).eqNullSafe(F.col("_before")))
    states = materialize(rank_within_key(changes.drop("_before"), ["order_id"], ["_place"], "state"), "order-states")
    following = states.select("order_id", (F.col("state") - 1).alias("state"), F.col("published_at").alias("valid_to"))
    return states.join(following, ["order_id", "state"], "left").select(
        "order_id", F.col("state").cast("int").alias("state"), *cols, "msg_offset", F.col("published_at").alias("valid_from"), "valid_to")


def ledger_differences(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Orders whose latest record the ledger lacks ("missing") or holds with other values ("different").

    ``differing`` names the columns that differ; a null equals only a null.
    A replay of the record at ``msg_offset`` mends the row.
    """
    cols = ("user_id", "country_code", "product", "amount", "status", "timestamp")
    latest = records.groupBy("order_id").agg(F.max_by(F.struct("msg_offset", *cols), "msg_offset").alias("_new"))
    both = latest.join(ledger.select("order_id", F.struct(*cols).alias("_old")), "order_id", "left")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in cols]))
    missing = F.col("_old").isNull()
    return both.select(
        "order_id", F.when(missing, "missing").otherwise("different").alias("problem"),
        F.when(missing, F.array().cast("array<string>")).otherwise(changed).alias("differing"),
        F.col("_new.msg_offset").alias("msg_offset"),
    ).where((F.col("problem") == "missing") | (F.size("differing") > 0))


def scan_ledger(ledger_rows: DataFrame, view: str = "order_ledger") -> DataFrame:
    """Register the ledger rows as a SQL view for the reports and return them."""
    ledger_rows.createOrReplaceTempView(view)
    return ledger_rows


def create_ledger(spark: SparkSession, table: str, location: str, buckets: int = 3) -> DataFrame:
    """Create the keyed ledger table when absent, hashed into ``buckets`` by order_id.

    An existing table is accepted as it is, unchecked and unchanged. Returns
    the table's rows as upserts read them (reason null when the table lacks it).
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (
              order_id STRING NOT NULL, user_id STRING, country_code STRING, product STRING,
              amount DOUBLE, status STRING, reason STRING, timestamp TIMESTAMP)
            USING parquet CLUSTERED BY (order_id) INTO {int(buckets)} BUCKETS
            LOCATION '{location}'""")
    t = spark.table(table)
    if dict(t.dtypes).get("timestamp") == "string":
        return base_rows(t.select("order_id", "user_id", "country_code", "product", "amount", "status", "timestamp"))
    reason = F.col("reason") if "reason" in t.columns else F.lit(None).cast("string")
    return t.select("order_id", "user_id", "country_code", "product", F.col("amount").cast("double"),
                    "status", reason.alias("reason"), F.col("timestamp").cast("timestamp"))


def write_bucketed_version(rows: DataFrame, table: str, location: str, buckets: int) -> DataFrame:
    """Write ledger rows as a new bucketed table at a fresh location and read it back.

    Readers of the previous version keep reading their own files.
    """
    (rows.write.mode("errorifexists").format("parquet")
     .bucketBy(int(buckets), "order_id").sortBy("order_id")
     .option("path", location).saveAsTable(table))
    return rows.sparkSession.table(table)

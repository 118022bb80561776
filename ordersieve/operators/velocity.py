"""The anchored velocity rule, exact and skew-safe.

Rule (per user, orders taken in a fixed order): with no open window an order
opens one anchored at its time t with count 1. While ``t - anchor < W`` an
order is approved and counted when the count is below ``M``, otherwise blocked
as HIGH_VELOCITY without changing the state. An order with ``t - anchor >= W``
opens a new window. Blocked orders never extend a window.

Each anchor depends on the previous one, so no SQL window frame computes it.
The rule runs as a sequential scan inside ``mapInArrow`` tasks over data
hash-partitioned by user and sorted. A user with more orders than
``hot_user_rows`` (one bot may hold a large share of all orders) is cut into
chunks of roughly that many orders (range partitioning on user and order, so
chunk sizes follow counts, not time) and no task holds the whole user:

1. per chunk, a summary maps every possible entry state to the chunk's exit
   state (a handful of intervals, because windows chains converge);
2. per hot user, the small summaries are composed in order to find the true
   state entering each chunk;
3. every chunk is scanned once more from its true entry state.

Saved per-user counters (``[count, first_timestamp]``) seed the state of the
user's first chunk. The result is identical to one sequential scan per user.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.functions.money import rounded_total
from ordersieve.session import materialize as write_once

OK = "OK"
HIGH_VELOCITY = "HIGH_VELOCITY"

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_saved_state(state: DataFrame) -> DataFrame:
    """Valid saved states as (user_id, s_anchor_us, s_count).

    Valid text is a JSON array of exactly two numbers ``[count, first_ts]``
    with an integer count; the anchor is epoch seconds rounded to the
    microsecond. Anything else counts as no state.
    """
    v = F.try_parse_json(F.col("state"))
    arr = F.try_variant_get(v, "$", "array<variant>")
    k0 = F.schema_of_variant(F.try_variant_get(v, "$[0]", "variant"))
    k1 = F.schema_of_variant(F.try_variant_get(v, "$[1]", "variant"))
    is_num1 = k1.isin(*_INT_KINDS, "DOUBLE", "FLOAT") | k1.startswith("DECIMAL")
    is_int0 = k0.isin(*_INT_KINDS) | k0.rlike(r"^DECIMAL\([0-9]+,0\)$")
    anchor_us = (F.try_variant_get(v, "$[1]", "decimal(38,6)").try_cast("decimal(18,6)")
                 * F.lit(1_000_000)).try_cast("bigint")
    # The parser ignores text after the first value.
    alone = F.col("state").rlike(r"^[ \t\r\n]*\[[^\[\]]*\][ \t\r\n]*$")
    valid = alone & arr.isNotNull() & (F.size(arr) == 2) & is_int0 & is_num1 & anchor_us.isNotNull()
    return state.where(valid).select(
        "user_id",
        anchor_us.alias("s_anchor_us"),
        F.try_variant_get(v, "$[0]", "bigint").alias("s_count"),
    )


def _first_at_least_after(t: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For each i, the first j > i with t[j] >= x[i], or len(t) when none."""
    n = len(t)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    if n < 2 or np.all(t[1:] >= t[:-1]):
        # Sorted times: a binary search, bounded below by i + 1.
        return np.maximum(np.searchsorted(t, x, side="left"), np.arange(1, n + 1))
    levels = [t]
    size = 2
    while size <= n:
        prev, half = levels[-1], size // 2
        levels.append(np.maximum(prev[: n - size + 1], prev[half: half + n - size + 1]))
        size *= 2
    pos = np.arange(1, n + 1, dtype=np.int64)
    for lvl in range(len(levels) - 1, -1, -1):
        width = 1 << lvl
        fits = pos + width <= n
        probe = levels[lvl][np.where(fits, pos, 0)]
        pos = np.where(fits & (probe < x), pos + width, pos)
    return pos


def chunk_summary(t: np.ndarray, window_us: int, max_orders: int) -> list[tuple]:
    """Exit state of one chunk for every entry state, as intervals of entry anchors.

    Returns tuples (lo_excl, hi_incl, exit_anchor, exit_count, is_pass, n):
    an entry anchor ``a`` with lo_excl < a <= hi_incl (None = unbounded) leaves
    the chunk in state (exit_anchor, exit_count). ``is_pass`` marks entries whose
    window covers the whole chunk; their exit keeps the entry anchor and adds
    the chunk's approvals to the entry count. No entry state maps to the run
    with lo_excl None.
    """
    n = len(t)
    prefix_max = np.maximum.accumulate(t)
    nxt = _first_at_least_after(t, t + window_us)
    exit_a = np.empty(n, dtype=np.int64)
    exit_c = np.empty(n, dtype=np.int64)
    nx = nxt.tolist()
    tl = t.tolist()
    ea = [0] * n
    ec = [0] * n
    for k in range(n - 1, -1, -1):
        j = nx[k]
        if j >= n:
            ea[k] = tl[k]
            ec[k] = min(max_orders, n - k)
        else:
            ea[k] = ea[j]
            ec[k] = ec[j]
    exit_a[:] = ea
    exit_c[:] = ec
    change = np.flatnonzero((exit_a[1:] != exit_a[:-1]) | (exit_c[1:] != exit_c[:-1])) + 1
    starts = np.concatenate(([0], change))
    ends = np.concatenate((change - 1, [n - 1]))
    runs = []
    for lo_k, hi_k in zip(starts.tolist(), ends.tolist()):
        lo = None if lo_k == 0 else int(prefix_max[lo_k - 1]) - window_us
        hi = int(prefix_max[hi_k]) - window_us
        runs.append((lo, hi, int(exit_a[lo_k]), int(exit_c[lo_k]), False, n))
    runs.append((int(prefix_max[n - 1]) - window_us, None, None, None, True, n))
    return runs


def _summaries_fn(window_us: int, max_orders: int):
    def run(batches):
        buf_user, buf_bucket, buf_t = None, None, []
        reach = saved = _NEVER

        def flush():
            rows = chunk_summary(np.asarray(buf_t, dtype=np.int64), window_us, max_orders)
            return [(buf_user, buf_bucket, *r) for r in rows
                    if r[0] is None or r[0] < reach or r[0] < saved and (r[1] is None or saved <= r[1])]

        for pdf in batches:
            out = []
            for u, b, t, r, s in zip(*(pdf[c].tolist() for c in ("user_id", "_bucket", "_t", "_reach", "_saved"))):
                if (u, b) != (buf_user, buf_bucket):
                    if buf_t:
                        out.extend(flush())
                    buf_user, buf_bucket, buf_t = u, b, []
                    reach, saved = r, s
                buf_t.append(t)
            if out:
                yield pd.DataFrame(out, columns=_SUMMARY_COLS)
        if buf_t:
            yield pd.DataFrame(flush(), columns=_SUMMARY_COLS)
    return run


#: Stands for no time, so that the columns stay whole numbers.
_NEVER = -(1 << 62)
_SUMMARY_COLS = ["user_id", "_bucket", "lo", "hi", "exit_anchor", "exit_count", "is_pass", "n"]
_SUMMARY_SCHEMA = ("user_id string, _bucket long, lo long, hi long, exit_anchor long, "
                   "exit_count long, is_pass boolean, n long")
_ENTRY_SCHEMA = "user_id string, _bucket long, entry_anchor long, entry_count long"


def _compose_fn(max_orders: int):
    def compose(pdf: pd.DataFrame) -> pd.DataFrame:
        user = pdf["user_id"].iloc[0]
        saved_a = pdf["s_anchor_us"].dropna()
        state = None
        if len(saved_a):
            state = (int(saved_a.iloc[0]), int(pdf["s_count"].dropna().iloc[0]))
        out = []
        for bucket, runs in pdf.groupby("_bucket", sort=True):
            if state is not None:
                out.append((user, int(bucket), state[0], state[1]))
            if state is None:
                run = runs[runs["lo"].isna()].iloc[0]
            else:
                a = state[0]
                sel = (runs["lo"].isna() | (runs["lo"] < a)) & (runs["hi"].isna() | (a <= runs["hi"]))
                run = runs[sel].iloc[0]
            if bool(run["is_pass"]):
                c = state[1]
                state = (state[0], c if c >= max_orders else min(max_orders, c + int(run["n"])))
            else:
                state = (int(run["exit_anchor"]), int(run["exit_count"]))
        return pd.DataFrame(out, columns=["user_id", "_bucket", "entry_anchor", "entry_count"])
    return compose


def _scan_fn(window_us: int, max_orders: int, columns: list[str]):
    """The rule over sorted rows. Only its own columns become Python values; the others pass through as they are."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, has, anchor, count = None, False, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            users, buckets = batch.column("user_id"), batch.column("_bucket").to_numpy()
            codes = users.dictionary_encode("encode").indices.to_numpy()
            first = np.ones(len(codes), dtype=bool)
            first[1:] = (codes[1:] != codes[:-1]) | (buckets[1:] != buckets[:-1])
            first[0] = (users[0].as_py(), buckets[0]) != last
            last = (users[-1].as_py(), buckets[-1])
            anchors, counts, blocked = [], [], []
            state = (batch.column(c).to_numpy(zero_copy_only=False).tolist() for c in ("_virtual", "_v_anchor", "_v_count", "_t"))
            for new, virtual, v_anchor, v_count, t in zip(first.tolist(), *state):
                over = False
                if new:
                    has = False
                if virtual:
                    has, anchor, count = True, v_anchor, v_count
                elif not has or t - anchor >= window_us:
                    has, anchor, count = True, t, 1
                elif count < max_orders:
                    count += 1
                else:
                    over = True
                anchors.append(anchor)
                counts.append(count)
                blocked.append(over)
            # An order without a time has no anchor: from_pandas reads NaN as null.
            judged = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(anchors, pa.int64(), from_pandas=True), pa.array(counts, pa.int64()),
                 pc.if_else(pa.array(blocked), HIGH_VELOCITY, OK)], [*columns, "_anchor_us", "_count", "_verdict"])
            yield judged.filter(pc.invert(batch.column("_virtual")))
    return scan


def anchored_velocity(orders: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING, *,
                      order: str = "time", saved: DataFrame | None = None,
                      time_col: str = "ts", materialize: bool = True) -> DataFrame:
    """Apply the rule; adds ``anchor`` (timestamp), ``velocity_count`` and ``verdict``.

    ``orders`` needs request_id, user_id and ``time_col``; other columns pass
    through. ``order`` is "time" (by time, then request_id) or "arrival" (by
    request_id only, times may go backwards). ``saved`` holds parsed saved
    state (user_id, s_anchor_us, s_count). With ``materialize`` the input is
    written once under ``spark.checkpoint.dir`` because several passes read it.
    """
    W, M = cfg.window_us, cfg.max_orders
    spark = orders.sparkSession
    base = orders.withColumn("_t", F.unix_micros(F.col(time_col)))
    if materialize:
        # Several passes read the input; write it once to the shared work folder.
        base = write_once(base, "velocity-input")
    sort_cols = ["_t", "request_id"] if order == "time" else ["request_id"]

    # A user above the limit has that many rows, so this list is a small fraction of the input.
    hot_ids = write_once(base.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
                         .where(F.col("_n") > cfg.hot_user_rows), "hot-users")
    hot_total = hot_ids.agg(F.sum("_n")).first()[0]
    hot_ids = hot_ids.select("user_id")
    saved_df = saved if saved is not None else spark.createDataFrame(
        [], "user_id string, s_anchor_us long, s_count long")
    cold_cols = ["user_id", F.lit(0).cast("long").alias("_bucket"),
                 F.col("s_anchor_us").alias("_v_anchor"), F.col("s_count").alias("_v_count")]

    if hot_total:
        # Cut hot users by count, not by time: range partitioning samples the
        # rows so each partition (a chunk) holds about hot_user_rows orders,
        # whatever bursts the user has. The assignment is written once so
        # every pass sees the same chunks.
        parts = max(1, -(-hot_total // cfg.hot_user_rows))
        hot_keyed = write_once(
            base.join(hot_ids, "user_id", "left_semi")
            .repartitionByRange(parts, "user_id", *sort_cols)
            .withColumn("_bucket", F.spark_partition_id().cast("long")),
            "velocity-hot-chunks").withColumn("_hot", F.lit(True))
        cold_keyed = base.join(hot_ids, "user_id", "left_anti").withColumns(
            {"_bucket": F.lit(0).cast("long"), "_hot": F.lit(False)})
        keyed = hot_keyed.unionByName(cold_keyed)

        # Phases 1 and 2 run on hot users only.
        # A chunk's entry state is anchored at an earlier order of the user or
        # is the saved one, so only those entries need a summary row.
        earlier = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        reach = (hot_keyed.groupBy("user_id", "_bucket").agg(F.max("_t").alias("_last"))
                 .withColumn("_reach", F.coalesce(F.max("_last").over(earlier), F.lit(_NEVER)))
                 .join(saved_df.select("user_id", F.col("s_anchor_us").alias("_saved")), "user_id", "left")
                 .select("user_id", "_bucket", "_reach", F.coalesce("_saved", F.lit(_NEVER)).alias("_saved")))
        hot_input = hot_keyed.select("user_id", "_bucket", *dict.fromkeys(["_t", *sort_cols])).join(
            reach, ["user_id", "_bucket"])
        summaries = (hot_input.repartition("user_id", "_bucket")
                     .sortWithinPartitions("user_id", "_bucket", *sort_cols)
                     .mapInPandas(_summaries_fn(W, M), _SUMMARY_SCHEMA))
        hot_saved = saved_df.join(hot_ids, "user_id", "left_semi")
        composed = (summaries.join(hot_saved, "user_id", "left")
                    .groupBy("user_id")
                    .applyInPandas(_compose_fn(M), _ENTRY_SCHEMA))
        # Virtual rows carry the state entering a chunk: composed entries for hot
        # chunks, saved counters for everyone else (their single chunk 0).
        entries = composed.select("user_id", "_bucket", F.col("entry_anchor").alias("_v_anchor"),
                                  F.col("entry_count").alias("_v_count")).unionByName(
            saved_df.join(hot_ids, "user_id", "left_anti").select(*cold_cols))
        keyed = keyed.drop("_hot")
    else:
        keyed = base.withColumn("_bucket", F.lit(0).cast("long"))
        entries = saved_df.select(*cold_cols)

    real = keyed.withColumns({
        "_virtual": F.lit(False), "_v_anchor": F.lit(0).cast("long"), "_v_count": F.lit(0).cast("long")})
    # Whole numbers stay free of nulls: numpy would turn the column into floats.
    virtual = entries.withColumn("_virtual", F.lit(True)).withColumns(
        {f.name: F.lit(0).cast(f.dataType) for f in real.schema.fields
         if isinstance(f.dataType, T.IntegralType) and f.name not in entries.columns})
    stream = real.unionByName(virtual, allowMissingColumns=True)

    out_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in orders.schema.fields] + [
        T.StructField("_anchor_us", T.LongType()), T.StructField("_count", T.LongType()),
        T.StructField("_verdict", T.StringType())])
    sort_spec = ["user_id", "_bucket", F.col("_virtual").desc()] + sort_cols
    scanned = (stream.repartition("user_id", "_bucket")
               .sortWithinPartitions(*sort_spec)
               .mapInArrow(_scan_fn(W, M, orders.columns), out_schema))
    return scanned.select(
        *orders.columns,
        F.timestamp_micros("_anchor_us").alias("anchor"),
        F.col("_count").alias("velocity_count"),
        F.col("_verdict").alias("verdict"),
    )


def velocity_check(nonrisky: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING,
                   saved: DataFrame | None = None, order: str = "time") -> DataFrame:
    """Per input order: request_id, user_id, ts, anchor, verdict."""
    slim = nonrisky.select("request_id", "user_id", "ts")
    return anchored_velocity(slim, cfg, order=order, saved=saved).select(
        "request_id", "user_id", "ts", "anchor", "verdict")


def velocity_backtest(orders: DataFrame, windows: Iterable[int] = (30, 60, 120), limits: Iterable[int] = (2, 3, 5),
                      cfg: ScreeningConfig = DEFAULT_SCREENING) -> DataFrame:
    """What each pair of window (seconds) and order limit would have blocked, one row per pair.

    The orders are written once; every setting starts from empty counters.
    """
    orders = write_once(orders.select("request_id", "user_id", "ts", "amount"), "velocity-input")
    blocked = F.col("verdict") == HIGH_VELOCITY

    def outcome(window: int, limit: int) -> DataFrame:
        setting = replace(cfg, window_seconds=window, max_orders=limit)
        return anchored_velocity(orders, setting, materialize=False).agg(
            F.lit(window).alias("window_s"), F.lit(limit).alias("max_orders"),
            F.count_if(~blocked).alias("approved"), F.count_if(blocked).alias("blocked"),
            F.count_distinct(F.when(blocked, F.col("user_id"))).alias("blocked_users"),
            F.coalesce(rounded_total(F.when(blocked, F.col("amount"))), F.lit(0.0)).alias("blocked_amount"))

    return reduce(DataFrame.unionByName, [outcome(w, m) for w in windows for m in limits])


def final_state(scored: DataFrame, saved: DataFrame | None = None, order: str = "time") -> DataFrame:
    """Per-user (count, anchor) after the last order, keeping untouched saved state.

    A partial aggregate (max_by) per user, so a hot user costs no skewed task.
    """
    ordering = F.struct("ts", "request_id") if order == "time" else F.col("request_id")
    last = scored.groupBy("user_id").agg(
        F.max_by(F.struct(F.col("velocity_count").alias("count"), "anchor"), ordering).alias("s"))
    last = last.select("user_id", F.col("s.count").alias("count"), F.col("s.anchor").alias("anchor"))
    if saved is None:
        return last
    kept = saved.join(last.select("user_id"), "user_id", "left_anti").select(
        "user_id", F.col("s_count").alias("count"), F.timestamp_micros("s_anchor_us").alias("anchor"))
    return last.unionByName(kept)


def calendar_minute_velocity(nonrisky: DataFrame, cfg: ScreeningConfig = DEFAULT_SCREENING) -> DataFrame:
    """Rank orders per (user, UTC calendar minute) by (ts, request_id); rank > M is blocked."""
    from ordersieve.operators.ranking import rank_within_key

    minute = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(60_000_000)) * F.lit(60_000_000))
    keyed = nonrisky.select("request_id", "user_id", "ts", minute.alias("minute_start"))
    ranked = rank_within_key(keyed, ["user_id", "minute_start"], ["ts", "request_id"], "rank")
    return ranked.select(
        "request_id", "user_id", "minute_start", "rank",
        F.when(F.col("rank") > cfg.max_orders, F.lit(HIGH_VELOCITY)).otherwise(F.lit(OK)).alias("verdict"))

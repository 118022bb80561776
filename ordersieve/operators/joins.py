"""Join helpers: an explicit size check before broadcasting, and periods of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a side has few enough rows to be sent to every task."""
    return side.limit(limit + 1).count() <= limit


def broadcast_if_small(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side and finding it within ``limit``.

    The count runs over a small lookup table (a risk list, a hot-user list);
    larger sides fall back to the planner's shuffle join.
    """
    return F.broadcast(side) if fits_broadcast(side, limit) else side


def join_periods(rows: DataFrame, periods: DataFrame, key: str, time: Column, how: str = "left") -> DataFrame:
    """Join each row with the period [valid_from, valid_to) of its key that holds its time.

    A null bound is open. ``periods`` has the columns ``key``, valid_from and
    valid_to. Time is cut into as many cells as a key has periods on average,
    and rows meet only the periods that touch their own cell, so a long history
    costs a row no more than a short one. The cells at most double the periods.
    """
    about = periods.agg(F.unix_micros(F.min("valid_from")).alias("first"), F.unix_micros(F.max("valid_from")).alias("last"),
                        F.count("*").alias("n"), F.count_distinct(key).alias("keys")).first()
    cells = max(1, about["n"] // max(1, about["keys"]))
    first, width = about["first"] or 0, max(1, ((about["last"] or 0) - (about["first"] or 0)) // cells)

    def cell(t: Column) -> Column:
        at = F.floor((F.unix_micros(t) - first) / width)
        return F.when(t.isNotNull(), F.least(F.greatest(at, F.lit(0)), F.lit(cells)).cast("int"))

    names = {c: f"_p_{c}" for c in (key, "valid_from", "valid_to")}
    spread = periods.withColumn("_p_cell", F.explode(F.sequence(
        F.coalesce(cell(F.col("valid_from")), F.lit(0)), F.coalesce(cell(F.col("valid_to")), F.lit(cells)))))
    spread = broadcast_if_small(spread.withColumnsRenamed({key: names[key]}).withColumns(
        {names[c]: F.col(c) for c in ("valid_from", "valid_to")}))
    start, end = F.col(names["valid_from"]), F.col(names["valid_to"])
    inside = ((F.col("_key") == F.col(names[key])) & (F.col("_cell") == F.col("_p_cell"))
              & (start.isNull() | (start <= F.col("_time"))) & (end.isNull() | (F.col("_time") < end)))
    placed = rows.withColumns({"_key": F.col(key), "_time": time, "_cell": cell(time)})
    return placed.join(spread, inside, how).drop("_key", "_time", "_cell", "_p_cell", *names.values())

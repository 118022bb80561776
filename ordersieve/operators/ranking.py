"""Exact 1-based rank of rows within a key, without one task per key.

A window partitioned by a low-cardinality key (a country) or a hot key (a
bot's minute) would put all of that key's rows into one task. Instead rows
are range-partitioned on (key, order) and sorted within partitions, so a
large key spans several partitions in order. Each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition id in the
high bits, row index in the low bits). A small table per (partition, key)
holds the key's first index there and the number of its rows in earlier
partitions; rank = index - first index + 1 + earlier rows. Range partitioning
draws new boundaries each time it runs, so the partitioned rows are written
once, with partition and index, and every later step reads that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.session import materialize as write_once


def rank_within_key(df: DataFrame, keys: list[str], order: list[str], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the row's 1-based position within its key by ``order``.

    ``order`` must break ties (end with a unique column) for ranks to be unique.
    """
    staged = write_once(df.repartitionByRange(*keys, *order)
                        .sortWithinPartitions(*keys, *order)
                        .withColumn("_pid", F.spark_partition_id())
                        .withColumn("_idx", F.monotonically_increasing_id()), "ranked-partitions")
    per_part = staged.groupBy("_pid", *keys).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_pid").alias("_o_pid"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    cond = F.col("_pid") == F.col("_o_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    ranked = staged.join(offsets, cond, "inner")
    return ranked.select(
        *df.columns,
        (F.col("_idx") - F.col("_first") + F.lit(1) + F.col("_before")).cast("long").alias(rank_col))

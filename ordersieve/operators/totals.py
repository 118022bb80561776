"""Report totals that are kept up to date from changed orders alone.

A total is stored as the exact units per money band that ``functions.money``
sums, with the number of orders behind them. Such parts can be added and taken
back, so an order stored again takes its old row out of its old groups and adds
its new row to its new ones, and no other order is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import BAND, TOTAL, UNITS, finite_amount

TOTALS_SCHEMA = "snapshot string, name string, band int, units decimal(38,0), orders bigint"
BY_COUNTRY, BY_STATUS, BY_PRODUCT = "analytics_by_country", "analytics_by_status", "analytics_by_product"
GROUP = ("snapshot", "name")


def totals_of(rows: DataFrame, *also: str) -> DataFrame:
    """What ledger rows add to the three reports, per ``also``, report, group and band.

    Rows with ``sign`` -1 are taken back. The status report counts orders and
    has no money: its units are 0.
    """
    revenue = F.when(F.col("status") == "APPROVED", finite_amount(F.col("amount")))
    parts = rows.select(*also, "sign", "country_code", "product", "status", revenue.alias("amount")).select(
        *also, "sign", "country_code", "product", "status", F.expr(BAND).alias("band"), F.expr(UNITS).alias("units"))

    def entry(snapshot: str, name: str, band=F.col("band"), units=F.col("units")):
        return F.struct(F.lit(snapshot).alias("snapshot"), F.col(name).alias("name"), band.alias("band"), units.alias("units"))

    orders = entry(BY_STATUS, "status", F.lit(-1), F.lit(0).cast("decimal(38,0)"))
    spread = parts.select(*also, "sign", F.explode(F.array(
        entry(BY_COUNTRY, "country_code"), entry(BY_PRODUCT, "product"), orders)).alias("e")).select(*also, "sign", "e.*")
    return (spread.where("band IS NOT NULL").groupBy(*also, *GROUP, "band")
            .agg(F.sum(F.expr("CASE WHEN sign < 0 THEN -units ELSE units END")).alias("units"), F.sum("sign").alias("orders")))


def add_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals with the changes of all days added; groups without orders are left out."""
    columns = [*GROUP, "band", "units", "orders"]
    return (totals.select(*columns).unionByName(changes.select(*columns)).groupBy(*GROUP, "band")
            .agg(F.sum("units").cast("decimal(38,0)").alias("units"), F.sum("orders").alias("orders")).where("orders > 0"))


def reported(totals: DataFrame, *also: str) -> DataFrame:
    """Each group's figure as the reports show it: revenue to cents, or the number of orders; null without orders."""
    pieces = F.collect_list(F.when(F.col("orders") > 0, F.struct("band", "units")))
    grouped = totals.groupBy(*also, *GROUP).agg(pieces.alias("pieces"), F.sum("orders").alias("orders"))
    count = F.when(F.col("orders") > 0, F.col("orders").cast("double"))
    return grouped.select(*also, *GROUP, F.when(F.col("snapshot") == BY_STATUS, count).otherwise(F.expr(TOTAL)).alias("figure"))


def reports_from(totals: DataFrame) -> dict[str, DataFrame]:
    """The three grouped dashboard reports, without reading the ledger."""
    figures = reported(totals)

    def report(snapshot: str, name: str, figure: str, kind: str = "double") -> DataFrame:
        return figures.where(F.col("snapshot") == snapshot).select(F.col("name").alias(name), F.col("figure").cast(kind).alias(figure))

    return {BY_COUNTRY: report(BY_COUNTRY, "country_code", "total_revenue").orderBy(F.desc("total_revenue"), "country_code"),
            BY_STATUS: report(BY_STATUS, "status", "total_orders", "bigint"),
            BY_PRODUCT: report(BY_PRODUCT, "product", "total_revenue").orderBy(F.desc("total_revenue"), "product")}


def changed_figures(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """What each day changed in the reports: (day, snapshot, name, before, after), null where a report lacks the group.

    ``totals`` stand before the first day of ``changes``. A group's parts are
    summed up to each day that touched it, so the work grows with the changes
    and not with the days between them.
    """
    start = totals.withColumn("day", F.lit(None).cast("date")).select("day", *GROUP, "band", "units", "orders")
    steps = start.unionByName(changes.select(*start.columns))
    # Every band of a group gets a row for each of the group's days, and one for the time before them.
    touched = steps.groupBy(*GROUP).agg(F.collect_set("day").alias("days"), F.collect_set("band").alias("bands")).where("size(days) > 0")
    empty = (touched.select(*GROUP, "bands", F.explode(F.concat("days", F.array(F.lit(None).cast("date")))).alias("day"))
             .select("day", *GROUP, F.explode("bands").alias("band"), F.lit(0).cast("decimal(38,0)").alias("units"),
                     F.lit(0).cast("bigint").alias("orders")))
    so_far = Window.partitionBy(*GROUP, "band").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    summed = steps.unionByName(empty).groupBy("day", *GROUP, "band").agg(F.sum("units").alias("units"), F.sum("orders").alias("orders"))
    standing = summed.select("day", *GROUP, "band", F.sum("units").over(so_far).cast("decimal(38,0)").alias("units"),
                             F.sum("orders").over(so_far).alias("orders"))
    before = F.lag("figure").over(Window.partitionBy(*GROUP).orderBy("day"))
    return (reported(standing, "day").withColumn("before", before).where(F.col("day").isNotNull() & ~F.col("before").eqNullSafe(F.col("figure")))
            .select("day", *GROUP, "before", F.col("figure").alias("after")))

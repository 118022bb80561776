"""Ledger reports and dashboard figures.

All reports read typed ledger rows (see ``scan_ledger``). Money totals are
exact sums rounded half away from zero (``functions.money``); rows
with a null, NaN or infinite amount are left out of money totals. Groups use
exact text: null, "", "None" and lower-case codes are groups of their own.
Aggregations are partial/final hash aggregates; the top-k reports plan as a
distributed take-ordered, never a global sort.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions import labels as L
from ordersieve.functions.money import BAND, TOTAL, UNITS, exact_mean, exact_totals, finite_amount
from ordersieve.functions.timestamps import to_iso_utc

LEDGER_VIEW_COLUMNS = ("order_id", "user_id", "country_code", "product", "amount", "status", "timestamp")


def _revenue_by(rows: DataFrame, key: str) -> DataFrame:
    fin = rows.where(finite_amount(F.col("amount")).isNotNull())
    return (exact_totals(fin, [key], F.col("amount"), "total_revenue")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last(key)))


def dashboard_aggregates(ledger: DataFrame) -> DataFrame:
    """Approved revenue per country, per product and order count per status, in one scan.

    Grouping sets expand each row three ways before the partial aggregate, so
    the ledger is read once for all three reports. ``_set`` tells the groups
    apart (a null country is a group of its own, not a missing key). Money is
    summed by group and band first, see ``functions.money``.
    """
    appr = F.when((F.col("status") == "APPROVED") & finite_amount(F.col("amount")).isNotNull(), F.col("amount"))
    keys = ["country_code", "product", "status"]
    parts = ledger.select(*keys, appr.alias("amount")).select(*keys, F.expr(BAND).alias("band"), F.expr(UNITS).alias("units")) \
        .groupingSets([["country_code", "band"], ["product", "band"], ["status"]], *keys, "band").agg(
            F.grouping_id().alias("_gid"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("total_orders"))
    # grouping_id bits (country_code, product, status, band): 1 marks a column not grouped.
    which = F.when(F.col("_gid") == 0b0110, "country").when(F.col("_gid") == 0b1010, "product").otherwise("status")
    pieces = F.collect_list(F.when(F.col("band").isNotNull(), F.struct("band", "units")))
    return parts.groupBy(which.alias("_set"), *keys).agg(
        pieces.alias("pieces"), F.sum("total_orders").alias("total_orders")).withColumn("total_revenue", F.expr(TOTAL))


def split_dashboard_aggregates(agg: DataFrame) -> dict[str, DataFrame]:
    """The three reports out of ``dashboard_aggregates``' result."""
    def revenue(key: str, which: str) -> DataFrame:
        return (agg.where((F.col("_set") == which) & F.col("total_revenue").isNotNull())
                .select(key, "total_revenue").orderBy(F.desc("total_revenue"), F.asc_nulls_last(key)))

    return {
        "analytics_by_country": revenue("country_code", "country"),
        "analytics_by_status": agg.where(F.col("_set") == "status").select("status", "total_orders"),
        "analytics_by_product": revenue("product", "product"),
    }


def approved_orders(ledger: DataFrame) -> DataFrame:
    """Rows whose current status is exactly APPROVED."""
    return ledger.where(F.col("status") == "APPROVED")


def revenue_by_country(ledger: DataFrame) -> DataFrame:
    return _revenue_by(ledger, "country_code")


def revenue_by_product(ledger: DataFrame) -> DataFrame:
    return _revenue_by(ledger, "product")


def approved_revenue_by_country(ledger: DataFrame) -> DataFrame:
    return _revenue_by(approved_orders(ledger), "country_code")


def approved_revenue_by_product(ledger: DataFrame) -> DataFrame:
    return _revenue_by(approved_orders(ledger), "product")


def orders_by_status(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_status_reason(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("total_orders"))


def recent_orders(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The n latest rows with a timestamp, ties broken by order_id, newest first."""
    return (ledger.where(F.col("timestamp").isNotNull())
            .orderBy(F.desc("timestamp"), F.desc("order_id")).limit(n)
            .select(*LEDGER_VIEW_COLUMNS))


def kpi_total_revenue(ledger: DataFrame) -> DataFrame:
    """Exact sum of the rounded per-country approved totals; 0 when empty."""
    per_country = approved_revenue_by_country(ledger)
    return exact_totals(per_country, [], F.col("total_revenue"), "total").select(
        F.coalesce("total", F.lit(0.0)).alias("total_revenue"))


def kpi_total_orders(ledger: DataFrame) -> DataFrame:
    return ledger.agg(F.count(F.lit(1)).alias("total_orders"))


def kpi_average_ticket(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Exact mean amount of the n most recent orders with a finite amount."""
    return exact_mean(recent_orders(ledger, n), F.col("amount"), "average_ticket")


def status_share(ledger: DataFrame) -> DataFrame:
    """Count and percentage of all orders per status.

    The window spans the aggregated result only (one row per status).
    """
    counts = orders_by_status(ledger)
    total = F.sum("total_orders").over(Window.partitionBy())
    return counts.select("status", "total_orders",
                         (F.lit(100.0) * F.col("total_orders") / total).cast("double").alias("percent"))


def labelled_status_share(ledger: DataFrame) -> DataFrame:
    s = status_share(ledger)
    return s.select("status", L.chart_status_label(F.col("status")).alias("label"), "total_orders", "percent")


def labelled_country_revenue(ledger: DataFrame) -> DataFrame:
    r = approved_revenue_by_country(ledger)
    return r.select("country_code", L.country_label(F.col("country_code")).alias("label"), "total_revenue")


def refresh_summary(ledger: DataFrame) -> DataFrame:
    """Countries and products with approved revenue (a null group counts) and total orders.

    One pass over the ledger: two distinct counts plus a null-group flag each.
    """
    appr = (F.col("status") == "APPROVED") & finite_amount(F.col("amount")).isNotNull()

    def groups(col: str):
        distinct = F.count_distinct(F.when(appr, F.col(col)))
        has_null = F.coalesce(F.max(F.when(appr & F.col(col).isNull(), F.lit(1))), F.lit(0))
        return (distinct + has_null).cast("long")

    return ledger.agg(groups("country_code").alias("countries"), groups("product").alias("products"),
                      F.count(F.lit(1)).alias("orders"))


def top_products(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` products with the highest approved revenue, ranked from 1."""
    top = approved_revenue_by_product(ledger).orderBy(
        F.desc("total_revenue"), F.asc_nulls_last("product")).limit(limit)
    w = Window.orderBy(F.desc("total_revenue"), F.asc_nulls_last("product"))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "product", "total_revenue")


def revenue_in_period(ledger: DataFrame, since, until) -> DataFrame:
    """Approved revenue per country for orders screened in [since, until)."""
    ts = F.col("timestamp")
    inside = approved_orders(ledger).where(
        ts.isNotNull() & (ts >= F.lit(since).cast("timestamp")) & (ts < F.lit(until).cast("timestamp")))
    return _revenue_by(inside, "country_code")


def filtered_reports(ledger: DataFrame, countries: Iterable[str], statuses: Iterable[str]) -> DataFrame:
    """Orders and revenue per (country, status) restricted to chosen values, before grouping."""
    kept = ledger.where(F.col("country_code").isin(*list(countries)) & F.col("status").isin(*list(statuses)))
    return exact_totals(kept, ["country_code", "status"], F.col("amount"), "total", total_orders=F.lit(1)).select(
        "country_code", "status", "total_orders", F.coalesce("total", F.lit(0.0)).alias("total_revenue"))


def approx_distinct_users_by_country(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per country (relative error ~rsd)."""
    return (ledger.where(F.col("user_id").isNotNull()).groupBy("country_code")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def approx_amount_quantiles_by_product(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of approved finite amounts per product, with exact n."""
    fin = approved_orders(ledger).where(finite_amount(F.col("amount")).isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return fin.groupBy("product").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def display_labels(ledger: DataFrame) -> DataFrame:
    return ledger.select("order_id", L.country_label(F.col("country_code")).alias("country_label"),
                         L.status_label(F.col("status")).alias("status_label"))


def threshold_bands(ledger: DataFrame) -> DataFrame:
    b = L.band(F.col("amount"), L.AMOUNT_STEPS)
    return ledger.select("order_id", "amount", b.alias("band"), L.band_color(b).alias("color"))


def recent_orders_panel(ledger: DataFrame) -> DataFrame:
    r = recent_orders(ledger)
    b = L.band(F.col("amount"), L.AMOUNT_STEPS)
    return r.select("order_id", "timestamp", "user_id", L.country_label(F.col("country_code")).alias("country_label"),
                    "product", "amount", L.status_label(F.col("status")).alias("status_label"),
                    b.alias("band"), L.band_color(b).alias("color"))


def recent_orders_view(ledger: DataFrame, column: str | None = None, value=None) -> DataFrame:
    """Recent orders filtered after the limit by ``column == value``, with the shown count."""
    r = recent_orders(ledger)
    if column is not None:
        r = r.where(F.col(column) == F.lit(value))
    return r.withColumn("shown", F.count(F.lit(1)).over(Window.partitionBy()).cast("long"))


def kpi_tiles(ledger: DataFrame) -> DataFrame:
    """The three KPI tiles with their threshold bands, from one ledger version."""
    # Revenue and orders come from one scan.
    approved = F.when(F.col("status") == "APPROVED", F.col("amount"))
    per_country = exact_totals(ledger, ["country_code"], approved, "revenue", orders=F.lit(1))
    totals = exact_totals(per_country, [], F.col("revenue"), "revenue", orders=F.col("orders")).select(
        F.coalesce("revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("orders").cast("double"), F.lit(0.0)).alias("total_orders"))
    sums = totals.select(F.inline(F.array(*[
        F.struct(F.lit(kpi).alias("kpi"), F.col(kpi).alias("value")) for kpi in ("total_revenue", "total_orders")])))
    ticket = kpi_average_ticket(ledger).select(F.lit("average_ticket").alias("kpi"),
                                               F.col("average_ticket").alias("value"))
    tiles = sums.unionByName(ticket)
    band = F.when(F.col("kpi") == "total_revenue", L.band(F.col("value"), L.KPI_STEPS["total_revenue"])) \
        .when(F.col("kpi") == "total_orders", L.band(F.col("value"), L.KPI_STEPS["total_orders"])) \
        .otherwise(L.band(F.col("value"), L.KPI_STEPS["average_ticket"]))
    return tiles.select("kpi", "value", band.alias("band"))


def rejection_summary(rejections: DataFrame, intake: DataFrame) -> DataFrame:
    """Rejected intake messages per UTC day, field and error type.

    ``rejections`` are order_rejections rows (request_id, loc, msg, type);
    ``intake`` supplies each message's created_at. field is the last part of
    loc ("body" for an unreadable message).
    """
    days = intake.select("request_id", F.to_date(F.col("created_at")).alias("day"))
    return (rejections.join(days, "request_id")
            .groupBy("day", F.element_at("loc", -1).alias("field"), "type")
            .agg(F.count(F.lit(1)).alias("rejections"), F.count_distinct("request_id").alias("messages")))


def screening_summary(screened: DataFrame) -> DataFrame:
    """Verdicts per UTC day and reason, with the amount they carry (exact, to cents)."""
    days = screened.withColumn("day", F.to_date(F.col("ts")))
    return exact_totals(days, ["day", "status", "reason"], F.col("amount"), "total_amount", orders=F.lit(1)).select(
        "day", "status", "reason", "orders", "total_amount")


def resent_orders(screened: DataFrame) -> DataFrame:
    """Order ids in more than one screened message, and whether their contents or verdict changed.

    Only partial aggregates, so an id that a third of all messages share is combined before it moves.
    """
    version = F.struct("user_id", "country_code", "product", "amount")
    ends = F.struct("request_id", "amount", "reason")
    found = screened.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct(version).alias("versions"),
        F.min_by(ends, "request_id").alias("first"), F.max_by(ends, "request_id").alias("last")).where("messages > 1")
    return found.select("order_id", "messages", "versions", *[
        F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in ("request_id", "amount", "reason") for end in ("first", "last")])


def encode_records(ledger: DataFrame) -> DataFrame:
    """Each ledger row as a JSON object; nulls written as null, time as ISO UTC."""
    amount = F.when(finite_amount(F.col("amount")).isNotNull(), F.col("amount"))
    obj = F.struct("order_id", "user_id", "country_code", "product", amount.alias("amount"), "status",
                   to_iso_utc(F.col("timestamp")).alias("timestamp"))
    return ledger.select("order_id", F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"))


def iso_timestamps(stored_text: DataFrame) -> DataFrame:
    from ordersieve.functions.timestamps import parse_iso

    ts = parse_iso(F.col("timestamp"))
    return stored_text.select("order_id", F.col("timestamp").alias("raw"), ts.alias("ts"),
                              to_iso_utc(ts).alias("iso"))


def _revenue_query(key: str) -> str:
    """Exact revenue per key, summed by band first (``functions.money``); {view} names the ledger view."""
    return f"""
        SELECT {key}, {TOTAL} AS total_revenue FROM (
          SELECT {key}, collect_list(struct(band, units)) AS pieces FROM (
            SELECT {key}, band, sum(units) AS units FROM (
              SELECT {key}, {BAND} AS band, {UNITS} AS units
              FROM {{view}} WHERE amount IS NOT NULL AND NOT isnan(amount) AND abs(amount) != double('inf'))
            GROUP BY {key}, band)
          GROUP BY {key})
        ORDER BY total_revenue DESC, {key}"""


# The three saved ad-hoc queries over the ledger view; {view} names the view.
SAVED_QUERIES = {
    "revenue_by_country": _revenue_query("country_code"),
    "orders_by_status": """
        SELECT status, COUNT(*) AS total_orders
        FROM {view}
        GROUP BY status""",
    "revenue_by_product": _revenue_query("product"),
}

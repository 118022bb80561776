"""Exact totals of any finite amounts, compared with decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from ordersieve.functions.money import exact_mean, exact_totals
from ordersieve.operators import reports as RP
from ordersieve.plans.refresh import compute_reports, saved_report


def rounded(amounts):
    with localcontext(prec=700):
        return float(sum(Decimal(repr(a)) for a in amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))


def amounts_by_group():
    """Amounts made up for the test: sums that cancel, halves of a cent, the largest and smallest doubles."""
    rng = random.Random(3)
    groups = {"cancels": [1e17, 0.3, -1e17], "below half": [0.00499999999999], "half": [1.005], "negative half": [-1.005, 0.0],
              "ends": [1e308, -1e308, 5e-324, 0.015], "tenths": [0.1] * 10, "large": [1e300, 12.5], "hardly": [-0.001]}
    for i in range(200):
        powers = [rng.choice([rng.randrange(-320, 300), rng.randrange(-12, 22), 3, 2]) for _ in range(rng.randrange(1, 8))]
        groups[f"random {i}"] = [rng.choice([1, -1]) * rng.random() * 10 ** p for p in powers]
    return groups


def test_totals_are_exact(spark):
    groups = amounts_by_group()
    rows = [(k, a) for k, amounts in groups.items() for a in amounts] + [("none", None), ("none", float("nan"))]
    table = spark.createDataFrame(rows, "k string, a double").repartition(5)
    got = {r.k: (r.total, r.n) for r in exact_totals(table, ["k"], F.col("a"), "total", n=F.lit(1)).collect()}
    assert got == {k: (rounded(a), len(a)) for k, a in groups.items()} | {"none": (None, 2)}
    assert exact_totals(table.limit(0), [], F.col("a"), "total").first().total is None


def test_all_forms_of_the_revenue_reports_are_exact(spark):
    groups = {k: v for k, v in amounts_by_group().items() if not k.startswith("random")}
    ledger = spark.createDataFrame(
        [(f"{k}{i}", "u", k, k, a, "APPROVED", None) for k, amounts in groups.items() for i, a in enumerate(amounts)],
        "order_id string, user_id string, country_code string, product string, amount double, status string, "
        "timestamp timestamp")
    expected = {k: rounded(a) for k, a in groups.items()}
    ledger.createOrReplaceTempView("exact_ledger")
    aggregates = RP.split_dashboard_aggregates(RP.dashboard_aggregates(ledger))
    for table in (saved_report(spark, "revenue_by_country", "exact_ledger"), saved_report(spark, "revenue_by_product", "exact_ledger"),
                  aggregates["analytics_by_country"], aggregates["analytics_by_product"],
                  compute_reports(ledger)["analytics_by_country"], RP.revenue_by_product(ledger)):
        assert {r[0]: r[1] for r in table.collect()} == expected
    assert RP.kpi_total_revenue(ledger).first()[0] == rounded(expected.values())


def test_means_are_exact(spark):
    groups = list(amounts_by_group().items())[:24] + [("thirds", [1.0, 0.0, 0.0]), ("seven", [699.99] * 6 + [700.01])]
    for name, amounts in groups:
        table = spark.createDataFrame([(a,) for a in amounts] + [(None,), (float("inf"),)], "a double").coalesce(1)
        with localcontext(prec=1100):
            mean = float(sum(Decimal(repr(a)) for a in amounts) / len(amounts))
        assert exact_mean(table, F.col("a"), "mean").first().mean == mean, name
    assert exact_mean(table.limit(0), F.col("a"), "mean").first().mean is None

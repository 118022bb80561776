"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from helpers import duck, rows_of
from ordersieve.operators.report_sql import REFERENCE_SQL
from ordersieve.plans import jobs


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_equals_reference_sql(spark, data_root, which, name):
    d = f"{data_root}/{which}"
    expected = rows_of(duck(d).execute(REFERENCE_SQL[name]).fetchall())
    got = rows_of(getattr(jobs, name)(spark, d).collect())
    assert got == expected


def test_reports_on_an_empty_ledger(spark, tmp_path):
    from ordersieve.operators import reports as RP

    empty = spark.createDataFrame([], "order_id string, user_id string, country_code string, product string, "
                                      "amount double, status string, timestamp timestamp")
    assert RP.kpi_total_revenue(empty).first()[0] == 0.0
    assert RP.kpi_total_orders(empty).first()[0] == 0
    assert RP.kpi_average_ticket(empty).first()[0] is None
    assert tuple(RP.refresh_summary(empty).first()) == (0, 0, 0)
    assert RP.recent_orders(empty).count() == 0 and RP.top_products(empty).count() == 0
    assert [r.kpi for r in RP.kpi_tiles(empty).collect()] == ["total_revenue", "total_orders", "average_ticket"]


def test_approximate_reports_stay_within_their_bounds(spark, sf001):
    from pyspark.sql import functions as F

    ledger = jobs.scan_ledger(spark, sf001)
    exact = {r[0]: r[1] for r in ledger.where(F.col("user_id").isNotNull()).groupBy("country_code")
             .agg(F.count_distinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_users_by_country(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = jobs.approx_amount_quantiles_by_product(spark, sf001).collect()
    amounts = {}
    for r in jobs.approved_orders(spark, sf001).collect():
        if r.amount is not None and r.amount == r.amount and abs(r.amount) != float("inf"):
            amounts.setdefault(r.product, []).append(r.amount)
    for row in q:
        vals = sorted(amounts[row.product])
        n = len(vals)
        assert row.n == n
        for qq, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - qq * n) for rk in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_one_scan_refresh_equals_separate_reports(spark, data_root, which, tmp_path):
    from ordersieve.plans import refresh as RF
    from ordersieve.sources import snapshots as SN

    ledger = jobs.scan_ledger(spark, f"{data_root}/{which}")
    RF.refresh_once(ledger, str(tmp_path))
    for name, df in RF.compute_reports(ledger).items():
        assert rows_of(SN.read_snapshot(spark, str(tmp_path), name).collect()) == rows_of(df.collect())

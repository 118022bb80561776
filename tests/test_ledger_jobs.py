"""Ledger jobs by content: each result follows from the rows that simpler jobs return."""

from collections import Counter

from ordersieve.operators.ledger import LEDGER_COLUMNS
from ordersieve.plans import jobs
from ordersieve.streaming.runs import RunStore


def _rows(frame, columns=LEDGER_COLUMNS):
    # As text, so that NaN equals NaN.
    return Counter(str(tuple(r)) for r in frame.select(*columns).collect())


def test_approved_only_ledger_takes_approved_records_alone(spark, odd_dir):
    latest = {}
    for r in sorted(jobs.normalize_records(spark, odd_dir).collect(), key=lambda r: r.msg_offset):
        if r.status == "APPROVED":
            latest[r.order_id] = str(tuple(r[c] for c in LEDGER_COLUMNS))
    stored = jobs.scan_ledger(spark, odd_dir).collect()
    kept = [str(tuple(None if c == "reason" else r[c] for c in LEDGER_COLUMNS)) for r in stored if r.order_id not in latest]
    assert _rows(jobs.approved_only_ledger(spark, odd_dir)) == Counter(kept) + Counter(latest.values())


def test_compaction_and_reasons_follow_the_upserted_ledger(spark, odd_dir):
    ledger = jobs.upsert_orders(spark, odd_dir)
    assert _rows(jobs.ledger_compaction(spark, odd_dir)) == _rows(ledger)
    counts = Counter((r.status, r.reason) for r in ledger.collect())
    assert {(r.status, r.reason): r.total_orders for r in jobs.orders_by_status_reason(spark, odd_dir).collect()} == counts


def test_saved_queries_give_the_reports(spark, odd_dir):
    want = Counter()
    for name in ("revenue_by_country", "orders_by_status", "revenue_by_product"):
        report = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
        assert Counter(report) == Counter(tuple(r) for r in jobs.sql_report(spark, odd_dir, name).collect())
        want += Counter((name, group, float(value)) for group, value in report)
    assert Counter(tuple(r) for r in jobs.ledger_sql_reports(spark, odd_dir).collect()) == want


def test_tiles_equal_the_single_figures(spark, odd_dir):
    tiles = {r.kpi: r.value for r in jobs.kpi_tiles(spark, odd_dir).collect()}
    assert tiles == {"total_revenue": jobs.kpi_total_revenue(spark, odd_dir).first()[0],
                     "total_orders": jobs.kpi_total_orders(spark, odd_dir).first()[0],
                     "average_ticket": jobs.kpi_average_ticket(spark, odd_dir).first()[0]}


def test_order_flow_run_again_screens_nothing_twice(spark, data_root, tmp_path):
    work = str(tmp_path / "flow")
    first = _rows(jobs.order_flow(spark, f"{data_root}/sf0.001", work))
    runs = RunStore(spark, work).runs()
    assert _rows(jobs.order_flow(spark, f"{data_root}/sf0.001", work)) == first
    assert RunStore(spark, work).runs() == runs == [0]

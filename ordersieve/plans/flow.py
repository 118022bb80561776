"""End-to-end flows: the minimum slice and the whole order flow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.config import DEFAULT_SCREENING, ScreeningConfig
from ordersieve.operators import ledger as LG
from ordersieve.operators import reports as RP
from ordersieve.operators import risk as R
from ordersieve.operators import validation as V
from ordersieve.operators.screening import screen_orders
from ordersieve.sources.streams import run_to_completion
from ordersieve.streaming.runs import RunStore
from ordersieve.streaming.screener import RiskList, start_screener


def approved_revenue_slice(intake: DataFrame, stored_flags: DataFrame,
                           cfg: ScreeningConfig = DEFAULT_SCREENING) -> DataFrame:
    """Validate, screen with the seeded list and report approved revenue per country."""
    accepted = V.validate_orders(intake)
    screened = screen_orders(accepted, R.seed_risk_countries(stored_flags), cfg)
    approved = screened.where(F.col("status") == "APPROVED").select(
        "country_code", "amount", F.lit("APPROVED").alias("status"))
    return RP.approved_revenue_by_country(approved)


def order_flow(store: RunStore, intake_path: str, risk_list: RiskList, saved_state: DataFrame,
               stored_ledger: DataFrame, **options) -> DataFrame:
    """Validate and screen all messages, upsert the verdicts, refresh the reports; returns the final ledger.

    ``risk_list`` returns (seeded list, accepted change requests) and is
    called for every micro-batch. With the store of a flow that ended or was
    stopped, only messages that came since are screened. ``options`` are those
    of ``start_screener``.
    """
    run_to_completion(start_screener(store, intake_path, risk_list, saved_state,
                                     ledger=LG.base_rows(stored_ledger), **options))
    last = store.latest()
    return LG.base_rows(stored_ledger) if last is None else store.ledger(last)


def scheduled_run(store: RunStore, run: int, messages: DataFrame, stored_flags: DataFrame, requests: DataFrame,
                  saved_state: DataFrame) -> DataFrame:
    """The verdicts of one run over the orders of a closed period.

    It goes on from the counters and the risk list that the run before stored.
    A run that was done before is not done again.
    """
    store.screen(run, messages, R.seed_risk_countries(stored_flags), requests, saved_state=saved_state)
    return store.verdicts([run])

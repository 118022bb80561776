"""ordersieve: order screening and order analytics on Apache Spark.

Raw order messages are validated, screened by two ordered fraud rules (risky
country, then an anchored per-user velocity window), upserted into a ledger
keyed by ``order_id``, and summarised into dashboard reports. Every step is a
``DataFrame -> DataFrame`` function so the same logic serves batch replays and
Structured Streaming micro-batches.
"""

from ordersieve.config import ScreeningConfig

__all__ = ["ScreeningConfig"]

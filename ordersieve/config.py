"""Frozen settings shared by the screening, ledger and report jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ScreeningConfig:
    """Settings of the fraud rules.

    window_seconds / max_orders: the anchored velocity rule blocks a user's
    orders once ``max_orders`` were approved inside a window of
    ``window_seconds`` opened by the window's first order.
    max_amount: optional price limit checked after the country rule.
    hot_user_rows: users with more orders than this are split into chunks so
    that no single task holds all of one user's orders.
    """

    window_seconds: float = 60.0
    max_orders: int = 3
    max_amount: float | None = None
    hot_user_rows: int = 200_000

    @property
    def window_us(self) -> int:
        return int(round(self.window_seconds * 1_000_000))


DEFAULT_SCREENING = ScreeningConfig()

"""Dashboard display labels and colour bands, as column expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country code -> label shown on the dashboard's country panels.
COUNTRY_LABELS = {
    "AR": "Argentina", "CR": "Costa Rica", "MX": "México", "BR": "Brasil", "US": "USA",
    "HN": "Honduras", "GT": "Guatemala", "CO": "Colombia", "PE": "Perú",
}
# Status -> label shown in the recent-orders table.
STATUS_LABELS = {"APPROVED": "APROBADO", "BLOCKED": "FRAUDE BLOQUEADO"}
# Status -> label shown in the status share chart.
CHART_STATUS_LABELS = {"APPROVED": "Aprobada", "BLOCKED": "Fraude Bloqueado"}

# Band thresholds, lower bounds inclusive: (yellow from, red from).
AMOUNT_STEPS = (100.0, 500.0)
KPI_STEPS = {
    "total_revenue": (50_000.0, 80_000.0),
    "total_orders": (500.0, 1_000.0),
    "average_ticket": (50.0, 80.0),
}
BAND_COLORS = ("green", "yellow", "red")


def _mapped(col: Column, mapping: dict[str, str]) -> Column:
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col), col)


def country_label(col: Column) -> Column:
    return _mapped(col, COUNTRY_LABELS)


def status_label(col: Column) -> Column:
    return _mapped(col, STATUS_LABELS)


def chart_status_label(col: Column) -> Column:
    return _mapped(col, CHART_STATUS_LABELS)


def band(value: Column, steps: tuple[float, float]) -> Column:
    """Number of thresholds reached (0, 1 or 2); null for null or NaN values."""
    low, high = steps
    return (
        F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int"))
        .when(value >= F.lit(high), F.lit(2))
        .when(value >= F.lit(low), F.lit(1))
        .otherwise(F.lit(0))
    )


def band_color(b: Column) -> Column:
    return F.try_element_at(F.array(*[F.lit(c) for c in BAND_COLORS]), b + 1)

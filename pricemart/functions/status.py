"""Classify a price against its ceiling as safe, alert, intervene or unknown."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricemart.functions.ceilings import exceeds_ceiling

UNKNOWN, SAFE, ALERT, INTERVENE = range(4)

# Mappings from status id to warehouse label, feed map colour and feed legend key.
LABELS = {
    UNKNOWN: "tidak diketahui",
    SAFE: "Aman",
    ALERT: "Waspada",
    INTERVENE: "Intervensi",
}
COLORS = {SAFE: "green", ALERT: "yellow", INTERVENE: "red"}
LEGEND_KEYS = {
    SAFE: "status_aman",
    ALERT: "status_waspada",
    INTERVENE: "status_intervensi",
}

ALERT_THRESHOLD_PCT = 5


def status_from_color(color: Column) -> Column:
    """Return the status id for a map colour, or unknown. Case and whitespace must match exactly."""
    return _map_values(
        color, {name: status for status, name in COLORS.items()}
    ).otherwise(UNKNOWN)


def status_label(status_id: Column) -> Column:
    """Return the label for a status id."""
    return _map_values(status_id, LABELS)


def status_color(status_id: Column) -> Column:
    """Return the map colour for a status id, or null for unknown."""
    return _map_values(status_id, COLORS)


def classify_price(
    price: Column, ceiling: Column, threshold_pct: float = ALERT_THRESHOLD_PCT
) -> Column:
    """Return the status id per the legend: safe up to the ceiling, alert up to the threshold."""
    return (
        F.when(price.isNull() | ceiling.isNull() | (ceiling == 0), UNKNOWN)
        .when(price <= ceiling, SAFE)
        .when(exceeds_ceiling(price, ceiling, threshold_pct), INTERVENE)
        .otherwise(ALERT)
    )


def _map_values(column: Column, mapping: dict) -> Column:
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = F.when(column == first_key, first_value)
    for key, value in remaining_items:
        case_expr = case_expr.when(column == key, value)
    return case_expr

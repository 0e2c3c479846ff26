"""Column expressions shared by the operators; all are Spark built-ins."""

from farelake.functions.exact import (
    exact_mean,
    exact_ratio,
    micro_units,
    round_half_away,
    rounded_decimal_mean,
)
from farelake.functions.timeparts import minutes_between, pickup_date, pickup_hour

__all__ = [
    "exact_mean",
    "exact_ratio",
    "micro_units",
    "minutes_between",
    "pickup_date",
    "pickup_hour",
    "round_half_away",
    "rounded_decimal_mean",
]

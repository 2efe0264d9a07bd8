"""Column expressions shared by the operators; all run inside the JVM."""

from shiftledger.functions.calendar import (
    MONTH_NAMES,
    in_months,
    month_label,
    month_name_of,
    month_number_of_name,
    month_start,
    year_label,
)
from shiftledger.functions.numbers import integral_div, rate_per_hour, rounded_ratio
from shiftledger.functions.time import (
    PUNCH_PATTERN,
    format_seconds,
    punch_is_valid,
    punch_seconds,
    punch_seconds_strict,
)

__all__ = [
    "MONTH_NAMES",
    "PUNCH_PATTERN",
    "format_seconds",
    "in_months",
    "integral_div",
    "month_label",
    "month_name_of",
    "month_number_of_name",
    "month_start",
    "punch_is_valid",
    "punch_seconds",
    "punch_seconds_strict",
    "rate_per_hour",
    "rounded_ratio",
    "year_label",
]

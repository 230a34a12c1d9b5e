"""Column expressions shared by the jobs (all built-in Spark functions)."""

from sanatorio.functions.columns import (
    catalog_list,
    ends_in_digit,
    fits_width,
    money_sum,
    normalise_text,
    percent_of,
    stay_days,
    valid_time,
)

__all__ = [
    "catalog_list", "ends_in_digit", "fits_width", "money_sum", "normalise_text",
    "percent_of", "stay_days", "valid_time",
]

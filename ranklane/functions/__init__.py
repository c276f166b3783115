"""Shared column expressions and DataFrame idioms."""

from ranklane.functions.exprs import (
    java_string_hash,
    parse_utc,
    safe_div,
    utc_date,
    utc_day_of_month,
    utc_day_of_week,
    utc_hour,
)
from ranklane.functions.frames import (
    descending_prefix_sums,
    latest_by,
    ordered_positions,
    spread_rows,
    top_k,
    with_rank,
)

__all__ = [
    "descending_prefix_sums",
    "java_string_hash",
    "latest_by",
    "ordered_positions",
    "parse_utc",
    "safe_div",
    "spread_rows",
    "top_k",
    "utc_date",
    "utc_day_of_month",
    "utc_day_of_week",
    "utc_hour",
    "with_rank",
]

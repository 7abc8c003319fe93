"""Column expressions shared by the operators; all run inside the JVM."""

from quoteflow.functions.numeric import (
    day_return_pct,
    exact_mean,
    exact_mean_rounded,
    to_number,
)
from quoteflow.functions.dates import parse_obs_date, year_prefix
from quoteflow.functions.text import format_value

__all__ = [
    "day_return_pct",
    "exact_mean",
    "exact_mean_rounded",
    "to_number",
    "parse_obs_date",
    "year_prefix",
    "format_value",
]

"""Column expressions shared by the cleaning and report jobs."""

from opsframe.functions.dates import parse_date_dmy, parse_date_ymd
from opsframe.functions.numeric import exact_mean, exact_pct, exact_ratio
from opsframe.functions.text import CI_AI, ci, contains_ci, equals_ci

__all__ = [
    "CI_AI", "ci", "contains_ci", "equals_ci",
    "parse_date_dmy", "parse_date_ymd",
    "exact_ratio", "exact_pct", "exact_mean",
]

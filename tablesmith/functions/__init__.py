"""Column functions: text cleaning, dates, numbers and labelled bins, all native expressions."""

from tablesmith.functions.dates import parse_yy_dd_mm, utc_date_of_iso
from tablesmith.functions.numbers import cut_bins, nan_to_null, percent_to_double, safe_ratio

__all__ = [
    "cut_bins",
    "nan_to_null",
    "parse_yy_dd_mm",
    "percent_to_double",
    "safe_ratio",
    "utc_date_of_iso",
]

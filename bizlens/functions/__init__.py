"""Column expressions used across the reports."""

from bizlens.functions.dates import (
    minute_field,
    month_name,
    ntz_from_text,
    parse_day_month_year,
    seconds_between,
    utc_date,
    utc_hour_start,
    weekday_name,
    weekday_short,
)
from bizlens.functions.rounding import exact, pct_change, round_decimal, round_ratio, truncating_div
from bizlens.functions.text import (
    id_list,
    is_blank_or_null,
    leading_decimal,
    leading_integer,
    null_text_to_empty,
    strip_charset,
)

__all__ = [
    "exact", "id_list", "is_blank_or_null", "leading_decimal", "leading_integer",
    "minute_field", "month_name", "ntz_from_text", "null_text_to_empty",
    "parse_day_month_year", "pct_change", "round_decimal", "round_ratio", "seconds_between",
    "strip_charset", "truncating_div", "utc_date", "utc_hour_start", "weekday_name",
    "weekday_short",
]

"""Column-level functions: parsing of feed text and time bucketing."""

from loadlens.functions.parsing import (
    decimal_text, is_iso_date, is_iso_datetime, parse_date, parse_decimal, parse_utc,
)
from loadlens.functions.timebucket import (
    elapsed_seconds, expected_local_periods, is_quarter_hour, month_start, step_interval,
    time_bucket,
)

__all__ = [
    "decimal_text", "is_iso_date", "is_iso_datetime", "parse_date", "parse_decimal",
    "parse_utc", "elapsed_seconds", "expected_local_periods", "is_quarter_hour",
    "month_start", "step_interval", "time_bucket",
]

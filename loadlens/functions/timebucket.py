"""Time arithmetic on UTC period keys and business dates.

Period keys are TIMESTAMP_NTZ holding UTC, so subtraction never depends on the
session time zone (TIMESTAMP subtraction would use the session's wall clock and
get clock-change nights wrong).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("period", "day", "month")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def step_interval(minutes: int = 15) -> Column:
    """The regular step as a DAY TO SECOND interval, comparable with key differences."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


def elapsed_seconds(later, earlier) -> Column:
    """Whole seconds between two NTZ instants (fractions truncated)."""
    return (_col(later) - _col(earlier)).cast("interval second").cast("bigint")


def is_quarter_hour(ts) -> Column:
    """True when an NTZ instant lies on the 15-minute grid (minute 0/15/30/45, zero seconds)."""
    since_epoch = (_col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")) \
        .cast("interval second").cast("decimal(20,6)")
    return (since_epoch % F.lit(900)) == F.lit(0)


def month_start(date_col) -> Column:
    """First day of the business date's month, as a DATE."""
    return F.trunc(_col(date_col), "month")


def time_bucket(grain: str, ts="period_end_utc", date_col="business_date") -> Column:
    """Map a row to its reporting bucket: the period key, its business day or business month."""
    if grain == "period":
        return _col(ts)
    if grain == "day":
        return _col(date_col)
    if grain == "month":
        return month_start(date_col)
    raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")


def _last_sunday(year: Column, month: int) -> Column:
    last_day = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last_day, 7), "Sun")


def expected_local_periods(business_date, time_zone, step_minutes=15) -> Column:
    """Number of periods a local business day holds under its zone's clock.

    European zones change clocks on the last Sunday of March (a 23-hour day) and
    of October (a 25-hour day); any other zone is taken to have fixed days.
    """
    d = _col(business_date)
    per_hour = F.lit(60) / _col(step_minutes) if not isinstance(step_minutes, int) \
        else F.lit(60 // step_minutes)
    per_hour = per_hour.cast("int")
    european = _col(time_zone).startswith("Europe/")
    year = F.year(d)
    return (F.when(european & (d == _last_sunday(year, 3)), per_hour * 23)
            .when(european & (d == _last_sunday(year, 10)), per_hour * 25)
            .otherwise(per_hour * 24)).cast("int")

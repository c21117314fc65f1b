"""Previous-row lookups, ramps and irregular steps on per-series time keys.

The previous row comes from one ``lag`` per series.  A series gains about 96 rows
a day however large the feed grows, so a window partition stays small.  It is the
nearest earlier key of the series whatever its distance, off-grid rows included.
Keys must be unique per series (stage first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.feeds import PERIOD_KEY, SERIES
from loadlens.functions.timebucket import elapsed_seconds, step_interval

def previous_period(df: DataFrame, values=("actual_load_mw",), series=SERIES,
                    ts: str = PERIOD_KEY, prefix: str = "previous_") -> DataFrame:
    """Add ``previous_<ts>`` and ``previous_<value>`` for every row of each series.

    One lag per column: a lag over a struct would send a second copy of these
    columns through the exchange by series.
    """
    before = Window.partitionBy(*series).orderBy(ts)
    return df.select("*", *[F.lag(c).over(before).alias(f"{prefix}{c}") for c in (ts, *values)])


def with_demand_ramp(df: DataFrame, step_minutes: int = 15, ts: str = PERIOD_KEY,
                     value: str = "actual_load_mw", name: str = "ramp_mw",
                     abs_name: str = "absolute_ramp_mw") -> DataFrame:
    """Signed and absolute change from the previous row, only across exactly one step.

    Expects the columns added by :func:`previous_period`.  NULL when the
    previous row is not exactly one step earlier or either value is NULL.
    """
    gap = F.col(ts) - F.col(f"previous_{ts}")
    ramp = F.when(gap == step_interval(step_minutes), F.col(value) - F.col(f"previous_{value}"))
    return df.withColumn(name, ramp).withColumn(abs_name, F.abs(F.col(name)))


def demand_ramps(staged: DataFrame, step_minutes: int = 15, series=SERIES) -> DataFrame:
    """Staged rows with ``ramp_mw`` and ``absolute_ramp_mw`` (previous columns dropped)."""
    with_prev = previous_period(staged, values=("actual_load_mw",), series=series)
    out = with_demand_ramp(with_prev, step_minutes=step_minutes)
    return out.drop(f"previous_{PERIOD_KEY}", "previous_actual_load_mw")


def with_gap_seconds(df: DataFrame, ts: str = PERIOD_KEY) -> DataFrame:
    return df.withColumn("previous_gap_seconds", elapsed_seconds(ts, f"previous_{ts}"))


def is_irregular(step_minutes: int = 15, ts: str = PERIOD_KEY) -> Column:
    """Whether the previous row exists and is not exactly one step earlier."""
    return F.coalesce(F.col(ts) - F.col(f"previous_{ts}") != step_interval(step_minutes), F.lit(False))


def irregular_steps(with_prev: DataFrame, step_minutes: int = 15, ts: str = PERIOD_KEY) -> DataFrame:
    """Rows whose previous row exists and is not exactly one step earlier (longer or shorter)."""
    return with_prev.where(is_irregular(step_minutes, ts))

"""Report measures as aggregate Columns, reusable under any ``groupBy``.

Each ``*_cols`` function returns aggregate expressions; :func:`measure`
applies them per series (the default), per any extra grouping columns, or over
the whole input when ``by=()``.  All are built-in aggregates with partial
(map-side) aggregation, so a hot series or area is pre-aggregated before the
shuffle.

Means of MW columns are the exact decimal sum divided by the count of non-NULL
values, each over its own non-NULL rows.  Ratios use ``try_divide``: an
undefined ratio is NULL, never an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.feeds import SERIES
from loadlens.functions.timebucket import time_bucket


def mean_mw(c: str) -> Column:
    """Exact decimal sum over non-NULL values / their count, as a double; NULL when none."""
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c)))


def sum_mw(value: Column) -> Column:
    """Exact sum of MW values, NULL when there is none, added up in whole kilowatts.

    Stored values have three decimals, so nothing is rounded.  For groups that tasks hand on,
    a long takes less room and time than a decimal of 22 digits.  It holds the sum of four
    million of the largest values.
    """
    kilowatts = F.sum((value * 1000).cast("long"))
    return (kilowatts.cast("decimal(19,0)") * F.lit(Decimal("0.001"))).cast("decimal(23,3)")


def avg_demand_cols() -> list[Column]:
    return [mean_mw("actual_load_mw").alias("avg_demand_mw")]


def peak_demand_cols() -> list[Column]:
    return [F.max("actual_load_mw").alias("peak_demand_mw")]


def mae_cols() -> list[Column]:
    return [mean_mw("absolute_forecast_error_mw").alias("mae_mw"),
            F.count("absolute_forecast_error_mw").alias("periods")]


def mape_col() -> Column:
    """Mean of per-period ``|error| / actual``; periods with actual exactly 0 are skipped."""
    ratio = F.when(F.col("actual_load_mw") != 0,
                   F.col("absolute_forecast_error_mw").cast("double")
                   / F.col("actual_load_mw").cast("double"))
    return F.avg(ratio)


def bias_cols() -> list[Column]:
    return [mean_mw("forecast_error_mw").alias("bias_mw")]


def direction_cols() -> list[Column]:
    err = F.col("forecast_error_mw")
    total = F.count(err)
    over, under, exact = F.count_if(err < 0), F.count_if(err > 0), F.count_if(err == 0)
    return [over.alias("over_periods"), under.alias("under_periods"), exact.alias("exact_periods"),
            F.try_divide(over.cast("double"), total).alias("over_share"),
            F.try_divide(under.cast("double"), total).alias("under_share"),
            F.try_divide(exact.cast("double"), total).alias("exact_share")]


def generation_cols() -> list[Column]:
    return [mean_mw("pv_mw").alias("avg_pv_mw"), mean_mw("wind_mw").alias("avg_wind_mw"),
            mean_mw("renewable_generation_mw").alias("avg_renewable_mw")]


def renewable_share_col() -> Column:
    """Ratio of sums over rows with both renewable output and actual demand; NULL if undefined."""
    both = F.col("renewable_generation_mw").isNotNull() & F.col("actual_load_mw").isNotNull()
    num = F.sum(F.when(both, F.col("renewable_generation_mw")))
    den = F.sum(F.when(both, F.col("actual_load_mw")))
    return F.try_divide(num.cast("double"), den.cast("double"))


def correlation_cols(x: str = "renewable_generation_mw",
                     y: str = "absolute_forecast_error_mw") -> list[Column]:
    """Pearson correlation over complete pairs; NULL (never an error) when undefined.

    Written with ``regr_*`` moments because ``corr`` raises on a constant
    column under ANSI mode.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
    return [F.regr_count(ys, xs).alias("pairs"), r.alias("correlation")]


def ramp_extreme_cols() -> list[Column]:
    return [F.max("ramp_mw").alias("max_ramp_up_mw"), F.min("ramp_mw").alias("max_ramp_down_mw"),
            F.max("absolute_ramp_mw").alias("max_abs_ramp_mw")]


def measure(df: DataFrame, cols: list[Column], by=(), series=SERIES) -> DataFrame:
    """Aggregate ``cols`` per series plus ``by`` columns (Columns or names)."""
    keys = [F.col(c) if isinstance(c, str) else c for c in (*series, *by)]
    return df.groupBy(*keys).agg(*cols)


def over_time(df: DataFrame, cols: list[Column], grain: str = "day", series=SERIES) -> DataFrame:
    """A measure per series and reporting bucket (``period``, ``day`` or ``month``)."""
    name = {"period": "period_end_utc", "day": "business_date", "month": "month"}[grain]
    return measure(df, cols, by=[time_bucket(grain).alias(name)], series=series)

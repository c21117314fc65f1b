"""The analysis table: staged load joined to generation, with errors and ramps.

One row per staged load row.  Error is ``actual - forecast`` (positive means
underforecast); renewable generation is ``pv + wind`` with no zero
substitution; ramps come from :mod:`loadlens.operators.timeseries`.  All
arithmetic stays in exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.feeds import PERIOD_KEY, SERIES
from loadlens.functions.timebucket import month_start
from loadlens.operators.timeseries import demand_ramps

MART_COLUMNS = (
    "point_code", "area_code", "period_end_utc", "business_date", "forecast_load_mw",
    "actual_load_mw", "forecast_error_mw", "absolute_forecast_error_mw", "pv_mw", "wind_mw",
    "renewable_generation_mw", "local_dtime_raw", "ramp_mw", "absolute_ramp_mw",
)


def with_forecast_error(df: DataFrame) -> DataFrame:
    """Add ``forecast_error_mw = actual - forecast`` and its absolute value; NULL if either is."""
    err = F.col("actual_load_mw") - F.col("forecast_load_mw")
    return df.withColumn("forecast_error_mw", err) \
        .withColumn("absolute_forecast_error_mw", F.abs(F.col("forecast_error_mw")))


def with_renewable_generation(df: DataFrame) -> DataFrame:
    """Add ``renewable_generation_mw = pv + wind``; NULL if either is NULL."""
    return df.withColumn("renewable_generation_mw", F.col("pv_mw") + F.col("wind_mw"))


def join_generation(load: DataFrame, generation: DataFrame, series=SERIES) -> DataFrame:
    """Left equi-join on (series, period): every load row kept, generation-only periods dropped.

    Both staged sides come out of their deduplication hash-partitioned on
    exactly these keys, so the sort-merge join needs no further exchange.
    """
    keys = [*series, PERIOD_KEY]
    gen = generation.select(*keys, "pv_mw", "wind_mw")
    return load.join(gen, on=keys, how="left")


def matched_periods(load: DataFrame, generation: DataFrame, series=SERIES) -> DataFrame:
    """Inner equi-join pairing the two feeds' demand readings."""
    keys = [*series, PERIOD_KEY]
    return load.select(*keys, "actual_load_mw").join(
        generation.select(*keys, "demand_mw"), on=keys, how="inner") \
        .withColumn("difference_mw", F.col("actual_load_mw") - F.col("demand_mw"))


def load_periods(staged_load: DataFrame, step_minutes: int = 15, series=SERIES) -> DataFrame:
    """Load-only part of the mart: staged load rows with forecast errors and ramps.

    Measures that read no generation column run on this and skip the join.
    """
    return demand_ramps(with_forecast_error(staged_load), step_minutes=step_minutes, series=series)


def analysis_mart(staged_load: DataFrame, staged_generation: DataFrame,
                  step_minutes: int = 15, series=SERIES) -> DataFrame:
    """The 14-column analysis table (see ``MART_COLUMNS``).

    The join runs before the ramp window: both deduplicated sides are already
    partitioned on the join key, and the window then shuffles the joined rows
    once by (series, day).
    """
    joined = with_renewable_generation(
        join_generation(with_forecast_error(staged_load), staged_generation, series=series))
    return demand_ramps(joined, step_minutes=step_minutes, series=series).select(*MART_COLUMNS)


def slice_dates(mart: DataFrame, start=None, end=None) -> DataFrame:
    """Inclusive business-date range, applied after ramps so the first row keeps its ramp."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("business_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("business_date") <= F.lit(end).cast("date"))
    return mart.where(cond)


def renewables_vs_error(mart: DataFrame) -> DataFrame:
    """Per-period (renewable generation, signed and absolute error) pairs for the scatter plot."""
    return mart.where(F.col("renewable_generation_mw").isNotNull()
                      & F.col("forecast_error_mw").isNotNull()) \
        .select("point_code", "period_end_utc", "renewable_generation_mw",
                "forecast_error_mw", "absolute_forecast_error_mw")


def extreme_periods(mart: DataFrame, min_abs_ramp=500, min_abs_error=500) -> DataFrame:
    """Periods where a large ramp coincides with a large error; both thresholds inclusive."""
    return mart.where((F.col("absolute_ramp_mw") >= F.lit(min_abs_ramp))
                      & (F.col("absolute_forecast_error_mw") >= F.lit(min_abs_error))) \
        .select("point_code", "period_end_utc", "business_date", "ramp_mw", "forecast_error_mw")


def business_dates(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty when start > end."""
    from datetime import date
    s, e = date.fromisoformat(str(start)), date.fromisoformat(str(end))
    n = max(0, (e - s).days + 1)
    return spark.range(n).select(F.date_add(F.lit(s.isoformat()).cast("date"),
                                            F.col("id").cast("int")).alias("business_date"))


def calendar(spark, start, end) -> DataFrame:
    """Date dimension: business_date, year and month (first day of the month)."""
    return business_dates(spark, start, end).select(
        "business_date", F.year("business_date").alias("year"),
        month_start("business_date").alias("month"))


def join_calendar(mart: DataFrame, cal: DataFrame) -> DataFrame:
    """Relate the mart to a date dimension; mart rows outside it get NULL year and month.

    The calendar is a generated date range whose row count is fixed by its
    bounds (a few thousand rows at most), so broadcasting it is safe at any
    data volume.
    """
    return mart.join(F.broadcast(cal), on="business_date", how="left")


def top_n_per_series(df: DataFrame, value: str, n: int, series=SERIES,
                     ts: str = PERIOD_KEY) -> DataFrame:
    """Rows ranked per series by ``value`` descending, earlier key winning ties; the first n.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so only n rows per series and map task are exchanged.
    """
    w = Window.partitionBy(*series).orderBy(F.col(value).desc(), F.col(ts).asc())
    return df.where(F.col(value).isNotNull()) \
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .withColumn("rank", F.col("rank").cast("int"))

"""Jobs that profile the forecast: by hour, weekday and condition, against a naive forecast, and per area.

Each takes a session and the folder of the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.feeds import PERIOD_KEY
from loadlens.functions.timebucket import month_start
from loadlens.operators import measures as A
from loadlens.plans import inputs as I
from loadlens.sources.tables import read_grid_areas


def _accuracy():
    mae, periods = A.mae_cols()
    return [periods, mae, *A.bias_cols()]


def hourly_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and bias per series and the local hour in which a period starts."""
    zones = F.broadcast(read_grid_areas(spark, data_dir).select("area_code", "time_zone"))  # one row per area
    start = F.col(PERIOD_KEY) - F.expr("interval '15' minute")
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), start)
    return I.with_errors(spark, data_dir).join(zones, "area_code", "left") \
        .groupBy("point_code", F.hour(local).alias("local_hour")).agg(*_accuracy())


def weekday_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and bias per series and weekday of the business date, 1 (Monday) to 7."""
    weekday = (F.weekday("business_date") + 1).alias("weekday")
    return I.with_errors(spark, data_dir).groupBy("point_code", weekday).agg(*_accuracy())


def renewable_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind and solar output over demand per area and business month, all series pooled."""
    return I.mart_without_ramps(spark, data_dir) \
        .groupBy("area_code", month_start("business_date").alias("month")) \
        .agg(A.renewable_share_col().alias("renewable_share"))


def area_system_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, accuracy, peak and ramps of each area taken as one power system.

    The area's ramp is the sum of its series' ramps, so a series that starts, stops
    or has a gap adds none.  Rows off the quarter-hour grid are left out.
    """
    on_grid = (F.date_trunc("minute", PERIOD_KEY) == F.col(PERIOD_KEY)) & (F.minute(PERIOD_KEY) % 15 == 0)
    judged = F.when(F.col("forecast_error_mw").isNotNull(), F.col("actual_load_mw"))
    system = I.load_periods(spark, data_dir).where(on_grid).groupBy("area_code", PERIOD_KEY).agg(
        A.sum_mw(F.col("actual_load_mw")).cast("decimal(22,3)").alias("demand"),
        A.sum_mw(F.col("forecast_error_mw")).alias("error"),
        A.sum_mw(judged).alias("base"), A.sum_mw(F.col("ramp_mw")).alias("ramp"))
    error = F.abs("error").cast("double")
    first_peak = F.when(F.col("demand").isNotNull(), F.struct(-F.col("demand"), F.col(PERIOD_KEY)))
    return system.groupBy("area_code").agg(
        F.count("*").alias("periods"), A.mean_mw("demand").alias("avg_demand_mw"),
        F.max("demand").alias("peak_demand_mw"), F.min_by(PERIOD_KEY, first_peak).alias("peak_period_end_utc"),
        F.avg(error).alias("mae_mw"), A.mean_mw("error").alias("bias_mw"),
        F.avg(F.when(F.col("base") != 0, error / F.col("base").cast("double"))).alias("mape"),
        F.max("ramp").alias("max_ramp_up_mw"), F.min("ramp").alias("max_ramp_down_mw"),
        F.max(F.abs("ramp")).alias("max_abs_ramp_mw"))


def extreme_error_conditions(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Demand, ramps and renewables in the ``percent`` of each series' periods with the largest errors,
    and in its other periods."""
    series = Window.partitionBy("point_code")
    rank = F.row_number().over(series.orderBy(F.desc("absolute_forecast_error_mw"), PERIOD_KEY))
    extreme = F.col("rank") * 100 < F.col("n") * percent + 100  # the first n * percent / 100 rows, rounded up
    rows = I.analysis_mart(spark, data_dir).where("forecast_error_mw is not null") \
        .withColumns({"rank": rank, "n": F.count("*").over(series)})
    means = {"avg_demand_mw": "actual_load_mw", "avg_abs_ramp_mw": "absolute_ramp_mw",
             "avg_pv_mw": "pv_mw", "avg_wind_mw": "wind_mw"}
    return rows.groupBy("point_code", extreme.alias("extreme")).agg(
        *_accuracy(), *[A.mean_mw(c).alias(name) for name, c in means.items()])


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's MAE per series and month against repeating the demand of one week earlier."""
    # keys are unique per series, so the frame holds at most the row of exactly one week earlier
    week_ago = F.expr(f"max(actual_load_mw) over (partition by point_code order by {PERIOD_KEY} "
                      "range between interval '7' day preceding and interval '7' day preceding)")
    naive = F.abs(F.col("actual_load_mw") - F.col("week_ago"))
    judged = F.col("forecast_error_mw").isNotNull() & naive.isNotNull()
    rows = I.with_errors(spark, data_dir).withColumn("week_ago", week_ago).select(
        "point_code", month_start("business_date").alias("month"),
        F.when(judged, F.col("absolute_forecast_error_mw")).alias("own"), F.when(judged, naive).alias("naive"))
    return rows.groupBy("point_code", "month").agg(
        F.count("own").alias("periods"), A.mean_mw("own").alias("forecast_mae_mw"),
        A.mean_mw("naive").alias("naive_mae_mw")) \
        .withColumn("skill", 1 - F.try_divide("forecast_mae_mw", "naive_mae_mw"))

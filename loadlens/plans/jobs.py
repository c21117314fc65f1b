"""Named analysis jobs over the landed tables in a data folder.

Every job takes ``(spark, data_dir)``, reads the raw feed tables under
``data_dir`` and returns a lazy DataFrame; measures are per series
(``point_code``) unless named per area.  Jobs compose the building blocks of
:mod:`loadlens.plans.inputs`, so each plan contains only the scans, shuffles
and windows its result needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.feeds import GENERATION, LOAD, PERIOD_KEY
from loadlens.functions.parsing import is_number, parse_decimal
from loadlens.functions.timebucket import month_start
from loadlens.operators import fetchlog as FL
from loadlens.operators import landing as L
from loadlens.operators import mart as M
from loadlens.operators import measures as A
from loadlens.operators import quality as Q
from loadlens.operators import staging as S
from loadlens.operators import timeseries as TS
from loadlens.plans import inputs as I
from loadlens.plans import pipeline as PL
from loadlens.plans.warehouse import Warehouse
from loadlens.session import new_workspace
from loadlens.sources import pages as P
from loadlens.sources.tables import read_feed_pages, read_fetch_attempts, read_grid_areas

#: Staged load columns read by the daily demand chart.
MART_COLS_LOAD = ("business_date", "forecast_load_mw", "actual_load_mw")

#: Calendar span of the reporting date dimension.
CALENDAR_START, CALENDAR_END = "2024-06-14", "2026-06-30"


# ---------------------------------------------------------------- typed and staged rows

def typed_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw load row typed and renamed, no deduplication; fails on any violation."""
    return I.typed(spark, data_dir, LOAD).select(
        "source_raw_id", "point_code", PERIOD_KEY, "local_dtime_raw", "business_date",
        "forecast_load_mw", "actual_load_mw", "published_at_utc")


def typed_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw generation row typed and renamed, no deduplication; fails on any violation."""
    return I.typed(spark, data_dir, GENERATION).select(
        "source_raw_id", "point_code", PERIOD_KEY, "business_date", *GENERATION.measure_columns,
        "published_at_utc")


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row of both feeds that would reject a staging batch, with the reason."""
    return S.constraint_violations(I.raw(spark, data_dir, LOAD), LOAD).unionByName(
        S.constraint_violations(I.raw(spark, data_dir, GENERATION), GENERATION))


def first_version_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed load rows deduplicated to the first delivered version of each series period.

    Rows with a NULL key are not merged into one another.
    """
    typed = I.typed(spark, data_dir, LOAD, validate=False).select(
        "point_code", PERIOD_KEY, "source_raw_id", "forecast_load_mw", "actual_load_mw")
    return S.first_version(typed, keep_null_keys_apart=True)


def revised_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods delivered more than once: versions, spellings, the kept raw id and whether
    ignored versions differ."""
    typed = S.typed_records(S.validated(I.raw(spark, data_dir, LOAD), LOAD), LOAD,
                            keep_key_text=True)
    return Q.revised_periods(typed)


# ---------------------------------------------------------------- mart and its parts

def analysis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table: one row per staged load period with errors, renewables and ramps."""
    return I.analysis_mart(spark, data_dir)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed (actual - forecast) and absolute forecast error of every staged load period."""
    return I.with_errors(spark, data_dir).select(
        "point_code", PERIOD_KEY, "forecast_error_mw", "absolute_forecast_error_mw")


def renewable_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar plus wind output of every staged generation period; NULL if either is NULL."""
    gen = I.staged_generation(spark, data_dir, ("pv_mw", "wind_mw"))
    return M.with_renewable_generation(gen).select("point_code", PERIOD_KEY, "renewable_generation_mw")


def previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged load period with its series' previous period (any distance), that period's
    actual demand and the gap in seconds."""
    staged = I.staged_load(spark, data_dir, ("actual_load_mw",))
    out = TS.with_gap_seconds(TS.previous_period(staged, values=("actual_load_mw",)))
    return out.select("point_code", PERIOD_KEY, "previous_period_end_utc",
                      "previous_actual_load_mw", "previous_gap_seconds")


def demand_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute change in actual demand per staged load period; NULL unless the previous row is
    exactly one step earlier."""
    staged = I.staged_load(spark, data_dir, ("actual_load_mw",))
    return TS.demand_ramps(staged).select("point_code", PERIOD_KEY, "ramp_mw", "absolute_ramp_mw")


def mart_date_slice(spark: SparkSession, data_dir: str, start="2025-03-01",
                    end="2025-03-31") -> DataFrame:
    """Mart rows within an inclusive business-date range; ramps computed before slicing."""
    return M.slice_dates(I.load_periods(spark, data_dir), start, end).select(
        "point_code", PERIOD_KEY, "business_date", "actual_load_mw", "forecast_error_mw", "ramp_mw")


def renewables_vs_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period renewable output and forecast error pairs, the data behind the
    renewables-versus-error scatter plot."""
    return M.renewables_vs_error(I.mart_without_ramps(spark, data_dir))


def extreme_periods(spark: SparkSession, data_dir: str, min_abs_ramp=500,
                    min_abs_error=500) -> DataFrame:
    """Periods where a ramp and a forecast error are both at least the given sizes (MW,
    inclusive)."""
    return M.extreme_periods(I.load_periods(spark, data_dir), min_abs_ramp, min_abs_error)


def matched_demand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' actual demand for periods present in both staged tables, with their
    difference."""
    return M.matched_periods(I.staged_load(spark, data_dir, ("actual_load_mw",)),
                             I.staged_generation(spark, data_dir, ("demand_mw",)))


def mart_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analysis-table row related to a business calendar: its business year and month."""
    cal = M.calendar(spark, CALENDAR_START, CALENDAR_END)
    mart = I.staged_load(spark, data_dir, ("business_date",))
    return M.join_calendar(mart, cal).select("point_code", PERIOD_KEY, "business_date",
                                             F.col("year").cast("int"), "month")


# ---------------------------------------------------------------- forecast accuracy

def average_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual demand of each series (exact decimal sum over non-NULL values / their count)."""
    return A.measure(I.staged_load(spark, data_dir, ("actual_load_mw",)), A.avg_demand_cols())


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest actual demand of each series."""
    return A.measure(I.staged_load(spark, data_dir, ("actual_load_mw",)), A.peak_demand_cols())


def mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute forecast error of each series, and how many periods it averages."""
    return A.measure(I.with_errors(spark, data_dir), A.mae_cols())


def mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute percentage error of each series as a fraction; periods with zero actual
    demand are skipped."""
    return A.measure(I.with_errors(spark, data_dir), [A.mape_col().alias("mape")])


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed forecast error of each series; negative means the forecast was too high."""
    return A.measure(I.with_errors(spark, data_dir), A.bias_cols())


def forecast_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of over-, under- and exactly forecast periods of each series."""
    errs = I.with_errors(spark, data_dir).where(F.col("forecast_error_mw").isNotNull())
    return A.measure(errs, A.direction_cols())


def actual_vs_forecast_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual and mean forecast demand per series and business day (report line chart)."""
    return A.over_time(I.staged_load(spark, data_dir, MART_COLS_LOAD),
                       [A.mean_mw("actual_load_mw").alias("avg_actual_mw"),
                        A.mean_mw("forecast_load_mw").alias("avg_forecast_mw")], grain="day")


def error_over_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed forecast error per series and business day."""
    return A.over_time(I.with_errors(spark, data_dir), A.bias_cols(), grain="day")


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and bias per series and business month."""
    return A.over_time(I.with_errors(spark, data_dir),
                       [A.mae_cols()[0], *A.bias_cols()], grain="month")


def worst_months(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n business months with the highest MAE of each series, with their bias."""
    monthly = monthly_accuracy(spark, data_dir)
    return M.top_n_per_series(monthly, "mae_mw", n, ts="month").select(
        "point_code", "rank", "month", "mae_mw", "bias_mw")


# ---------------------------------------------------------------- renewables

def average_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar, wind and combined renewable output of each series, each over its own non-NULL
    rows."""
    return A.measure(I.mart_without_ramps(spark, data_dir), A.generation_cols())


def renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable output as a fraction of actual demand per series (ratio of sums over complete
    periods)."""
    return A.measure(I.mart_without_ramps(spark, data_dir),
                     [A.renewable_share_col().alias("renewable_share")])


def generation_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean solar and mean wind output per series and business day."""
    return A.over_time(I.mart_without_ramps(spark, data_dir), A.generation_cols()[:2], grain="day")


def share_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share of demand per series and business day."""
    return A.over_time(I.mart_without_ramps(spark, data_dir),
                       [A.renewable_share_col().alias("renewable_share")], grain="day")


def renewable_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of renewable output with absolute forecast error per series; NULL
    when undefined."""
    return A.measure(I.mart_without_ramps(spark, data_dir), A.correlation_cols())


# ---------------------------------------------------------------- peaks and ramps

def ramp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest upward, downward and absolute 15-minute ramp of each series."""
    return A.measure(demand_ramps(spark, data_dir), A.ramp_extreme_cols())


def peak_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak actual demand per series and business day."""
    return A.over_time(I.staged_load(spark, data_dir, ("actual_load_mw", "business_date")),
                       A.peak_demand_cols(), grain="day")


def monthly_max_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest ramps up, down and absolute per series and business month."""
    return A.over_time(I.load_periods(spark, data_dir), A.ramp_extreme_cols(), grain="month")


def top_ramps(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n periods with the largest absolute ramps of each series, earlier periods winning
    ties."""
    return M.top_n_per_series(I.load_periods(spark, data_dir), "absolute_ramp_mw", n).select(
        "point_code", "rank", PERIOD_KEY, "business_date", "ramp_mw", "absolute_ramp_mw",
        "forecast_error_mw")


def top_errors(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n periods with the largest absolute forecast errors of each series."""
    return M.top_n_per_series(I.with_errors(spark, data_dir), "absolute_forecast_error_mw", n) \
        .select("point_code", "rank", PERIOD_KEY, "business_date", "forecast_load_mw",
                "actual_load_mw", "forecast_error_mw")


def top_peaks(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The n periods with the highest actual demand of each series."""
    return M.top_n_per_series(I.staged_load(spark, data_dir, ("actual_load_mw", "business_date")),
                              "actual_load_mw", n) \
        .select("point_code", "rank", PERIOD_KEY, "business_date", "actual_load_mw")


# ---------------------------------------------------------------- quality checks

def coverage_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last business date and row count of each series' staged load rows."""
    return Q.coverage(I.staged_load(spark, data_dir, ("business_date",)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged load periods with a missing forecast and with a missing actual, per series."""
    return Q.null_counts(I.staged_load(spark, data_dir, ("forecast_load_mw", "actual_load_mw")),
                         {"null_forecast": "forecast_load_mw", "null_actual": "actual_load_mw"})


def duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series periods delivered more than once among typed load rows (instants compared, not
    spellings)."""
    return Q.duplicate_periods(I.typed(spark, data_dir, LOAD))


def period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged load periods whose previous period in the series is not exactly 15 minutes earlier."""
    staged = I.staged_load(spark, data_dir, ())
    return Q.period_gaps(TS.irregular_steps(TS.previous_period(staged, values=())))


def demand_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched periods per series, and those where the feeds' demand differs by more than 0.001
    MW."""
    return Q.demand_mismatches(matched_demand_pairs(spark, data_dir))


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum actual and forecast demand of each series."""
    return Q.value_ranges(I.staged_load(spark, data_dir, ("forecast_load_mw", "actual_load_mw")))


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-hour grid periods missing between each series' first and last staged period."""
    return Q.missing_periods(I.staged_load(spark, data_dir, ()))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business days whose staged period count differs from what the area's local clock allows."""
    staged = I.staged_load(spark, data_dir, ("area_code", "business_date"))
    return Q.day_completeness(staged, read_grid_areas(spark, data_dir))


def _staged_or_none(spark: SparkSession, data_dir: str, spec, columns) -> DataFrame:
    """Typed rows of a feed; none if the feed holds a row that staging would reject, as nothing is staged then."""
    raw = I.raw(spark, data_dir, spec)
    if S.has_violations((raw, spec)):
        raw = raw.where(F.lit(False))
    return S.typed_records(raw, spec).select("point_code", PERIOD_KEY, "source_raw_id", "business_date", *columns)


def _series_quality(typed: DataFrame, columns, *measures) -> tuple[DataFrame, DataFrame]:
    """First versions of all periods, and one quality row per series from one window and one aggregate."""
    staged = typed.groupBy("point_code", PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min_by(F.struct("business_date", *columns), F.col("source_raw_id")).alias("_first")
    ).select("point_code", PERIOD_KEY, "_copies", "_first.*")
    quality = TS.previous_period(staged, values=()).groupBy("point_code").agg(
        F.min("business_date").alias("min_date"), F.max("business_date").alias("max_date"),
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("_copies") > 1).alias("duplicate_keys"),
        F.count_if(TS.is_irregular()).alias("irregular_steps"), *measures)
    return staged, quality


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series: coverage, missing values, duplicates, irregular steps,
    feed disagreement and value ranges.

    A feed with rows that staging rejects counts as empty.
    """
    columns = ("forecast_load_mw", "actual_load_mw")
    staged, quality = _series_quality(
        _staged_or_none(spark, data_dir, LOAD, columns), columns,
        F.count_if(F.col("forecast_load_mw").isNull()).alias("null_forecast"),
        F.count_if(F.col("actual_load_mw").isNull()).alias("null_actual"),
        F.min("actual_load_mw").alias("min_demand_mw"), F.max("actual_load_mw").alias("max_demand_mw"))
    generation = S.first_version(_staged_or_none(spark, data_dir, GENERATION, ("demand_mw",)))
    differing = Q.demand_mismatches(M.matched_periods(staged, generation)).select("point_code", "mismatched_periods")
    return quality.join(differing, "point_code", "left").select(
        "point_code", "min_date", "max_date", "row_count", "null_forecast", "null_actual", "duplicate_keys",
        "irregular_steps", F.coalesce("mismatched_periods", F.lit(0)).cast("bigint").alias("mismatched_periods"),
        "min_demand_mw", "max_demand_mw")


def generation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality row per series of the generation feed: coverage, missing measures,
    duplicates and irregular steps; no rows if staging rejects the feed."""
    columns = ("demand_mw", "pv_mw", "wind_mw")
    _, quality = _series_quality(
        _staged_or_none(spark, data_dir, GENERATION, columns), columns,
        F.count_if(F.col("demand_mw").isNull()).alias("null_demand"),
        F.count_if(F.col("pv_mw").isNull()).alias("null_pv"),
        F.count_if(F.col("wind_mw").isNull()).alias("null_wind"))
    return quality.select("point_code", "min_date", "max_date", "row_count", "null_demand", "null_pv",
                          "null_wind", "duplicate_keys", "irregular_steps")


# ---------------------------------------------------------------- report pages

def forecast_performance_page(spark: SparkSession, data_dir: str, start=None,
                              end=None) -> DataFrame:
    """KPI row per series for the forecast-performance page, optionally over a business-date
    range."""
    rows = M.slice_dates(I.with_errors(spark, data_dir), start, end)
    direction = A.direction_cols()
    return A.measure(rows, [*A.avg_demand_cols(), *A.peak_demand_cols(), A.mae_cols()[0],
                            A.mape_col().alias("mape"), *A.bias_cols(), direction[3], direction[4]])


def renewables_page(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """KPI row per series for the renewables page, optionally over a business-date range."""
    rows = M.slice_dates(I.mart_without_ramps(spark, data_dir), start, end)
    return A.measure(rows, [*A.generation_cols(), A.renewable_share_col().alias("renewable_share"),
                            A.correlation_cols()[1]])


def peaks_ramps_page(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Peak demand, when it first occurred, and the largest ramps per series.

    Ramps come from the unsliced table; the date range only selects rows.
    """
    rows = M.slice_dates(I.load_periods(spark, data_dir), start, end)
    # Highest actual first, then the earliest instant; NULL actuals never qualify.
    peak_order = F.when(F.col("actual_load_mw").isNotNull(),
                        F.struct((-F.col("actual_load_mw")).alias("neg_actual"),
                                 F.col(PERIOD_KEY).alias("ts")))
    return A.measure(rows, [*A.peak_demand_cols(),
                            F.min_by(F.col(PERIOD_KEY), peak_order).alias("peak_period_end_utc"),
                            *A.ramp_extreme_cols()])


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand, forecast, bias, renewables, share and peak per series for the over-time
    charts."""
    return A.over_time(I.mart_without_ramps(spark, data_dir), [
        A.mean_mw("actual_load_mw").alias("avg_actual_mw"),
        A.mean_mw("forecast_load_mw").alias("avg_forecast_mw"),
        *A.bias_cols(), *A.generation_cols()[:2],
        A.renewable_share_col().alias("renewable_share"), *A.peak_demand_cols()], grain="month")


# ---------------------------------------------------------------- areas

def area_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, forecast and error summed over every series of an area for each period."""
    rows = I.with_errors(spark, data_dir)
    both = F.col("actual_load_mw").isNotNull() & F.col("forecast_load_mw").isNotNull()
    return rows.groupBy("area_code", PERIOD_KEY).agg(
        F.count(F.lit(1)).alias("series_count"), F.count_if(both).alias("complete_series"),
        F.sum("actual_load_mw").alias("total_actual_mw"),
        F.sum("forecast_load_mw").alias("total_forecast_mw"),
        F.sum(F.when(both, F.col("forecast_error_mw"))).alias("total_error_mw"))


def area_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast accuracy pooled over all series and periods of each area."""
    rows = I.with_errors(spark, data_dir)
    agg = rows.groupBy("area_code").agg(
        F.count_distinct("point_code").alias("series"), F.count(F.lit(1)).alias("periods"),
        A.mae_cols()[0], *A.bias_cols(), A.mape_col().alias("mape"), *A.peak_demand_cols())
    areas = F.broadcast(read_grid_areas(spark, data_dir).select("area_code", "area_name"))
    return agg.join(areas, "area_code", "left").select(
        "area_code", "area_name", "series", "periods", "mae_mw", "bias_mw", "mape", "peak_demand_mw")


def area_monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and bias per area and business month, pooled over the area's series."""
    rows = I.with_errors(spark, data_dir)
    return rows.groupBy("area_code", month_start("business_date").alias("month")).agg(
        F.count(F.lit(1)).alias("periods"), A.mae_cols()[0], *A.bias_cols())



# ---------------------------------------------------------------- pages and landing

def _parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.parse_pages(read_feed_pages(spark, data_dir))


def unnest_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every usable landed page, in page and record order."""
    records = P.unnest_pages(_parsed_pages(spark, data_dir))
    value_text = F.when(F.col("feed") == LOAD.name, F.col(P.VALUE_FIELD[LOAD.name])) \
        .when(F.col("feed") == GENERATION.name, F.col(P.VALUE_FIELD[GENERATION.name]))
    return records.select("page_id", "feed", "group_code", "request_date", "page_no", "position",
                          "dtime_utc", "point_code", "business_date", value_text.alias("value_text"))


def rejected_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose body is not JSON or has no ``value`` array (they yield no records)."""
    return P.rejected_pages(_parsed_pages(spark, data_dir))


def raw_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-feed records of usable landed pages as the raw table's text fields, with page and
    position."""
    return P.feed_records(P.unnest_pages(_parsed_pages(spark, data_dir)), LOAD)


def raw_generation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation-feed records of usable landed pages as the raw table's text fields."""
    return P.feed_records(P.unnest_pages(_parsed_pages(spark, data_dir)), GENERATION)


def _new_load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = P.feed_records(P.unnest_pages(_parsed_pages(spark, data_dir)), LOAD,
                           extra=("request_date", "page_no"))
    return L.with_arrival(L.new_records(batch, I.raw(spark, data_dir, LOAD)))


def new_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records of the landed pages that the raw load table does not hold yet."""
    return _new_load_records(spark, data_dir).select(
        "page_id", "position", "point_code", "dtime_utc", "arrival")


def assign_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ids for the new load records: above the table's maximum, rising with arrival."""
    after_id = L.max_raw_id(I.raw(spark, data_dir, LOAD))
    return L.with_raw_ids(_new_load_records(spark, data_dir), after_id).select(
        "page_id", "position", "raw_id")


def page_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable pages and records: invalid_json, no_value, duplicate_page, null_key, bad_number."""
    parsed = _parsed_pages(spark, data_dir)
    page_cols = ("page_id", "feed", "request_date")
    bad_pages = parsed.where(F.col("page_status") != "ok").select(
        *page_cols, F.lit(None).cast("int").alias("position"), F.col("page_status").alias("reason"))
    dup_pages = P.duplicate_copies(parsed).select(
        *page_cols, F.lit(None).cast("int").alias("position"), F.lit("duplicate_page").alias("reason"))
    records = P.unnest_pages(parsed)
    checks = [F.when(F.col("dtime_utc").isNull(), F.lit("null_key"))]
    for spec in (LOAD, GENERATION):
        bad = F.lit(False)
        for field in spec.measure_fields:
            bad = bad | (F.col(field).isNotNull() & parse_decimal(field).isNull() & ~is_number(field))
        checks.append(F.when((F.col("feed") == spec.name) & bad, F.lit("bad_number")))
    record_reasons = records.select(
        *page_cols, "position",
        F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("reason"))
    return bad_pages.unionByName(dup_pages).unionByName(record_reasons).select(
        "page_id", "position", "reason", "feed", "request_date")


def fetch_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages requested, retried and exhausted, failed attempts, timeouts and time spent per feed
    and area."""
    return FL.retry_summary(read_fetch_attempts(spark, data_dir))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete page requests, the first page to fetch again, and its failed attempts so far."""
    return FL.refetch_plan(_parsed_pages(spark, data_dir), read_fetch_attempts(spark, data_dir))


# ---------------------------------------------------------------- write jobs

def _warehouse(spark: SparkSession, data_dir: str, label: str, layers=("raw", "staging"),
               feeds=None, root: str | None = None) -> Warehouse:
    return PL.new_warehouse(spark, root or new_workspace(spark, label), data_dir, layers, feeds)


def ingest_feed_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the fetched pages into a warehouse over the landed raw tables; the appended rows.

    Requests with unusable or missing pages go to the report table ``rejected_requests``
    of the warehouse, which lies in the folder ``root``, or in a new one.
    """
    wh = _warehouse(spark, data_dir, "ingest", layers=("raw",), root=root)
    result = PL.ingest_pages(wh, read_feed_pages(spark, data_dir))
    wh.write_report("rejected_requests", result.rejected_requests)
    return result.appended_rows()


def stage_load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw load feed into a fresh staged table and return the table."""
    return PL.stage_feed(_warehouse(spark, data_dir, "stage-load", feeds=[LOAD]), LOAD)


def stage_generation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw generation feed into a fresh staged table and return the table."""
    return PL.stage_feed(_warehouse(spark, data_dir, "stage-generation", feeds=[GENERATION]),
                         GENERATION)


def publish_mart_view(spark: SparkSession, data_dir: str, view: str = "analysis_mart") -> DataFrame:
    """Stage both feeds, publish the analysis table as a SQL view and read it back by name."""
    wh = _warehouse(spark, data_dir, "publish")
    PL.stage_feed(wh, LOAD)
    PL.stage_feed(wh, GENERATION)
    PL.publish_mart(wh, view)
    return spark.table(view).select("point_code", PERIOD_KEY, "business_date", "actual_load_mw",
                                    "forecast_error_mw", "renewable_generation_mw", "ramp_mw")


def export_mart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table to a month-partitioned snapshot folder and read it back."""
    path = new_workspace(spark, "snapshot")
    snap = PL.export_mart(I.analysis_mart(spark, data_dir), path)
    return snap.select("point_code", PERIOD_KEY, "business_date", "month", "actual_load_mw",
                       "forecast_error_mw", "renewable_generation_mw", "ramp_mw")


REFRESH_COLUMNS = ("point_code", PERIOD_KEY, "actual_load_mw", "forecast_error_mw", "ramp_mw")


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land new pages, stage both feeds and return the refreshed analysis table.

    When landed rows violate the staged constraints, nothing is staged, the
    violations go to the report table ``constraint_violations``, and no rows are returned.
    The warehouse lies in the folder ``root``, or in a new one.
    """
    wh = _warehouse(spark, data_dir, "refresh", root=root)
    result = PL.refresh(wh, read_feed_pages(spark, data_dir))
    if result.mart is None:
        wh.write_report("constraint_violations", result.violations)
        return wh.staged(LOAD).limit(0).select(
            "point_code", PERIOD_KEY, "actual_load_mw",
            F.lit(None).cast("decimal(13,3)").alias("forecast_error_mw"),
            F.lit(None).cast("decimal(13,3)").alias("ramp_mw"))
    return result.mart.select(*REFRESH_COLUMNS)


def refresh_with_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land new pages, set violating raw rows aside, stage all others and return the analysis table.

    The rows set aside are listed by ``pipeline.read_quarantine`` of the warehouse, which
    lies in the folder ``root``, or in a new one.
    """
    wh = _warehouse(spark, data_dir, "quarantine", root=root)
    mart = PL.refresh_with_quarantine(wh, read_feed_pages(spark, data_dir)).mart
    return mart.select("point_code", PERIOD_KEY, "actual_load_mw", "forecast_error_mw",
                       "renewable_generation_mw", "ramp_mw")

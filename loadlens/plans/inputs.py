"""Shared building blocks of the named jobs: staged feeds and the analysis table.

Each builder returns a lazy plan over the landed tables in ``data_dir``; jobs
compose only the pieces they need (measures of load alone never join the
generation feed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.feeds import GENERATION, LOAD, FeedSpec
from loadlens.operators import mart as M
from loadlens.operators import staging as S
from loadlens.operators import timeseries as TS
from loadlens.sources.tables import read_raw_feed


def raw(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    return read_raw_feed(spark, data_dir, spec)


def typed(spark: SparkSession, data_dir: str, spec: FeedSpec, validate: bool = True) -> DataFrame:
    rows = raw(spark, data_dir, spec)
    if validate:
        rows = S.validated(rows, spec)
    return S.typed_records(rows, spec)


def staged(spark: SparkSession, data_dir: str, spec: FeedSpec, columns=None) -> DataFrame:
    """Validated first-version rows of a feed (not written).

    ``columns`` limits the carried columns to what the caller reads, so the
    deduplication shuffle moves only those.  Validation still covers every
    raw column.
    """
    cols = S.staged_columns(spec) if columns is None else \
        [c for c in S.staged_columns(spec) if c in set(columns) | {"point_code", "period_end_utc"}]
    rows = S.typed_records(S.validated(raw(spark, data_dir, spec), spec), spec)
    return S.first_version(rows.select(*cols, *([] if "source_raw_id" in cols else ["source_raw_id"]))) \
        .select(*cols)


#: Staged load columns the mart and its measures read.
MART_LOAD_COLUMNS = ("point_code", "area_code", "period_end_utc", "local_dtime_raw",
                     "business_date", "forecast_load_mw", "actual_load_mw")


def staged_load(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return staged(spark, data_dir, LOAD, columns)


def staged_generation(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return staged(spark, data_dir, GENERATION, columns)


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged load rows with forecast errors and ramps (the mart without generation)."""
    return M.load_periods(staged_load(spark, data_dir, MART_LOAD_COLUMNS))


def with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged load rows with forecast errors only (no window, no join)."""
    return M.with_forecast_error(staged_load(spark, data_dir, MART_LOAD_COLUMNS))


def analysis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = M.join_generation(M.with_forecast_error(staged_load(spark, data_dir, MART_LOAD_COLUMNS)),
                               staged_generation(spark, data_dir, ("pv_mw", "wind_mw")))
    return TS.demand_ramps(M.with_renewable_generation(joined)).select(*M.MART_COLUMNS)


def mart_without_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows with errors and renewables but no ramp window, for generation measures."""
    joined = M.join_generation(M.with_forecast_error(staged_load(spark, data_dir, MART_LOAD_COLUMNS)),
                               staged_generation(spark, data_dir, ("pv_mw", "wind_mw")))
    return M.with_renewable_generation(joined)

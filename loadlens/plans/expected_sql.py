"""Plain-SQL statements of what the named jobs return, for DuckDB.

Each constant is a self-contained DuckDB query over the landed tables
registered as views under their own names (``load_feed``,
``generation_feed``, ``grid_areas``, ...).  They restate the jobs' semantics
the simplest way (one global window per series, row_number deduplication)
so tests can compare the distributed plans against an independent engine.
"""

# Typed and first-version staged rows of both feeds, and the analysis table.
STAGED_CTES = r"""
WITH typed_load AS (
    SELECT raw_id AS source_raw_id, point_code, area_code, dtime_utc,
           CASE WHEN regexp_matches(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', ''),
                                    '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
                THEN try_cast(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
           END AS period_end_utc,
           dtime AS local_dtime_raw,
           try_cast(trim(business_date) AS DATE) AS business_date,
           try_cast(trim(replace(load_fcst, ',', '.')) AS DECIMAL(12,3)) AS forecast_load_mw,
           try_cast(trim(replace(load_actual, ',', '.')) AS DECIMAL(12,3)) AS actual_load_mw,
           try_cast(regexp_replace(trim(publication_ts_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
               AS published_at_utc
    FROM load_feed
),
typed_gen AS (
    SELECT raw_id AS source_raw_id, point_code, area_code,
           try_cast(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
               AS period_end_utc,
           try_cast(trim(business_date) AS DATE) AS business_date,
           try_cast(trim(replace(demand, ',', '.')) AS DECIMAL(12,3)) AS demand_mw,
           try_cast(trim(replace(pv, ',', '.')) AS DECIMAL(12,3)) AS pv_mw,
           try_cast(trim(replace(wi, ',', '.')) AS DECIMAL(12,3)) AS wind_mw
    FROM generation_feed
),
staged_load AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_code, period_end_utc
                                     ORDER BY source_raw_id) AS rn
        FROM typed_load) WHERE rn = 1
),
staged_gen AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY point_code, period_end_utc
                                     ORDER BY source_raw_id) AS rn
        FROM typed_gen) WHERE rn = 1
),
mart_base AS (
    SELECT l.point_code, l.area_code, l.period_end_utc, l.business_date, l.forecast_load_mw,
           l.actual_load_mw,
           l.actual_load_mw - l.forecast_load_mw AS forecast_error_mw,
           abs(l.actual_load_mw - l.forecast_load_mw) AS absolute_forecast_error_mw,
           g.pv_mw, g.wind_mw, g.pv_mw + g.wind_mw AS renewable_generation_mw,
           l.local_dtime_raw,
           lag(l.period_end_utc) OVER (PARTITION BY l.point_code ORDER BY l.period_end_utc) AS prev_ts,
           lag(l.actual_load_mw) OVER (PARTITION BY l.point_code ORDER BY l.period_end_utc) AS prev_actual
    FROM staged_load l LEFT JOIN staged_gen g
      ON l.point_code = g.point_code AND l.period_end_utc = g.period_end_utc
),
mart AS (
    SELECT * EXCLUDE (prev_ts, prev_actual),
           CASE WHEN period_end_utc - prev_ts = INTERVAL 15 MINUTE
                THEN actual_load_mw - prev_actual END AS ramp_mw,
           abs(CASE WHEN period_end_utc - prev_ts = INTERVAL 15 MINUTE
                    THEN actual_load_mw - prev_actual END) AS absolute_ramp_mw,
           prev_ts, prev_actual
    FROM mart_base
)
"""

ANALYSIS_MART = STAGED_CTES + """
SELECT point_code, area_code, period_end_utc, business_date, forecast_load_mw, actual_load_mw,
       forecast_error_mw, absolute_forecast_error_mw, pv_mw, wind_mw, renewable_generation_mw,
       local_dtime_raw, ramp_mw, absolute_ramp_mw
FROM mart
"""

FORECAST_ERRORS = STAGED_CTES + """
SELECT point_code, period_end_utc, forecast_error_mw, absolute_forecast_error_mw FROM mart
"""

RENEWABLE_GENERATION = STAGED_CTES + """
SELECT point_code, period_end_utc, pv_mw + wind_mw AS renewable_generation_mw FROM staged_gen
"""

PREVIOUS_PERIOD = STAGED_CTES + """
SELECT point_code, period_end_utc, prev_ts AS previous_period_end_utc,
       prev_actual AS previous_actual_load_mw,
       CAST(floor(epoch(period_end_utc - prev_ts)) AS BIGINT) AS previous_gap_seconds
FROM mart
"""

DEMAND_RAMPS = STAGED_CTES + """
SELECT point_code, period_end_utc, ramp_mw, absolute_ramp_mw FROM mart
"""

MART_DATE_SLICE = STAGED_CTES + """
SELECT point_code, period_end_utc, business_date, actual_load_mw, forecast_error_mw, ramp_mw
FROM mart WHERE business_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
"""

RENEWABLES_VS_ERROR = STAGED_CTES + """
SELECT point_code, period_end_utc, renewable_generation_mw, forecast_error_mw,
       absolute_forecast_error_mw
FROM mart WHERE renewable_generation_mw IS NOT NULL AND forecast_error_mw IS NOT NULL
"""

EXTREME_PERIODS = STAGED_CTES + """
SELECT point_code, period_end_utc, business_date, ramp_mw, forecast_error_mw
FROM mart WHERE absolute_ramp_mw >= 500 AND absolute_forecast_error_mw >= 500
"""

MATCHED_DEMAND_PAIRS = STAGED_CTES + """
SELECT l.point_code, l.period_end_utc, l.actual_load_mw, g.demand_mw,
       l.actual_load_mw - g.demand_mw AS difference_mw
FROM staged_load l JOIN staged_gen g
  ON l.point_code = g.point_code AND l.period_end_utc = g.period_end_utc
"""

MART_WITH_CALENDAR = STAGED_CTES + """
SELECT point_code, period_end_utc, business_date,
       CASE WHEN business_date BETWEEN DATE '2024-06-14' AND DATE '2026-06-30'
            THEN CAST(year(business_date) AS INTEGER) END AS year,
       CASE WHEN business_date BETWEEN DATE '2024-06-14' AND DATE '2026-06-30'
            THEN CAST(date_trunc('month', business_date) AS DATE) END AS month
FROM mart
"""

FIRST_VERSION_PER_PERIOD = STAGED_CTES + """
SELECT point_code, period_end_utc, source_raw_id, forecast_load_mw, actual_load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY point_code, period_end_utc,
                                 CASE WHEN period_end_utc IS NULL THEN source_raw_id END
                                 ORDER BY source_raw_id) AS rn
    FROM typed_load) WHERE rn = 1
"""

TYPED_LOAD_RECORDS = STAGED_CTES + """
SELECT source_raw_id, point_code, period_end_utc, local_dtime_raw, business_date,
       forecast_load_mw, actual_load_mw, published_at_utc
FROM typed_load
"""

AVERAGE_DEMAND = STAGED_CTES + """
SELECT point_code, CAST(sum(actual_load_mw) AS DOUBLE) / nullif(count(actual_load_mw), 0) AS avg_demand_mw
FROM mart GROUP BY point_code
"""

PEAK_DEMAND = STAGED_CTES + """
SELECT point_code, max(actual_load_mw) AS peak_demand_mw FROM mart GROUP BY point_code
"""

MAE = STAGED_CTES + """
SELECT point_code,
       CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
       CAST(count(absolute_forecast_error_mw) AS BIGINT) AS periods
FROM mart GROUP BY point_code
"""

MAPE = STAGED_CTES + """
SELECT point_code,
       avg(CASE WHEN actual_load_mw <> 0
                THEN CAST(absolute_forecast_error_mw AS DOUBLE) / CAST(actual_load_mw AS DOUBLE) END) AS mape
FROM mart GROUP BY point_code
"""

FORECAST_BIAS = STAGED_CTES + """
SELECT point_code,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw
FROM mart GROUP BY point_code
"""

FORECAST_DIRECTION = STAGED_CTES + """
SELECT point_code,
       CAST(count(*) FILTER (WHERE forecast_error_mw < 0) AS BIGINT) AS over_periods,
       CAST(count(*) FILTER (WHERE forecast_error_mw > 0) AS BIGINT) AS under_periods,
       CAST(count(*) FILTER (WHERE forecast_error_mw = 0) AS BIGINT) AS exact_periods,
       count(*) FILTER (WHERE forecast_error_mw < 0) / count(*) AS over_share,
       count(*) FILTER (WHERE forecast_error_mw > 0) / count(*) AS under_share,
       count(*) FILTER (WHERE forecast_error_mw = 0) / count(*) AS exact_share
FROM mart WHERE forecast_error_mw IS NOT NULL GROUP BY point_code
"""

ACTUAL_VS_FORECAST_DAILY = STAGED_CTES + """
SELECT point_code, business_date,
       CAST(sum(actual_load_mw) AS DOUBLE) / nullif(count(actual_load_mw), 0) AS avg_actual_mw,
       CAST(sum(forecast_load_mw) AS DOUBLE) / nullif(count(forecast_load_mw), 0) AS avg_forecast_mw
FROM mart GROUP BY point_code, business_date
"""

ERROR_OVER_TIME_DAILY = STAGED_CTES + """
SELECT point_code, business_date,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw
FROM mart GROUP BY point_code, business_date
"""

MONTHLY_ACCURACY = STAGED_CTES + """
SELECT point_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw
FROM mart GROUP BY 1, 2
"""

WORST_MONTHS = STAGED_CTES.rstrip() + """,
monthly AS (
    SELECT point_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
           CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
           CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw
    FROM mart GROUP BY 1, 2
)
SELECT point_code, CAST(rank AS INTEGER) AS rank, month, mae_mw, bias_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY point_code ORDER BY mae_mw DESC, month) AS rank
    FROM monthly WHERE mae_mw IS NOT NULL) WHERE rank <= 3
"""

AVERAGE_GENERATION = STAGED_CTES + """
SELECT point_code,
       CAST(sum(pv_mw) AS DOUBLE) / nullif(count(pv_mw), 0) AS avg_pv_mw,
       CAST(sum(wind_mw) AS DOUBLE) / nullif(count(wind_mw), 0) AS avg_wind_mw,
       CAST(sum(renewable_generation_mw) AS DOUBLE) / nullif(count(renewable_generation_mw), 0) AS avg_renewable_mw
FROM mart GROUP BY point_code
"""

RENEWABLE_SHARE = STAGED_CTES + """
SELECT point_code,
       CAST(sum(renewable_generation_mw) FILTER (WHERE actual_load_mw IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(actual_load_mw) FILTER (WHERE renewable_generation_mw IS NOT NULL) AS DOUBLE), 0)
           AS renewable_share
FROM mart GROUP BY point_code
"""

GENERATION_OVER_TIME = STAGED_CTES + """
SELECT point_code, business_date,
       CAST(sum(pv_mw) AS DOUBLE) / nullif(count(pv_mw), 0) AS avg_pv_mw,
       CAST(sum(wind_mw) AS DOUBLE) / nullif(count(wind_mw), 0) AS avg_wind_mw
FROM mart GROUP BY point_code, business_date
"""

SHARE_OVER_TIME = STAGED_CTES + """
SELECT point_code, business_date,
       CAST(sum(renewable_generation_mw) FILTER (WHERE actual_load_mw IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(actual_load_mw) FILTER (WHERE renewable_generation_mw IS NOT NULL) AS DOUBLE), 0)
           AS renewable_share
FROM mart GROUP BY point_code, business_date
"""

RENEWABLE_ERROR_CORRELATION = STAGED_CTES + """
SELECT point_code,
       CAST(count(*) FILTER (WHERE renewable_generation_mw IS NOT NULL
                             AND absolute_forecast_error_mw IS NOT NULL) AS BIGINT) AS pairs,
       CASE WHEN isnan(corr(CAST(absolute_forecast_error_mw AS DOUBLE), CAST(renewable_generation_mw AS DOUBLE)))
            THEN NULL
            ELSE corr(CAST(absolute_forecast_error_mw AS DOUBLE), CAST(renewable_generation_mw AS DOUBLE)) END
           AS correlation
FROM mart GROUP BY point_code
"""

RAMP_EXTREMES = STAGED_CTES + """
SELECT point_code, max(ramp_mw) AS max_ramp_up_mw, min(ramp_mw) AS max_ramp_down_mw,
       max(absolute_ramp_mw) AS max_abs_ramp_mw
FROM mart GROUP BY point_code
"""

PEAK_OVER_TIME = STAGED_CTES + """
SELECT point_code, business_date, max(actual_load_mw) AS peak_demand_mw
FROM mart GROUP BY point_code, business_date
"""

MONTHLY_MAX_RAMP = STAGED_CTES + """
SELECT point_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
       max(ramp_mw) AS max_ramp_up_mw, min(ramp_mw) AS max_ramp_down_mw,
       max(absolute_ramp_mw) AS max_abs_ramp_mw
FROM mart GROUP BY 1, 2
"""

TOP_RAMPS = STAGED_CTES + """
SELECT point_code, CAST(rank AS INTEGER) AS rank, period_end_utc, business_date, ramp_mw,
       absolute_ramp_mw, forecast_error_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY point_code
                                 ORDER BY absolute_ramp_mw DESC, period_end_utc) AS rank
    FROM mart WHERE absolute_ramp_mw IS NOT NULL) WHERE rank <= 15
"""

TOP_ERRORS = STAGED_CTES + """
SELECT point_code, CAST(rank AS INTEGER) AS rank, period_end_utc, business_date, forecast_load_mw,
       actual_load_mw, forecast_error_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY point_code
                                 ORDER BY absolute_forecast_error_mw DESC, period_end_utc) AS rank
    FROM mart WHERE absolute_forecast_error_mw IS NOT NULL) WHERE rank <= 15
"""

TOP_PEAKS = STAGED_CTES + """
SELECT point_code, CAST(rank AS INTEGER) AS rank, period_end_utc, business_date, actual_load_mw FROM (
    SELECT *, row_number() OVER (PARTITION BY point_code
                                 ORDER BY actual_load_mw DESC, period_end_utc) AS rank
    FROM mart WHERE actual_load_mw IS NOT NULL) WHERE rank <= 15
"""

COVERAGE_BY_SERIES = STAGED_CTES + """
SELECT point_code, min(business_date) AS min_date, max(business_date) AS max_date,
       CAST(count(*) AS BIGINT) AS row_count
FROM staged_load GROUP BY point_code
"""

NULL_COUNTS = STAGED_CTES + """
SELECT point_code,
       CAST(count(*) FILTER (WHERE forecast_load_mw IS NULL) AS BIGINT) AS null_forecast,
       CAST(count(*) FILTER (WHERE actual_load_mw IS NULL) AS BIGINT) AS null_actual
FROM staged_load GROUP BY point_code
"""

DUPLICATE_PERIODS = STAGED_CTES + """
SELECT point_code, period_end_utc, CAST(count(*) AS BIGINT) AS duplicate_count
FROM typed_load WHERE period_end_utc IS NOT NULL
GROUP BY point_code, period_end_utc HAVING count(*) > 1
"""

PERIOD_GAPS = STAGED_CTES + """
SELECT point_code, period_end_utc, prev_ts AS previous_period_end_utc,
       CAST(floor(epoch(period_end_utc - prev_ts)) AS BIGINT) AS period_gap_seconds
FROM mart WHERE prev_ts IS NOT NULL AND period_end_utc - prev_ts <> INTERVAL 15 MINUTE
"""

DEMAND_MISMATCHES = STAGED_CTES + """
SELECT l.point_code, CAST(count(*) AS BIGINT) AS matched_periods,
       CAST(count(*) FILTER (WHERE abs(l.actual_load_mw - g.demand_mw) > 0.001) AS BIGINT)
           AS mismatched_periods
FROM staged_load l JOIN staged_gen g
  ON l.point_code = g.point_code AND l.period_end_utc = g.period_end_utc
GROUP BY l.point_code
"""

VALUE_RANGES = STAGED_CTES + """
SELECT point_code, min(actual_load_mw) AS min_demand_mw, max(actual_load_mw) AS max_demand_mw,
       min(forecast_load_mw) AS min_forecast_mw, max(forecast_load_mw) AS max_forecast_mw
FROM staged_load GROUP BY point_code
"""

MISSING_PERIODS = STAGED_CTES.rstrip() + """,
bounds AS (
    SELECT point_code,
           CAST(ceil(epoch(min(period_end_utc)) / 900) AS BIGINT) AS first_grid,
           CAST(floor(epoch(max(period_end_utc)) / 900) AS BIGINT) AS last_grid,
           CAST(count(*) FILTER (WHERE epoch(period_end_utc) % 900 = 0) AS BIGINT) AS present_periods,
           CAST(count(*) FILTER (WHERE epoch(period_end_utc) % 900 <> 0) AS BIGINT) AS off_grid_rows
    FROM staged_load GROUP BY point_code
)
SELECT point_code, greatest(last_grid - first_grid + 1, 0) AS expected_periods, present_periods,
       greatest(last_grid - first_grid + 1, 0) - present_periods AS missing_periods, off_grid_rows
FROM bounds
"""

AREA_PERIOD_TOTALS = STAGED_CTES + """
SELECT area_code, period_end_utc, CAST(count(*) AS BIGINT) AS series_count,
       CAST(count(*) FILTER (WHERE actual_load_mw IS NOT NULL AND forecast_load_mw IS NOT NULL) AS BIGINT)
           AS complete_series,
       sum(actual_load_mw) AS total_actual_mw, sum(forecast_load_mw) AS total_forecast_mw,
       sum(forecast_error_mw) AS total_error_mw
FROM mart GROUP BY area_code, period_end_utc
"""

AREA_ACCURACY_SUMMARY = STAGED_CTES + """
SELECT m.area_code, a.area_name, CAST(count(DISTINCT point_code) AS BIGINT) AS series,
       CAST(count(*) AS BIGINT) AS periods,
       CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw,
       avg(CASE WHEN actual_load_mw <> 0
                THEN CAST(absolute_forecast_error_mw AS DOUBLE) / CAST(actual_load_mw AS DOUBLE) END) AS mape,
       max(actual_load_mw) AS peak_demand_mw
FROM mart m LEFT JOIN grid_areas a ON m.area_code = a.area_code
GROUP BY m.area_code, a.area_name
"""

AREA_MONTHLY_ACCURACY = STAGED_CTES + """
SELECT area_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS periods,
       CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw
FROM mart GROUP BY 1, 2
"""

FORECAST_PERFORMANCE_PAGE = STAGED_CTES + """
SELECT point_code,
       CAST(sum(actual_load_mw) AS DOUBLE) / nullif(count(actual_load_mw), 0) AS avg_demand_mw,
       max(actual_load_mw) AS peak_demand_mw,
       CAST(sum(absolute_forecast_error_mw) AS DOUBLE) / nullif(count(absolute_forecast_error_mw), 0) AS mae_mw,
       avg(CASE WHEN actual_load_mw <> 0
                THEN CAST(absolute_forecast_error_mw AS DOUBLE) / CAST(actual_load_mw AS DOUBLE) END) AS mape,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw,
       count(*) FILTER (WHERE forecast_error_mw < 0) / nullif(count(forecast_error_mw), 0) AS over_share,
       count(*) FILTER (WHERE forecast_error_mw > 0) / nullif(count(forecast_error_mw), 0) AS under_share
FROM mart GROUP BY point_code
"""

PEAKS_RAMPS_PAGE = STAGED_CTES + """
SELECT point_code, max(actual_load_mw) AS peak_demand_mw,
       arg_min(period_end_utc, (-actual_load_mw, period_end_utc))
           FILTER (WHERE actual_load_mw IS NOT NULL) AS peak_period_end_utc,
       max(ramp_mw) AS max_ramp_up_mw, min(ramp_mw) AS max_ramp_down_mw,
       max(absolute_ramp_mw) AS max_abs_ramp_mw
FROM mart GROUP BY point_code
"""

MONTHLY_TRENDS = STAGED_CTES + """
SELECT point_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(sum(actual_load_mw) AS DOUBLE) / nullif(count(actual_load_mw), 0) AS avg_actual_mw,
       CAST(sum(forecast_load_mw) AS DOUBLE) / nullif(count(forecast_load_mw), 0) AS avg_forecast_mw,
       CAST(sum(forecast_error_mw) AS DOUBLE) / nullif(count(forecast_error_mw), 0) AS bias_mw,
       CAST(sum(pv_mw) AS DOUBLE) / nullif(count(pv_mw), 0) AS avg_pv_mw,
       CAST(sum(wind_mw) AS DOUBLE) / nullif(count(wind_mw), 0) AS avg_wind_mw,
       CAST(sum(renewable_generation_mw) FILTER (WHERE actual_load_mw IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(actual_load_mw) FILTER (WHERE renewable_generation_mw IS NOT NULL) AS DOUBLE), 0)
           AS renewable_share,
       max(actual_load_mw) AS peak_demand_mw
FROM mart GROUP BY 1, 2
"""

REVISED_PERIODS = STAGED_CTES.rstrip() + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_code, period_end_utc ORDER BY source_raw_id) AS rn
    FROM typed_load WHERE period_end_utc IS NOT NULL
), winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.point_code, r.period_end_utc, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT r.dtime_utc) AS BIGINT) AS spellings, min(r.source_raw_id) AS kept_raw_id,
       bool_or(r.forecast_load_mw IS DISTINCT FROM w.forecast_load_mw
               OR r.actual_load_mw IS DISTINCT FROM w.actual_load_mw) AS changed
FROM ranked r JOIN winners w ON r.point_code = w.point_code AND r.period_end_utc = w.period_end_utc
GROUP BY r.point_code, r.period_end_utc HAVING count(*) > 1
"""

STREAMING_STAGE_LOAD = STAGED_CTES + """
SELECT point_code, period_end_utc, actual_load_mw, forecast_load_mw, source_raw_id FROM staged_load
"""

STREAMING_MART_RAMPS = STAGED_CTES + """
SELECT point_code, period_end_utc, actual_load_mw, forecast_error_mw, ramp_mw FROM mart
"""

PUBLISH_MART_VIEW = STAGED_CTES + """
SELECT point_code, period_end_utc, business_date, actual_load_mw, forecast_error_mw,
       renewable_generation_mw, ramp_mw
FROM mart
"""

EXPORT_MART_SNAPSHOT = STAGED_CTES + """
SELECT point_code, period_end_utc, business_date, CAST(date_trunc('month', business_date) AS DATE) AS month,
       actual_load_mw, forecast_error_mw, renewable_generation_mw, ramp_mw
FROM mart
"""

TYPED_GENERATION_RECORDS = r"""
SELECT raw_id AS source_raw_id, point_code,
       try_cast(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
           AS period_end_utc,
       try_cast(trim(business_date) AS DATE) AS business_date,
       try_cast(trim(replace(demand, ',', '.')) AS DECIMAL(12,3)) AS demand_mw,
       try_cast(trim(replace(pv, ',', '.')) AS DECIMAL(12,3)) AS pv_mw,
       try_cast(trim(replace(wi, ',', '.')) AS DECIMAL(12,3)) AS wind_mw,
       try_cast(trim(replace(swm_p, ',', '.')) AS DECIMAL(12,3)) AS swm_parallel_mw,
       try_cast(trim(replace(swm_np, ',', '.')) AS DECIMAL(12,3)) AS swm_non_parallel_mw,
       try_cast(regexp_replace(trim(publication_ts_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP)
           AS published_at_utc
FROM generation_feed
"""

# Violations of the staged constraints, one row per raw row, column and reason.
RAW_CONSTRAINT_VIOLATIONS = r"""
WITH cells AS (
    SELECT 'load' AS feed, raw_id, dtime_utc, business_date, publication_ts_utc,
           [('load_fcst', load_fcst), ('load_actual', load_actual)] AS measures
    FROM load_feed
    UNION ALL
    SELECT 'generation', raw_id, dtime_utc, business_date, publication_ts_utc,
           [('demand', demand), ('pv', pv), ('wi', wi), ('swm_p', swm_p), ('swm_np', swm_np)]
    FROM generation_feed
),
ts_ok AS (
    SELECT *,
        regexp_matches(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', ''),
            '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
          AND try_cast(regexp_replace(trim(dtime_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL
          AS key_ok,
        regexp_matches(regexp_replace(trim(publication_ts_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', ''),
            '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
          AND try_cast(regexp_replace(trim(publication_ts_utc), '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL
          AS pub_ok,
        regexp_matches(trim(business_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
          AND try_cast(trim(business_date) AS DATE) IS NOT NULL AS date_ok
    FROM cells
)
SELECT feed, raw_id, 'dtime_utc' AS column_name, NULL AS raw_text, 'null_key' AS reason
FROM ts_ok WHERE dtime_utc IS NULL
UNION ALL
SELECT feed, raw_id, 'business_date', NULL, 'null_business_date' FROM ts_ok WHERE business_date IS NULL
UNION ALL
SELECT feed, raw_id, 'dtime_utc', dtime_utc, 'bad_timestamp' FROM ts_ok
WHERE dtime_utc IS NOT NULL AND NOT key_ok
UNION ALL
SELECT feed, raw_id, 'publication_ts_utc', publication_ts_utc, 'bad_timestamp' FROM ts_ok
WHERE publication_ts_utc IS NOT NULL AND NOT pub_ok
UNION ALL
SELECT feed, raw_id, 'business_date', business_date, 'bad_date' FROM ts_ok
WHERE business_date IS NOT NULL AND NOT date_ok
UNION ALL
SELECT feed, raw_id, m[1], m[2], 'bad_number' FROM (SELECT feed, raw_id, unnest(measures) AS m FROM ts_ok)
WHERE m[2] IS NOT NULL AND try_cast(trim(replace(m[2], ',', '.')) AS DECIMAL(12,3)) IS NULL
"""

FETCH_RETRY_SUMMARY = """
WITH log AS (SELECT DISTINCT * FROM fetch_attempts),
pages AS (
    SELECT feed, area_code, group_code, request_date, page_no, count(*) AS attempts,
           count(*) FILTER (WHERE http_status = 200) AS ok,
           count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
           count(*) FILTER (WHERE http_status IS NULL) AS timeouts, sum(elapsed_ms) AS ms
    FROM log GROUP BY ALL
)
SELECT feed, area_code, CAST(count(*) AS BIGINT) AS pages_requested,
       CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS pages_retried,
       CAST(count(*) FILTER (WHERE ok = 0 AND attempts >= 5) AS BIGINT) AS pages_exhausted,
       CAST(sum(failed) AS BIGINT) AS failed_attempts, CAST(sum(timeouts) AS BIGINT) AS timeouts,
       CAST(sum(ms) AS BIGINT) AS total_elapsed_ms
FROM pages GROUP BY feed, area_code
"""

# Landed pages: JSON validity, value arrays and chain ends, by DuckDB's own JSON reader.
PAGES_CTES = r"""
WITH pages AS (
    SELECT *, json_valid(body) AS valid_json,
           CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.value') = 'ARRAY', false)
                ELSE false END AS has_value,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.nextLink') END AS next_link
    FROM feed_pages
),
records AS (
    SELECT page_id, feed, group_code, request_date, page_no, fetched_at,
           CAST(i AS INTEGER) AS position, json_extract(body, '$.value[' || i || ']') AS rec
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i
          FROM pages WHERE has_value)
)
"""

UNNEST_FEED_PAGES = PAGES_CTES + """
SELECT page_id, feed, group_code, request_date, page_no, position,
       json_extract_string(rec, '$.dtime_utc') AS dtime_utc,
       json_extract_string(rec, '$.point_code') AS point_code,
       json_extract_string(rec, '$.business_date') AS business_date,
       json_extract_string(rec, CASE WHEN feed = 'load' THEN '$.load_actual' ELSE '$.demand' END)
           AS value_text
FROM records
"""

REFETCH_PLAN = PAGES_CTES.rstrip() + """,
usable AS (
    SELECT feed, group_code, request_date, page_no,
           arg_min(coalesce(trim(next_link), ''), (fetched_at, page_id)) = '' AS ends_chain
    FROM pages WHERE has_value GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, group_code, request_date ORDER BY page_no) - 1 AS idx
    FROM usable
),
status AS (
    SELECT feed, group_code, request_date,
           min(page_no) FILTER (WHERE page_no = idx AND ends_chain) AS last_page,
           min(idx) FILTER (WHERE page_no <> idx) AS gap, max(page_no) AS top
    FROM ranked GROUP BY ALL
),
requests AS (
    SELECT DISTINCT feed, group_code, request_date FROM feed_pages
    UNION SELECT DISTINCT feed, group_code, request_date FROM fetch_attempts
),
todo AS (
    SELECT r.feed, r.group_code, r.request_date,
           CAST(coalesce(s.gap, s.top + 1, 0) AS INTEGER) AS first_missing_page
    FROM requests r LEFT JOIN status s USING (feed, group_code, request_date)
    WHERE s.last_page IS NULL
),
failed AS (
    SELECT feed, group_code, request_date, page_no, count(*) AS n
    FROM (SELECT DISTINCT * FROM fetch_attempts) WHERE http_status IS NULL OR http_status <> 200
    GROUP BY ALL
)
SELECT t.feed, t.group_code, t.request_date, t.first_missing_page,
       CAST(coalesce(f.n, 0) AS BIGINT) AS failed_attempts
FROM todo t LEFT JOIN failed f
  ON t.feed = f.feed AND t.group_code = f.group_code AND t.request_date = f.request_date
 AND t.first_missing_page = f.page_no
"""

PAGE_VALIDATION_REPORT = PAGES_CTES.rstrip() + """,
copies AS (
    SELECT page_id, feed, request_date,
           row_number() OVER (PARTITION BY feed, group_code, request_date, page_no
                              ORDER BY fetched_at, page_id) AS copy
    FROM pages
),
measures AS (
    SELECT page_id, position, feed, request_date,
           unnest(CASE WHEN feed = 'load' THEN ['load_fcst', 'load_actual']
                       ELSE ['demand', 'pv', 'wi', 'swm_p', 'swm_np'] END) AS field, rec
    FROM records
)
SELECT page_id, NULL::INTEGER AS position, 'invalid_json' AS reason, feed, request_date
FROM pages WHERE NOT valid_json
UNION ALL
SELECT page_id, NULL, 'no_value', feed, request_date FROM pages WHERE valid_json AND NOT has_value
UNION ALL
SELECT page_id, NULL, 'duplicate_page', feed, request_date FROM copies WHERE copy > 1
UNION ALL
SELECT page_id, position, 'null_key', feed, request_date FROM records
WHERE json_extract_string(rec, '$.dtime_utc') IS NULL
UNION ALL
SELECT DISTINCT page_id, position, 'bad_number', feed, request_date FROM measures
WHERE json_extract_string(rec, '$.' || field) IS NOT NULL
  AND NOT coalesce(isfinite(try_cast(trim(replace(json_extract_string(rec, '$.' || field), ',', '.')) AS DOUBLE)), false)
"""

DAY_COMPLETENESS = STAGED_CTES.rstrip() + """,
per_day AS (
    SELECT point_code, area_code, business_date, CAST(count(*) AS BIGINT) AS actual_periods,
           CAST(count(*) FILTER (WHERE epoch(period_end_utc) % 900 <> 0) AS BIGINT) AS off_grid_rows
    FROM staged_load GROUP BY ALL
),
sundays AS (
    SELECT p.*, a.time_zone,
           last_day(make_date(year(business_date), 3, 1)) AS end_march,
           last_day(make_date(year(business_date), 10, 1)) AS end_october
    FROM per_day p LEFT JOIN grid_areas a USING (area_code)
),
expected AS (
    SELECT *, CAST(CASE
        WHEN time_zone LIKE 'Europe/%' AND business_date = end_march - CAST(dayofweek(end_march) AS INTEGER) THEN 92
        WHEN time_zone LIKE 'Europe/%' AND business_date = end_october - CAST(dayofweek(end_october) AS INTEGER) THEN 100
        ELSE 96 END AS INTEGER) AS expected_periods
    FROM sundays
)
SELECT point_code, business_date, actual_periods, expected_periods, off_grid_rows
FROM expected WHERE actual_periods <> expected_periods
"""

RENEWABLES_PAGE = STAGED_CTES + """
SELECT point_code,
       CAST(sum(pv_mw) AS DOUBLE) / nullif(count(pv_mw), 0) AS avg_pv_mw,
       CAST(sum(wind_mw) AS DOUBLE) / nullif(count(wind_mw), 0) AS avg_wind_mw,
       CAST(sum(renewable_generation_mw) AS DOUBLE) / nullif(count(renewable_generation_mw), 0) AS avg_renewable_mw,
       CAST(sum(renewable_generation_mw) FILTER (WHERE actual_load_mw IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(actual_load_mw) FILTER (WHERE renewable_generation_mw IS NOT NULL) AS DOUBLE), 0)
           AS renewable_share,
       CASE WHEN isnan(corr(CAST(absolute_forecast_error_mw AS DOUBLE), CAST(renewable_generation_mw AS DOUBLE)))
            THEN NULL
            ELSE corr(CAST(absolute_forecast_error_mw AS DOUBLE), CAST(renewable_generation_mw AS DOUBLE)) END
           AS correlation
FROM mart GROUP BY point_code
"""

DATA_QUALITY_REPORT = STAGED_CTES.rstrip() + """,
dups AS (
    SELECT point_code, count(*) AS duplicate_keys FROM (
        SELECT point_code, period_end_utc FROM typed_load WHERE period_end_utc IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) GROUP BY point_code
),
mism AS (
    SELECT l.point_code, count(*) FILTER (WHERE abs(l.actual_load_mw - g.demand_mw) > 0.001) AS mismatched
    FROM staged_load l JOIN staged_gen g USING (point_code, period_end_utc) GROUP BY l.point_code
),
base AS (
    SELECT point_code, min(business_date) AS min_date, max(business_date) AS max_date,
           count(*) AS row_count,
           count(*) FILTER (WHERE forecast_load_mw IS NULL) AS null_forecast,
           count(*) FILTER (WHERE actual_load_mw IS NULL) AS null_actual,
           count(*) FILTER (WHERE prev_ts IS NOT NULL AND period_end_utc - prev_ts <> INTERVAL 15 MINUTE)
               AS irregular_steps,
           min(actual_load_mw) AS min_demand_mw, max(actual_load_mw) AS max_demand_mw
    FROM mart GROUP BY point_code
)
SELECT b.point_code, b.min_date, b.max_date, CAST(b.row_count AS BIGINT) AS row_count,
       CAST(b.null_forecast AS BIGINT) AS null_forecast, CAST(b.null_actual AS BIGINT) AS null_actual,
       CAST(coalesce(d.duplicate_keys, 0) AS BIGINT) AS duplicate_keys,
       CAST(b.irregular_steps AS BIGINT) AS irregular_steps,
       CAST(coalesce(m.mismatched, 0) AS BIGINT) AS mismatched_periods,
       b.min_demand_mw, b.max_demand_mw
FROM base b LEFT JOIN dups d USING (point_code) LEFT JOIN mism m USING (point_code)
"""

GENERATION_QUALITY_REPORT = STAGED_CTES.rstrip() + """,
gen_prev AS (
    SELECT *, lag(period_end_utc) OVER (PARTITION BY point_code ORDER BY period_end_utc) AS prev_ts
    FROM staged_gen
),
dups AS (
    SELECT point_code, count(*) AS duplicate_keys FROM (
        SELECT point_code, period_end_utc FROM typed_gen WHERE period_end_utc IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1) GROUP BY point_code
)
SELECT g.point_code, min(business_date) AS min_date, max(business_date) AS max_date,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE demand_mw IS NULL) AS BIGINT) AS null_demand,
       CAST(count(*) FILTER (WHERE pv_mw IS NULL) AS BIGINT) AS null_pv,
       CAST(count(*) FILTER (WHERE wind_mw IS NULL) AS BIGINT) AS null_wind,
       CAST(coalesce(any_value(d.duplicate_keys), 0) AS BIGINT) AS duplicate_keys,
       CAST(count(*) FILTER (WHERE prev_ts IS NOT NULL AND period_end_utc - prev_ts <> INTERVAL 15 MINUTE)
            AS BIGINT) AS irregular_steps
FROM gen_prev g LEFT JOIN dups d USING (point_code) GROUP BY g.point_code
"""

RAW_LOAD_RECORDS = PAGES_CTES + """
SELECT page_id, position,
       json_extract_string(rec, '$.area_code') AS area_code,
       json_extract_string(rec, '$.point_code') AS point_code,
       json_extract_string(rec, '$.dtime') AS dtime,
       json_extract_string(rec, '$.period') AS period,
       json_extract_string(rec, '$.dtime_utc') AS dtime_utc,
       json_extract_string(rec, '$.load_fcst') AS load_fcst,
       json_extract_string(rec, '$.period_utc') AS period_utc,
       json_extract_string(rec, '$.load_actual') AS load_actual,
       json_extract_string(rec, '$.business_date') AS business_date,
       json_extract_string(rec, '$.publication_ts') AS publication_ts,
       json_extract_string(rec, '$.publication_ts_utc') AS publication_ts_utc
FROM records WHERE feed = 'load'
"""

RAW_GENERATION_RECORDS = PAGES_CTES + """
SELECT page_id, position,
       json_extract_string(rec, '$.area_code') AS area_code,
       json_extract_string(rec, '$.point_code') AS point_code,
       json_extract_string(rec, '$.dtime') AS dtime,
       json_extract_string(rec, '$.dtime_utc') AS dtime_utc,
       json_extract_string(rec, '$.business_date') AS business_date,
       json_extract_string(rec, '$.demand') AS demand,
       json_extract_string(rec, '$.pv') AS pv,
       json_extract_string(rec, '$.wi') AS wi,
       json_extract_string(rec, '$.swm_p') AS swm_p,
       json_extract_string(rec, '$.swm_np') AS swm_np,
       json_extract_string(rec, '$.publication_ts_utc') AS publication_ts_utc
FROM records WHERE feed = 'generation'
"""

# New load records in arrival order: first per (series, key text) in the batch, not in the table.
NEW_LOAD_RECORDS_CTES = PAGES_CTES.rstrip() + """,
batch AS (
    SELECT page_id, position, request_date, page_no,
           json_extract_string(rec, '$.point_code') AS point_code,
           json_extract_string(rec, '$.dtime_utc') AS dtime_utc
    FROM records WHERE feed = 'load'
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_code, dtime_utc,
                                     CASE WHEN dtime_utc IS NULL THEN page_id END,
                                     CASE WHEN dtime_utc IS NULL THEN position END
                                     ORDER BY request_date, page_no, position, page_id) AS rn
        FROM batch) WHERE rn = 1
),
fresh AS (
    SELECT f.*, row_number() OVER (ORDER BY request_date, page_no, position, page_id) AS arrival
    FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM load_feed l
                      WHERE l.point_code = f.point_code AND l.dtime_utc = f.dtime_utc)
)
"""

NEW_RAW_RECORDS = NEW_LOAD_RECORDS_CTES + """
SELECT page_id, position, point_code, dtime_utc, CAST(arrival AS BIGINT) AS arrival FROM fresh
"""

ASSIGN_RAW_IDS = NEW_LOAD_RECORDS_CTES + """
SELECT page_id, position,
       CAST((SELECT coalesce(max(raw_id), 0) FROM load_feed) + arrival AS BIGINT) AS raw_id
FROM fresh
"""

REJECTED_FEED_PAGES = PAGES_CTES + """
SELECT page_id, feed, group_code, request_date, page_no,
       CASE WHEN NOT valid_json THEN 'invalid_json' ELSE 'no_value' END AS reason
FROM pages WHERE NOT has_value
"""

INGEST_FEED_PAGES = PAGES_CTES.rstrip() + """,
usable AS (
    SELECT feed, group_code, request_date, page_no,
           arg_min(page_id, (fetched_at, page_id)) AS first_page_id,
           arg_min(coalesce(trim(next_link), ''), (fetched_at, page_id)) = '' AS ends_chain
    FROM pages WHERE has_value GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, group_code, request_date ORDER BY page_no) - 1 AS idx
    FROM usable
),
complete AS (
    SELECT feed, group_code, request_date,
           min(page_no) FILTER (WHERE page_no = idx AND ends_chain) AS last_page
    FROM ranked GROUP BY ALL HAVING last_page IS NOT NULL
),
chain_pages AS (
    SELECT u.first_page_id AS page_id FROM usable u JOIN complete c USING (feed, group_code, request_date)
    WHERE u.page_no <= c.last_page
),
batch AS (
    SELECT r.feed, r.page_id, r.position, r.request_date, r.page_no,
           json_extract_string(r.rec, '$.point_code') AS point_code,
           json_extract_string(r.rec, '$.dtime_utc') AS dtime_utc
    FROM records r JOIN chain_pages USING (page_id)
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY feed, point_code, dtime_utc,
                                     CASE WHEN dtime_utc IS NULL THEN page_id END,
                                     CASE WHEN dtime_utc IS NULL THEN position END
                                     ORDER BY request_date, page_no, position, page_id) AS rn
        FROM batch) WHERE rn = 1
),
held AS (
    SELECT 'load' AS feed, point_code, dtime_utc FROM load_feed
    UNION ALL SELECT 'generation', point_code, dtime_utc FROM generation_feed
),
fresh AS (
    SELECT f.*, row_number() OVER (PARTITION BY f.feed
                                   ORDER BY request_date, page_no, position, page_id) AS arrival
    FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.feed = f.feed AND h.point_code = f.point_code
                                             AND h.dtime_utc = f.dtime_utc)
),
tops AS (
    SELECT 'load' AS feed, coalesce(max(raw_id), 0) AS top FROM load_feed
    UNION ALL SELECT 'generation', coalesce(max(raw_id), 0) FROM generation_feed
)
SELECT f.feed, CAST(t.top + f.arrival AS BIGINT) AS raw_id, f.point_code, f.dtime_utc
FROM fresh f JOIN tops t USING (feed)
"""

STREAMING_RAW_INGEST = "SELECT feed, point_code, dtime_utc FROM (" + INGEST_FEED_PAGES + ")"

HOURLY_ERROR_PROFILE = STAGED_CTES + """
SELECT point_code,
       CAST(hour((period_end_utc - INTERVAL 15 MINUTE) AT TIME ZONE 'UTC' AT TIME ZONE time_zone) AS INTEGER) AS local_hour,
       count(forecast_error_mw) AS periods, avg(CAST(absolute_forecast_error_mw AS DOUBLE)) AS mae_mw,
       avg(CAST(forecast_error_mw AS DOUBLE)) AS bias_mw
FROM mart LEFT JOIN grid_areas USING (area_code) GROUP BY 1, 2
"""

WEEKDAY_ERROR_PROFILE = STAGED_CTES + """
SELECT point_code, CAST(isodow(business_date) AS INTEGER) AS weekday, count(forecast_error_mw) AS periods,
       avg(CAST(absolute_forecast_error_mw AS DOUBLE)) AS mae_mw, avg(CAST(forecast_error_mw AS DOUBLE)) AS bias_mw
FROM mart GROUP BY 1, 2
"""

RENEWABLE_SHARE_BY_AREA = STAGED_CTES + """
SELECT area_code, CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(sum(renewable_generation_mw) FILTER (WHERE actual_load_mw IS NOT NULL) AS DOUBLE)
       / nullif(CAST(sum(actual_load_mw) FILTER (WHERE renewable_generation_mw IS NOT NULL) AS DOUBLE), 0)
           AS renewable_share
FROM mart GROUP BY 1, 2
"""

AREA_SYSTEM_REPORT = STAGED_CTES.rstrip() + """,
systems AS (
    SELECT area_code, period_end_utc, sum(actual_load_mw) AS demand, sum(forecast_error_mw) AS error,
           sum(actual_load_mw) FILTER (WHERE forecast_error_mw IS NOT NULL) AS base, sum(ramp_mw) AS ramp
    FROM mart WHERE epoch_us(period_end_utc) % 900000000 = 0 GROUP BY 1, 2
),
peaks AS (
    SELECT area_code, period_end_utc FROM systems WHERE demand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_code ORDER BY demand DESC, period_end_utc) = 1
)
SELECT s.area_code, count(*) AS periods, avg(CAST(demand AS DOUBLE)) AS avg_demand_mw, max(demand) AS peak_demand_mw,
       any_value(p.period_end_utc) AS peak_period_end_utc, avg(CAST(abs(error) AS DOUBLE)) AS mae_mw,
       avg(CAST(error AS DOUBLE)) AS bias_mw,
       avg(CASE WHEN base <> 0 THEN CAST(abs(error) AS DOUBLE) / CAST(base AS DOUBLE) END) AS mape,
       max(ramp) AS max_ramp_up_mw, min(ramp) AS max_ramp_down_mw, max(abs(ramp)) AS max_abs_ramp_mw
FROM systems s LEFT JOIN peaks p ON s.area_code IS NOT DISTINCT FROM p.area_code GROUP BY s.area_code
"""

EXTREME_ERROR_CONDITIONS = STAGED_CTES.rstrip() + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY point_code ORDER BY absolute_forecast_error_mw DESC, period_end_utc)
              <= ceil(count(*) OVER (PARTITION BY point_code) * 5 / 100) AS extreme
    FROM mart WHERE forecast_error_mw IS NOT NULL
)
SELECT point_code, extreme, count(*) AS periods, avg(CAST(absolute_forecast_error_mw AS DOUBLE)) AS mae_mw,
       avg(CAST(forecast_error_mw AS DOUBLE)) AS bias_mw, avg(CAST(actual_load_mw AS DOUBLE)) AS avg_demand_mw,
       avg(CAST(absolute_ramp_mw AS DOUBLE)) AS avg_abs_ramp_mw, avg(CAST(pv_mw AS DOUBLE)) AS avg_pv_mw,
       avg(CAST(wind_mw AS DOUBLE)) AS avg_wind_mw
FROM ranked GROUP BY 1, 2
"""

FORECAST_SKILL = STAGED_CTES.rstrip() + """,
pairs AS (
    SELECT m.point_code, CAST(date_trunc('month', m.business_date) AS DATE) AS month,
           CAST(m.absolute_forecast_error_mw AS DOUBLE) AS own,
           CAST(abs(m.actual_load_mw - w.actual_load_mw) AS DOUBLE) AS naive
    FROM mart m LEFT JOIN staged_load w
      ON m.point_code = w.point_code AND m.period_end_utc = w.period_end_utc + INTERVAL 168 HOUR
)
SELECT point_code, month, count(own + naive) AS periods, avg(own) FILTER (WHERE naive IS NOT NULL) AS forecast_mae_mw,
       avg(naive) FILTER (WHERE own IS NOT NULL) AS naive_mae_mw,
       1 - avg(own) FILTER (WHERE naive IS NOT NULL) / nullif(avg(naive) FILTER (WHERE own IS NOT NULL), 0) AS skill
FROM pairs GROUP BY 1, 2
"""

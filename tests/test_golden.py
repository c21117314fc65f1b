"""Hand-computed results over the hand-sized feeds of conftest.py."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from loadlens.plans import jobs


def ts(text):
    return datetime.fromisoformat(text)


def by_key(df, key="period_end_utc"):
    return {r[key]: r for r in df.collect()}


def test_analysis_mart(spark, fixture_dir):
    rows = by_key(jobs.analysis_mart(spark, fixture_dir))
    expected = {  # period: (actual, error, renewable, ramp)
        "2024-09-30 21:45:00": ("1000.000", "-10.000", "100.000", None),
        "2024-09-30 22:00:00": ("1100.500", "10.000", "160.000", "100.500"),
        "2024-09-30 22:15:00": ("1050.000", "0.000", None, "-50.500"),
        "2024-09-30 22:45:00": ("1200.001", "-29.999", "300.000", None),
        "2024-09-30 23:00:00": (None, None, "220.000", None),
        "2024-09-30 23:15:00": ("1250.000", None, None, None),
        "2024-09-30 23:20:00": ("0.000", "-20.000", None, None),
        "2024-09-30 23:30:00": ("1300.000", "40.000", "400.000", None),
        "2024-10-27 00:45:00": ("900.000", "-50.000", None, None),
        "2024-10-27 01:00:00": ("799.500", "19.500", "90.000", "-100.500"),
    }
    assert len(rows) == len(expected)
    for key, (actual, err, ren, ramp) in expected.items():
        r = rows[ts(key)]
        got = (r.actual_load_mw, r.forecast_error_mw, r.renewable_generation_mw, r.ramp_mw)
        assert got == tuple(None if v is None else Decimal(v) for v in (actual, err, ren, ramp)), key
        if r.ramp_mw is not None:
            assert r.absolute_ramp_mw == abs(r.ramp_mw)
    # The respelled key loses to the first version; the first row keeps its local label.
    assert rows[ts("2024-09-30 22:00:00")].forecast_load_mw == Decimal("1090.500")
    assert rows[ts("2024-09-30 21:45:00")].local_dtime_raw == "2024-09-30 23:45:00"
    assert rows[ts("2024-09-30 22:15:00")].business_date == date(2024, 10, 1)


def test_checks(spark, fixture_dir):
    cov = jobs.coverage_by_series(spark, fixture_dir).first()
    assert (cov.min_date, cov.max_date, cov.row_count) == (date(2024, 9, 30), date(2024, 10, 27), 10)
    nulls = jobs.null_counts(spark, fixture_dir).first()
    assert (nulls.null_forecast, nulls.null_actual) == (1, 1)
    dups = jobs.duplicate_periods(spark, fixture_dir).collect()
    assert [(d.period_end_utc, d.duplicate_count) for d in dups] == [(ts("2024-09-30 22:00:00"), 2)]
    gaps = sorted((g.period_end_utc, g.period_gap_seconds)
                  for g in jobs.period_gaps(spark, fixture_dir).collect())
    assert gaps == [(ts("2024-09-30 22:45:00"), 1800), (ts("2024-09-30 23:20:00"), 300),
                    (ts("2024-09-30 23:30:00"), 600),
                    (ts("2024-10-27 00:45:00"), 26 * 86400 + 3600 + 900)]
    assert jobs.demand_mismatches(spark, fixture_dir).first().mismatched_periods == 2
    rng = jobs.value_ranges(spark, fixture_dir).first()
    assert (rng.min_demand_mw, rng.max_demand_mw, rng.min_forecast_mw, rng.max_forecast_mw) == \
        (Decimal("0.000"), Decimal("1300.000"), Decimal("20.000"), Decimal("1260.000"))


def approx(v):
    return pytest.approx(v, abs=5e-7)


def test_measures(spark, fixture_dir):
    assert jobs.average_demand(spark, fixture_dir).first().avg_demand_mw == approx(955.555667)
    assert jobs.peak_demand(spark, fixture_dir).first().peak_demand_mw == Decimal("1300.000")
    assert jobs.mae(spark, fixture_dir).first().mae_mw == approx(22.437375)
    assert jobs.mape(spark, fixture_dir).first().mape == approx(0.022114)
    assert jobs.forecast_bias(spark, fixture_dir).first().bias_mw == approx(-5.062375)
    d = jobs.forecast_direction(spark, fixture_dir).first()
    assert (d.over_periods, d.under_periods, d.exact_periods) == (4, 3, 1)
    assert d.over_share + d.under_share + d.exact_share == pytest.approx(1.0)
    g = jobs.average_generation(spark, fixture_dir).first()
    assert (g.avg_pv_mw, g.avg_wind_mw, g.avg_renewable_mw) == \
        (approx(26.666667), approx(175.714286), approx(211.666667))
    assert jobs.renewable_share(spark, fixture_dir).first().renewable_share == approx(0.194444)
    assert jobs.renewable_error_correlation(spark, fixture_dir).first().correlation == approx(0.900005)
    r = jobs.ramp_extremes(spark, fixture_dir).first()
    assert (r.max_ramp_up_mw, r.max_ramp_down_mw, r.max_abs_ramp_mw) == \
        (Decimal("100.500"), Decimal("-100.500"), Decimal("100.500"))


def test_rankings_and_slices(spark, fixture_dir):
    top = jobs.top_ramps(spark, fixture_dir).orderBy("rank").collect()
    assert [t.period_end_utc for t in top] == [ts("2024-09-30 22:00:00"), ts("2024-10-27 01:00:00"),
                                              ts("2024-09-30 22:15:00")]
    sliced = jobs.mart_date_slice(spark, fixture_dir, "2024-10-01", None).orderBy("period_end_utc")
    rows = sliced.collect()
    assert len(rows) == 8 and rows[0].ramp_mw == Decimal("-50.500")
    assert jobs.mart_date_slice(spark, fixture_dir, "2024-10-02", "2024-10-01").count() == 0
    peak = jobs.peaks_ramps_page(spark, fixture_dir).first()
    assert peak.peak_period_end_utc == ts("2024-09-30 23:30:00")


def test_missing_periods_and_days(spark, fixture_dir):
    m = jobs.missing_periods(spark, fixture_dir).first()
    # 21:45 on 30 Sep to 01:00 on 27 Oct is 2510 quarter hours; 9 rows sit on the grid.
    assert (m.expected_periods, m.present_periods, m.off_grid_rows) == (2510, 9, 1)
    assert m.missing_periods == 2501
    days = {d.business_date: d for d in jobs.day_completeness(spark, fixture_dir).collect()}
    assert days[date(2024, 10, 27)].expected_periods == 100
    assert days[date(2024, 10, 1)].off_grid_rows == 1


def test_results_do_not_depend_on_session_zone(spark, fixture_dir):
    base = sorted(map(tuple, jobs.analysis_mart(spark, fixture_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        other = sorted(map(tuple, jobs.analysis_mart(spark, fixture_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_bias_never_exceeds_mae(spark, fixture_dir):
    for row in jobs.forecast_performance_page(spark, fixture_dir).collect():
        assert abs(row.bias_mw) <= row.mae_mw + 1e-12


def test_results_do_not_depend_on_ansi_mode(spark, fixture_dir):
    base = sorted(map(tuple, jobs.analysis_mart(spark, fixture_dir).collect()))
    measures = sorted(map(tuple, jobs.renewables_page(spark, fixture_dir).collect()))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = sorted(map(tuple, jobs.analysis_mart(spark, fixture_dir).collect()))
        other_measures = sorted(map(tuple, jobs.renewables_page(spark, fixture_dir).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert base == other and measures == other_measures

"""Plan shape: no window over unpartitioned fact rows, no Python in transforms, pruned scans."""

from loadlens.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_has_no_single_partition_exchange(spark, fixture_dir):
    plan = _plan(jobs.analysis_mart(spark, fixture_dir))
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_measures_skip_the_generation_feed(spark, fixture_dir):
    plan = _plan(jobs.mae(spark, fixture_dir))
    assert "generation_feed" not in plan
    assert "lag(" not in plan


def test_scan_reads_only_needed_columns(spark, fixture_dir):
    plan = _plan(jobs.peak_demand(spark, fixture_dir))
    assert "period," not in plan and "publication_ts:" not in plan


ANALYSIS_JOBS = (
    "typed_load_records", "first_version_per_period", "revised_periods", "forecast_errors",
    "renewable_generation", "previous_period", "demand_ramps", "mart_date_slice",
    "renewables_vs_error", "extreme_periods", "matched_demand_pairs", "mart_with_calendar",
    "average_demand", "mae", "mape", "forecast_direction", "monthly_accuracy", "worst_months",
    "average_generation", "renewable_share", "renewable_error_correlation", "ramp_extremes",
    "monthly_max_ramp", "top_ramps", "top_errors", "top_peaks", "coverage_by_series",
    "duplicate_periods", "period_gaps", "demand_mismatches", "missing_periods",
    "day_completeness", "data_quality_report", "generation_quality_report",
    "forecast_performance_page", "renewables_page", "peaks_ramps_page", "monthly_trends",
    "area_period_totals", "area_accuracy_summary", "area_monthly_accuracy",
    "unnest_feed_pages", "page_validation_report", "fetch_retry_summary", "refetch_plan",
)


def test_no_job_funnels_rows_into_one_task_or_python(spark, fixture_dir):
    for name in ANALYSIS_JOBS:
        plan = _plan(getattr(jobs, name)(spark, fixture_dir))
        assert "SinglePartition" not in plan, name
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, name


def test_previous_rows_are_not_copied_through_the_exchange(spark, fixture_dir):
    plan = jobs.demand_ramps(spark, fixture_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "lag(" in plan and "struct(" not in plan

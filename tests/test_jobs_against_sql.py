"""Compare every job that can be expressed in SQL against its reference query, run in DuckDB."""

import pytest

from tests.support import assert_matches_sql, get_test_data_dir
from tillcast.plans import (
    categories,
    categories_sql,
    correlations,
    correlations_sql,
    distributions,
    distributions_sql,
    exploration,
    exploration_sql,
    forecasts,
    forecasts_sql,
    ingest,
    ingest_sql,
    inputs,
    inputs_sql,
    openings,
    openings_sql,
    quality,
    quality_sql,
    segments,
    segments_sql,
)
from tillcast.streaming import jobs as streams
from tillcast.streaming import jobs_sql as streams_sql

REFERENCE_QUERIES = {
    ingest.load_restaurant_csv: ingest_sql.LOADED_RECORDS,
    ingest.infer_csv_schema: ingest_sql.INFERRED_TYPES,
    ingest.rejected_csv_lines: ingest_sql.REJECTED_LINES,
    ingest.reload_after_restart: ingest_sql.RECORDS_BY_MONTH_OPENED,
    quality.preview_restaurants: quality_sql.FIRST_RECORDS,
    quality.data_quality_report: quality_sql.QUALITY_REPORT,
    quality.missing_value_counts: quality_sql.MISSING_VALUE_COUNTS,
    quality.duplicate_records: quality_sql.DUPLICATE_GROUPS,
    quality.unusable_records: quality_sql.UNUSABLE_RECORDS,
    distributions.revenue_moments: distributions_sql.REVENUE_MOMENTS,
    distributions.describe_numeric_columns: distributions_sql.COLUMN_DESCRIPTIONS,
    distributions.feature_quartiles_approx: distributions_sql.FEATURE_QUARTILES,
    distributions.revenue_histogram: distributions_sql.REVENUE_HISTOGRAM,
    distributions.feature_histograms: distributions_sql.FEATURE_HISTOGRAMS,
    distributions.revenue_box_summaries: distributions_sql.BOX_PLOT_STATS,
    distributions.city_revenue_outliers: distributions_sql.CITY_OUTLIERS,
    categories.category_revenue_profile: categories_sql.RANKED_CATEGORY_PROFILES,
    categories.actual_revenue_report: categories_sql.CATEGORY_RANKINGS,
    categories.brand_type_cross: categories_sql.RANKED_FORMATS,
    categories.brand_type_pivot: categories_sql.FORMAT_PIVOT,
    categories.best_format_per_city: categories_sql.BEST_FORMAT_PER_CITY,
    categories.steady_high_revenue_cities: categories_sql.STEADY_CITIES,
    openings.opening_date_features: openings_sql.DATE_FEATURES,
    openings.revenue_by_opening_year: openings_sql.REVENUE_BY_YEAR,
    openings.revenue_by_age_grid: openings_sql.AGE_GRID,
    correlations.revenue_correlations: correlations_sql.REVENUE_CORRELATIONS,
    correlations.top_feature_correlation_matrix: correlations_sql.TOP_FEATURE_MATRIX,
    correlations.full_correlation_matrix: correlations_sql.FULL_CORRELATION_MATRIX,
    correlations.top_feature_scatter_grids: correlations_sql.SCATTER_GRIDS,
    correlations.top_features_per_city: correlations_sql.TOP_FEATURES_PER_CITY,
    correlations.single_feature_fits: correlations_sql.SINGLE_FEATURE_FITS,
    exploration.exploration_report: exploration_sql.SUMMARY_METRICS,
    forecasts.forecast_leaderboard: forecasts_sql.LEADERBOARD,
    forecasts.forecast_scorecard_text: forecasts_sql.SCORECARD,
    forecasts.forecast_residuals: forecasts_sql.BEST_MODEL_RESIDUALS,
    forecasts.forecast_residual_stats: forecasts_sql.RESIDUAL_STATS,
    forecasts.forecast_residual_histogram: forecasts_sql.RESIDUAL_HISTOGRAMS,
    forecasts.actual_vs_forecast_grid: forecasts_sql.ACTUAL_VS_PREDICTED_GRIDS,
    forecasts.forecast_rollup_by_category: forecasts_sql.CATEGORY_ROLLUPS,
    forecasts.forecast_top_combinations: forecasts_sql.TOP_COMBINATIONS,
    inputs.category_indexes: inputs_sql.CATEGORY_INDEXES,
    inputs.unseen_categories: inputs_sql.UNSEEN_CATEGORIES,
    inputs.one_hot_planned_restaurants: inputs_sql.PLANNED_ONE_HOT,
    inputs.prepare_model_inputs: inputs_sql.MODEL_INPUTS,
    segments.standardize_top_features: segments_sql.STANDARD_SCORES,
    streams.stream_csv_ingest: streams_sql.LINES_PER_FILE,
    streams.stream_category_profile: streams_sql.CURRENT_PROFILES,
    streams.stream_forecast_errors: streams_sql.DAILY_ERRORS,
}

# Jobs that switch strategy when a table is too large to broadcast or process in a single task.
SIZE_SENSITIVE_JOBS = [
    ingest.load_restaurant_csv,
    ingest.infer_csv_schema,
    distributions.feature_quartiles_approx,
    distributions.feature_histograms,
    distributions.revenue_box_summaries,
    distributions.city_revenue_outliers,
    categories.category_revenue_profile,
    categories.actual_revenue_report,
    categories.brand_type_cross,
    categories.steady_high_revenue_cities,
    correlations.single_feature_fits,
    forecasts.forecast_residual_histogram,
    forecasts.actual_vs_forecast_grid,
    forecasts.forecast_rollup_by_category,
    forecasts.forecast_top_combinations,
    inputs.category_indexes,
    inputs.one_hot_planned_restaurants,
    inputs.prepare_model_inputs,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(REFERENCE_QUERIES)
def test_matches_sql_on_sample_tables(spark, job):
    data_dir = get_test_data_dir("sf0.01")
    assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir)


@parametrize_jobs(REFERENCE_QUERIES)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), REFERENCE_QUERIES[job], odd_dir)


@parametrize_jobs(REFERENCE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_QUERIES[job], empty_dir)


@parametrize_jobs(SIZE_SENSITIVE_JOBS)
def test_matches_sql_with_large_table_strategies(cramped_spark, odd_dir, job):
    assert_matches_sql(job(cramped_spark, odd_dir), REFERENCE_QUERIES[job], odd_dir)

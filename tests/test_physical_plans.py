"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re

import pytest

from tests.support import executed_plan
from tillcast.operators import staging
from tillcast.operators.quantiles import group_quartiles
from tillcast.plans import (
    categories,
    correlations,
    distributions,
    forecasts,
    inputs,
    openings,
    quality,
)
from tillcast.schema import DATA_COLUMNS, MEASURES


@pytest.fixture(scope="module")
def plan_of(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    return lambda job: executed_plan(job(session, odd_dir))


def get_scanned_columns(plan):
    """Return the sorted column names read by the plan, listing each column once per scan that reads it."""
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    return sorted(name for schema in schemas for name in re.findall(r"(\w+):", schema))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (distributions.revenue_moments, ["revenue"]),
        (categories.brand_type_pivot, ["revenue", "brand", "service_type"]),
        (openings.revenue_by_opening_year, ["revenue", "open_date"]),
        (forecasts.forecast_residual_stats, ["model_name", "revenue", "prediction"]),
        (quality.data_quality_report, DATA_COLUMNS),
        (correlations.revenue_correlations, [*MEASURES, *["revenue"] * 4]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_unused_columns_are_pruned(plan_of, job, columns):
    assert get_scanned_columns(plan_of(job)) == sorted(columns)


def test_finite_value_filter_is_pushed_down(plan_of):
    assert "PushedFilters: [IsNotNull(revenue), GreaterThan(revenue" in plan_of(
        distributions.revenue_moments
    )


@pytest.mark.parametrize(
    "job",
    [
        openings.opening_date_features,
        inputs.random_train_test_split,
        inputs.prepare_model_inputs,
    ],
    ids=lambda job: job.__name__,
)
def test_row_level_transformations_do_not_shuffle(plan_of, job):
    assert "ShuffleQueryStage" not in plan_of(job)


def test_duplicate_detection_preaggregates_and_drops_measures_before_shuffle(plan_of):
    post_shuffle, pre_shuffle = plan_of(quality.duplicate_records).split(
        "Exchange hashpartitioning"
    )
    assert "partial_count" in pre_shuffle
    assert "x200" not in post_shuffle


def test_top_n_per_group_uses_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(correlations.top_features_per_city)
    )


def test_high_cardinality_group_quartiles_avoid_sort_based_aggregation(
    spark, monkeypatch
):
    plans, original_pin = [], staging.pin
    monkeypatch.setattr(
        staging, "pin", lambda df: plans.append(executed_plan(df)) or original_pin(df)
    )
    input_df = spark.range(5000).selectExpr(
        "nullif(string(id % 500), '0') AS name", "double(id) AS value"
    )
    quartiles_df = group_quartiles(input_df, "value", ["name"])
    plans.append(executed_plan(quartiles_df))
    assert quartiles_df.count() == 500 and "Range" in plans[0]
    assert not re.search("ObjectHashAggregate|SortAggregate", "".join(plans))

"""Tests for coefficients and feature importances. Test revenue depends on ``x1`` and the collinear ``x2``."""

import numpy as np
import pytest

from tests.support import (
    SMALL_MODEL_SUITE,
    compute_reference_metrics,
    read_json,
    run_sql,
    to_pandas,
)
from tillcast.learning.influence import validate_importance_sum
from tillcast.plans import influence
from tillcast.plans.correlations_sql import REVENUE_CORRELATIONS
from tillcast.plans.inputs_sql import MODEL_INPUTS
from tillcast.plans.predictions import holdout_experiment
from tillcast.schema import DIMENSIONS, MEASURES
from tillcast.sources.tables import create_local_dataframe

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"


@pytest.fixture(scope="module")
def weights(spark, learnable_dir):
    """Return each model's feature weights, ordered by slot and indexed by slot name."""
    trials = holdout_experiment(spark, learnable_dir).trials(SMALL_MODEL_SUITE)
    return {
        trial.name: to_pandas(trial.weights(), "slot")
        .reset_index()
        .set_index("slot_name")
        for trial in trials
    }


def sort_by_abs_weight(weight):
    return weight.sort_values(key=lambda values: -values.abs(), kind="stable")


def test_linear_coefficients_approximate_least_squares_fit(
    spark, learnable_dir, weights
):
    terms = to_pandas(
        influence.linear_coefficients(spark, learnable_dir, lineup=SMALL_MODEL_SUITE),
        "term",
    )
    train = run_sql(MODEL_INPUTS, learnable_dir).to_pandas().query("side == 'train'")
    features = np.stack(train.features)
    revenue = train.revenue.to_numpy()
    predictions = (
        features @ terms.coefficient[weights[LINEAR].index]
        + terms.coefficient["intercept"]
    )
    centred = features - features.mean(axis=0)
    ols_predictions = (
        centred @ np.linalg.lstsq(centred, revenue - revenue.mean())[0] + revenue.mean()
    )

    assert len(terms) == features.shape[1] + 1
    assert (
        compute_reference_metrics(revenue, predictions)[0]
        <= 1.05 * compute_reference_metrics(revenue, ols_predictions)[0]
    )
    assert terms.coefficient["x3"] == terms.coefficient["city=No revenue"] == 0
    assert list(terms.direction) == [
        "+" if value > 0 else "-" for value in terms.coefficient
    ]
    ranked = sort_by_abs_weight(terms.coefficient[list(MEASURES)])
    assert terms.x_rank.dropna().to_dict() == {
        name: rank for rank, name in enumerate(ranked.index, 1)
    }


def test_forest_ranks_true_revenue_driver_first(spark, learnable_dir, weights):
    top = to_pandas(
        influence.forest_slot_importances(
            spark, learnable_dir, lineup=SMALL_MODEL_SUITE
        ),
        "importance_rank",
    )
    expected = sort_by_abs_weight(weights[FOREST].weight).head(25)
    assert list(top.index) == list(range(1, 26))
    assert list(zip(top.slot_name, top.importance)) == list(expected.items())
    assert list(top.slot) == list(weights[FOREST].slot[expected.index])
    assert top.slot_name[1] in ("x1", "x2")
    assert set(top.slot_count) == {len(weights[FOREST])}


def test_revenue_drivers_aggregate_one_hot_importances(
    spark, learnable_dir, weights, tmp_path
):
    df = influence.explain_revenue_drivers(
        spark, learnable_dir, tmp_path, lineup=SMALL_MODEL_SUITE
    )
    drivers = to_pandas(df, "model", "driver_rank")
    expected = {
        LINEAR: sort_by_abs_weight(weights[LINEAR].weight[list(MEASURES)]).head(15)
    }
    for model in (FOREST, BOOSTED):
        slots = weights[model]
        names = slots.index.where(~slots.source.isin(DIMENSIONS), "categorical")
        expected[model] = sort_by_abs_weight(
            slots.weight.groupby(names, sort=False).sum()
        ).head(20)

    for model, top_weights in expected.items():
        assert list(drivers.feature[model]) == list(top_weights.index)
        np.testing.assert_allclose(drivers.weight[model], top_weights)
    assert list(drivers.direction.dropna()) == [
        "+" if value > 0 else "-" for value in expected[LINEAR]
    ]
    report = read_json(tmp_path / "model_inputs.json")
    assert report["importance_totals"] == pytest.approx({FOREST: 1, BOOSTED: 1})
    assert report["indicator_slots"] + report["date_slots"] + report[
        "measure_slots"
    ] == len(weights[LINEAR])


def test_group_shares_cover_every_slot(spark, learnable_dir, weights):
    df = influence.driver_group_shares(spark, learnable_dir, lineup=SMALL_MODEL_SUITE)
    shares = to_pandas(df, "model", "driver_group")
    for model in (FOREST, BOOSTED):
        model_shares = shares.loc[model]
        assert set(model_shares.index) == {*DIMENSIONS, "open_date", "x_features"}
        assert model_shares.slot_count.sum() == len(weights[model])
        assert (
            model_shares.slot_count["open_date"],
            model_shares.slot_count["x_features"],
        ) == (3, 200)
        assert model_shares.importance.sum() == pytest.approx(1)
        assert model_shares.importance["x_features"] > 0.5


def test_consensus_counts_top_n_appearances(spark, learnable_dir, weights):
    consensus = to_pandas(
        influence.consensus_revenue_drivers(
            spark, learnable_dir, lineup=SMALL_MODEL_SUITE
        ),
        "feature",
    )
    correlations = (
        run_sql(REVENUE_CORRELATIONS, learnable_dir).to_pandas().set_index("feature")
    )
    assert consensus.correlation_rank.to_dict() == correlations.feature_rank.to_dict()
    for column, model in {
        "forest_rank": FOREST,
        "boosted_rank": BOOSTED,
        "linear_rank": LINEAR,
    }.items():
        ranked_features = sort_by_abs_weight(
            weights[model].weight[list(MEASURES)]
        ).index
        assert list(consensus[column][ranked_features]) == list(range(1, 201))
    ranks = consensus[
        ["correlation_rank", "forest_rank", "boosted_rank", "linear_rank"]
    ]
    assert list(consensus.top_list_count) == list(
        (ranks <= [20, 20, 20, 15]).sum(axis=1)
    )
    assert consensus.top_list_count[["x1", "x2"]].max() == 4


def test_weights_are_zero_without_usable_rows(spark, unusable_dir):
    assert [
        row.weight
        for row in influence.explain_revenue_drivers(spark, unusable_dir).collect()
    ] == [0] * 55


def test_rejects_importances_that_do_not_sum_to_one(spark):
    with pytest.raises(ValueError, match="shares of 1"):
        validate_importance_sum(
            create_local_dataframe(spark, [(0.5,), (0.4,)], "weight double")
        )

"""Accuracy tests for the default models and hyperparameters on the supplied restaurant dataset."""

import numpy as np
import pytest

from tests.support import (
    compute_reference_metrics,
    read_pandas,
    run_sql,
    get_test_data_dir,
    to_pandas,
)
from tillcast.learning.recipes import LINEAR
from tillcast.plans import influence, predictions
from tillcast.plans.correlations_sql import REVENUE_CORRELATIONS
from tillcast.plans.inputs_sql import MODEL_INPUTS
from tillcast.schema import MEASURES
from tillcast.streaming.jobs import stream_score_planned

MIN_R2 = {
    "Linear Regression": 0.75,
    "Decision Tree": 0.35,
    "Random Forest": 0.65,
    "Gradient Boosted Trees": 0.5,
}


@pytest.fixture(scope="module")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def board(spark, data_dir):
    """Run the model comparison and return its leaderboard. The other jobs reuse the fitted models."""
    return to_pandas(predictions.compare_models(spark, data_dir), "model")


def fit_least_squares(features, revenue):
    """Fit an ordinary least squares model and return its prediction function."""
    feature_means = features.mean(axis=0)
    coefficients = np.linalg.lstsq(features - feature_means, revenue - revenue.mean())[
        0
    ]
    return lambda rows: (rows - feature_means) @ coefficients + revenue.mean()


def test_every_model_meets_minimum_r2(board):
    assert all(board.r2[model] >= min_r2 for model, min_r2 in MIN_R2.items()), board.r2


def test_linear_regression_converges(spark, data_dir, board):
    trial = predictions.holdout_experiment(spark, data_dir).trial(LINEAR)
    train_pdf = run_sql(MODEL_INPUTS, data_dir).to_pandas().query("side == 'train'")
    features = np.stack(train_pdf.features)
    revenue = train_pdf.revenue.to_numpy()
    predicted = (
        features @ to_pandas(trial.weights(), "slot").weight
        + trial.figures["intercept"]
    )
    assert (
        compute_reference_metrics(revenue, predicted)[0]
        <= 1.05
        * compute_reference_metrics(
            revenue, fit_least_squares(features, revenue)(features)
        )[0]
    )


def test_models_agree_on_top_features(spark, data_dir, board):
    correlations = (
        run_sql(REVENUE_CORRELATIONS, data_dir)
        .to_pandas()
        .set_index("feature")
        .correlation
    )
    importances_pdf = to_pandas(
        influence.forest_slot_importances(spark, data_dir), "importance_rank"
    )
    group_shares_pdf = to_pandas(
        influence.driver_group_shares(spark, data_dir), "driver_group", "model"
    )
    assert abs(correlations[importances_pdf.slot_name[1]]) > 0.5
    assert group_shares_pdf.importance["x_features"].min() > 0.5
    assert (
        influence.consensus_revenue_drivers(spark, data_dir)
        .where("top_list_count >= 3")
        .count()
        >= 3
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("job", "least"),
    [(predictions.score_planned_restaurants, 0.7), (stream_score_planned, 0.9)],
)
def test_planned_restaurant_predictions_correlate_with_ols_baseline(
    spark, data_dir, job, least
):
    train_data = read_pandas(data_dir)[["revenue", *MEASURES]].to_numpy()
    train_data = train_data[np.isfinite(train_data).all(axis=1)]
    scores = to_pandas(job(spark, data_dir), "plan_id").prediction.dropna()
    planned_pdf = (
        read_pandas(data_dir, "planned_restaurants")
        .set_index("plan_id")
        .loc[scores.index, list(MEASURES)]
    )
    assert (
        scores.corr(fit_least_squares(train_data[:, 1:], train_data[:, 0])(planned_pdf))
        >= least
    )

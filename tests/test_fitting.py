"""Verify the inputs passed to MLlib, and that a fit depends only on its training data and hyperparameters."""

import threading
import time

import pytest
from pyspark.ml import regression
from pyspark.ml.wrapper import JavaEstimator

from tests.odd_tables import make_restaurant
from tests.support import SMALL_MODEL_SUITE, collect_tuples, write_tables
from tillcast.learning import segments as clustering
from tillcast.learning.examples import Examples, room_to_fit
from tillcast.learning.recipes import WIDE_GRID
from tillcast.operators.splits import holdout_split
from tillcast.plans import predictions, segments
from tillcast.schema import RESTAURANT_ROLES
from tillcast.session import run_concurrently
from tillcast.sources.tables import read_restaurants, get_table_version

BOOSTING_PARAMS = {"stepSize": 0.1, "subsamplingRate": 0.8, "seed": 42}


@pytest.fixture
def fits(monkeypatch):
    """Record the class name and params of each regressor passed to MLlib, then abort the job before fitting."""
    fit_calls, original_fit = [], JavaEstimator._fit

    def record_fit(estimator, df):
        if not isinstance(estimator, regression.Regressor):
            return original_fit(estimator, df)
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        assert params.pop("labelCol") == "revenue"
        fit_calls.append((type(estimator).__name__, params))
        raise InterruptedError

    monkeypatch.setattr(JavaEstimator, "_fit", record_fit)
    return fit_calls


def test_all_models_use_default_hyperparameters(spark, odd_dir, fits):
    with pytest.raises(InterruptedError):
        predictions.compare_models(spark, odd_dir)
    assert dict(fits) == {
        "LinearRegression": {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.5},
        "DecisionTreeRegressor": {"maxDepth": 10, "seed": 42},
        "RandomForestRegressor": {
            "numTrees": 100,
            "maxDepth": 10,
            "subsamplingRate": 0.8,
            "seed": 42,
        },
        "GBTRegressor": {"maxIter": 100, "maxDepth": 8, **BOOSTING_PARAMS},
    }


def test_wide_grid_includes_smaller_ensemble():
    assert WIDE_GRID.tree_counts == (80, 100)


def test_small_fits_run_concurrently_and_large_fits_run_exclusively(spark):
    barrier = threading.Barrier(3, timeout=30)
    active_fits = []
    concurrency_counts = []

    def run_small_fit():
        with room_to_fit(spark, 1000):
            barrier.wait()

    def run_large_fit():
        with room_to_fit(spark, 10**12):
            active_fits.append(None)
            time.sleep(0.05)
            concurrency_counts.append(len(active_fits))
            active_fits.pop()

    run_concurrently(spark, [run_small_fit] * 3)
    run_concurrently(spark, [run_large_fit] * 3)
    assert concurrency_counts == [1, 1, 1]


def test_constant_feature_detection_uses_only_valid_training_rows(spark, tmp_path):
    rows = [make_restaurant(5 * i + 1, x1=float(i), x2=0.0) for i in range(300)]
    rows += [
        make_restaurant(9001, x3=2.0),
        make_restaurant(9002, x4=2.0, x5=None),
        make_restaurant(9005, x6=2.0),
    ]
    split = holdout_split(
        read_restaurants(spark, write_tables(tmp_path, {"restaurants": rows})),
        "record_id",
    )
    dataset = Examples(split, RESTAURANT_ROLES)
    feature_names = dict(
        collect_tuples(dataset.encoder.slots().select("slot", "slot_name"))
    )
    assert set(dataset.encoder.numbers) - {
        feature_names[slot] for slot in dataset.constant_slots()
    } == {"x1", "x2", "x3"}


def test_clustering_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(clustering, "_MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        segments.cluster_revenue_profile(spark, odd_dir)


def test_table_version_depends_only_on_file_listing(spark, tmp_path):
    versions = set()
    for content in ("not Parquet", "not Parquet either"):
        (tmp_path / "restaurants.parquet").write_text(content)
        versions |= {
            get_table_version(spark, tmp_path, "restaurants") for _ in range(2)
        }
    assert len(versions) == 2


def test_scoring_model_retrains_on_data_or_hyperparameter_change_unless_frozen(
    spark, tmp_path
):
    def add_restaurant(record_id, revenue):
        write_tables(
            tmp_path,
            {"restaurants": [make_restaurant(record_id, revenue=revenue, x1=revenue)]},
        )

    def score(depth, **options):
        gbt_spec = SMALL_MODEL_SUITE.boosted.with_settings(
            maxIter=1, maxDepth=depth, subsamplingRate=1.0
        )
        model_suite = SMALL_MODEL_SUITE._replace(boosted=gbt_spec)
        scored_df = predictions.score_planned_restaurants(
            spark, tmp_path, None, tmp_path / "models", model_suite, **options
        )
        return scored_df.first().prediction

    write_tables(
        tmp_path, {"planned_restaurants": [make_restaurant(0, plan_id=0, x1=9000.0)]}
    )
    add_restaurant(1, 10.0)
    assert [score(depth=0), score(depth=0, frozen=True)] == [10, 10]
    add_restaurant(2, 9000.0)
    assert [score(depth=0), score(depth=1), score(depth=1, frozen=True)] == [
        4505,
        9000,
        10,
    ]

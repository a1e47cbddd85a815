"""Tests for training, comparing, persisting and scoring with revenue models."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from tests import odd_tables
from tests.support import (
    SMALL_MODEL_SUITE,
    compute_reference_metrics,
    read_json,
    read_pandas,
    run_sql,
    to_pandas,
    collect_tuples,
    write_tables,
)
from tillcast.learning.encoding import Encoder
from tillcast.learning.models import FittedModel
from tillcast.plans import inputs, predictions
from tillcast.plans.inputs_sql import MODEL_INPUTS
from tillcast.plans.shared_sql import MEASURE_LIST, all_finite, parse_iso_date
from tillcast.schema import MEASURES, RESTAURANT_ROLES
from tillcast.session import MAX_SLOTS
from tillcast.sources.tables import read_restaurants

JOBS = {
    "Linear Regression": predictions.linear_predictions,
    "Decision Tree": predictions.tree_predictions,
    "Random Forest": predictions.forest_predictions,
    "Gradient Boosted Trees": predictions.boosted_predictions,
}

SCORABLE_PLANS = f"""
SELECT plan_id FROM planned_restaurants
WHERE {parse_iso_date("open_date")} IS NOT NULL AND {all_finite(f"[{MEASURE_LIST}]")} ORDER BY plan_id
"""


@pytest.fixture(scope="module")
def usable(learnable_dir):
    pdf = (
        run_sql(MODEL_INPUTS, learnable_dir)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    return SimpleNamespace(train=pdf[pdf.side == "train"], test=pdf[pdf.side == "test"])


@pytest.fixture(scope="module")
def board(spark, learnable_dir):
    return to_pandas(
        predictions.compare_models(spark, learnable_dir, lineup=SMALL_MODEL_SUITE),
        "model",
    )


@pytest.fixture(scope="module")
def held_out(spark, learnable_dir, board):
    return {
        name: to_pandas(
            job(spark, learnable_dir, lineup=SMALL_MODEL_SUITE), "record_id"
        )
        for name, job in JOBS.items()
    }


@pytest.mark.parametrize("model", JOBS)
def test_predictions_cover_usable_test_rows_and_meet_r2_threshold(
    usable, held_out, model
):
    pdf = held_out[model]
    assert pdf.revenue.equals(usable.test.revenue)
    np.testing.assert_array_equal(pdf.residual, pdf.revenue - pdf.prediction)
    assert compute_reference_metrics(pdf.revenue, pdf.prediction)[2] > 0.7
    assert pdf.prediction.groupby(usable.test.features.map(tuple)).nunique().max() == 1


def test_comparison_metrics_match_holdout_predictions(usable, held_out, board):
    assert set(board.index) == set(JOBS)
    for model, pdf in held_out.items():
        assert list(board.loc[model, ["rmse", "mae", "r2"]]) == pytest.approx(
            compute_reference_metrics(pdf.revenue, pdf.prediction)
        )
    assert set(zip(board.train_rows, board.test_rows)) == {
        (len(usable.train), len(usable.test))
    }
    assert list(board.index[board.is_best]) == [board.rmse.idxmin()]


def test_scorecard_formats_comparison_metrics(spark, learnable_dir, board):
    scorecard = to_pandas(
        predictions.model_scorecard_text(
            spark, learnable_dir, lineup=SMALL_MODEL_SUITE
        ),
        "model",
    )
    assert list(scorecard.rmse_text) == [f"${rmse:,.2f}" for rmse in board.rmse]
    assert list(scorecard.r2_text) == [f"{r2:.4f}" for r2 in board.r2]


def test_diagnostics_match_best_model_predictions(
    spark, learnable_dir, board, held_out, tmp_path
):
    best_model = board.rmse.idxmin()
    pdf = held_out[best_model]
    bins = to_pandas(
        predictions.best_model_diagnostics(
            spark, learnable_dir, tmp_path, lineup=SMALL_MODEL_SUITE
        ),
        "bin",
    )
    counts, edges = np.histogram(pdf.residual, 40)
    points = pdf[["revenue", "prediction"]].to_numpy()
    assert set(bins.model) == {best_model}
    np.testing.assert_allclose(
        bins[["bin_low", "bin_high", "row_count"]].T, [edges[:-1], edges[1:], counts]
    )
    np.testing.assert_allclose(
        bins[["test_rows", "mean_residual", "std_residual", "axis_min", "axis_max"]],
        [
            [
                len(pdf),
                pdf.residual.mean(),
                pdf.residual.std(),
                points.min(),
                points.max(),
            ]
        ]
        * 40,
    )

    cells, *_ = np.histogram2d(
        *points.T, bins=40, range=[(points.min(), points.max())] * 2
    )
    written_df = spark.read.parquet(str(tmp_path / "actual_vs_predicted"))
    for grid_df in (
        written_df,
        predictions.best_model_fit_grid(spark, learnable_dir, lineup=SMALL_MODEL_SUITE),
    ):
        assert sorted(collect_tuples(grid_df)) == [
            (*cell, count) for cell, count in np.ndenumerate(cells) if count
        ]


def test_training_is_independent_of_test_rows_and_file_layout(
    spark, held_out, tmp_path
):
    rows = odd_tables.restaurants(count=1500)
    altered = [
        row | {"revenue": -5e7} if row["record_id"] % 5 == 0 else row for row in rows
    ]
    altered += [
        odd_tables.make_restaurant(5 * 10**13 + 5 * i, city="Testville")
        for i in range(900)
    ]
    data_dir = write_tables(tmp_path, {"restaurants": altered[::-1]}, files=2)
    refitted = to_pandas(
        predictions.forest_predictions(spark, data_dir, lineup=SMALL_MODEL_SUITE),
        "record_id",
    )
    original = held_out["Random Forest"].prediction
    np.testing.assert_allclose(refitted.prediction[original.index], original)


def test_saved_model_reproduces_holdout_predictions(spark, learnable_dir, held_out):
    for trial in predictions.holdout_experiment(spark, learnable_dir).trials(
        SMALL_MODEL_SUITE
    ):
        scored = to_pandas(
            trial.model().score(read_restaurants(spark, learnable_dir), ["record_id"]),
            "record_id",
        )
        expected = held_out[trial.name].prediction
        assert scored.prediction[expected.index].equals(expected)


def test_model_is_retrained_only_when_table_changes(spark, tmp_path):
    def predict():
        df = predictions.tree_predictions(
            spark, str(tmp_path / "data"), tmp_path / "models"
        )
        return {row.prediction for row in df.collect()}, len(
            list(tmp_path.glob("models/**/figures.json"))
        )

    write_tables(
        tmp_path / "data",
        {
            "restaurants": [
                odd_tables.make_restaurant(key, revenue=10.0) for key in (1, 5)
            ]
        },
    )
    assert predict() == ({10.0}, 1)
    assert predict() == ({10.0}, 1)
    write_tables(
        tmp_path / "data",
        {"restaurants": [odd_tables.make_restaurant(2, revenue=30.0)]},
    )
    assert predict() == ({20.0}, 2)


def test_planned_restaurants_are_scored_with_saved_model(
    spark, learnable_dir, tmp_path, monkeypatch
):
    def score(run_name):
        df = predictions.score_planned_restaurants(
            spark,
            learnable_dir,
            tmp_path / run_name,
            tmp_path / "models",
            SMALL_MODEL_SUITE,
        )
        return to_pandas(df, "plan_id")

    planned = (
        read_pandas(learnable_dir, "planned_restaurants")
        .set_index("plan_id")
        .sort_index()
    )
    scored = score("first")
    assert scored.city.equals(planned.city)
    assert (
        list(scored.index[scored.is_scored])
        == run_sql(SCORABLE_PLANS, learnable_dir)["plan_id"].to_pylist()
    )
    assert scored.prediction.notna().equals(scored.is_scored)
    assert scored.prediction.corr(planned.x1) > 0.9
    assert spark.read.parquet(str(tmp_path / "first" / "predictions")).count() == len(
        planned
    )

    monkeypatch.delattr(FittedModel, "fit")
    assert score("second").equals(scored)


def test_no_usable_rows_yields_no_predictions(spark, unusable_dir):
    comparison_df = predictions.compare_models(spark, unusable_dir)
    assert sorted(collect_tuples(comparison_df)) == [
        (model, 0, 0, None, None, None, False) for model in sorted(JOBS)
    ]
    assert collect_tuples(predictions.boosted_predictions(spark, unusable_dir)) == []
    assert collect_tuples(predictions.best_model_diagnostics(spark, unusable_dir)) == []
    scored_df = predictions.score_planned_restaurants(spark, unusable_dir).select(
        "is_scored", "prediction"
    )
    assert set(collect_tuples(scored_df)) == {(False, None)}


@pytest.mark.parametrize(
    "revenues", [[70.0], [60.0, 80.0] * 4], ids=["one row", "equal inputs"]
)
def test_constant_features_yield_predictions_within_training_range(
    spark, tmp_path, revenues
):
    rows = [
        odd_tables.make_restaurant(5 * i + 1, revenue=revenue)
        for i, revenue in enumerate(revenues)
    ]
    data_dir = write_tables(
        tmp_path, {"restaurants": [*rows, odd_tables.make_restaurant(0, revenue=70.0)]}
    )
    comparison = to_pandas(
        predictions.compare_models(spark, data_dir, lineup=SMALL_MODEL_SUITE), "model"
    )
    assert (comparison.mae <= max(revenues) - 70).all(), comparison


def test_encoder_vectors_match_prepared_model_inputs(spark, odd_dir, tmp_path):
    restaurants_df = read_restaurants(spark, odd_dir)
    prepared = to_pandas(
        inputs.prepare_model_inputs(spark, odd_dir, tmp_path), "record_id"
    )
    encoder = Encoder.learn(
        restaurants_df.where("record_id % 5 <> 0"), RESTAURANT_ROLES
    )
    vectors_df = encoder.vectorize(encoder.usable_inputs(restaurants_df, ["record_id"]))
    arrays = to_pandas(
        vectors_df.withColumn("features", vector_to_array(vectors_df.features)),
        "record_id",
    )
    features = np.stack(prepared.features)
    np.testing.assert_array_equal(np.stack(arrays.features), features)

    source_pdf = read_pandas(odd_dir).set_index("record_id")
    slot_names = list(
        to_pandas(spark.read.parquet(str(tmp_path / "slots")), "slot").slot_name
    )
    assert slot_names[-203:] == ["days_open", "open_year", "open_month", *MEASURES]
    for name, slot_values in zip(slot_names[:-203], features.T[:-203], strict=True):
        dimension, _, category = name.partition("=")
        np.testing.assert_array_equal(
            slot_values, source_pdf[dimension][prepared.index] == category
        )

    counts = read_json(tmp_path / "row_counts.json")
    assert counts["given"]["total_rows"] == len(source_pdf)
    for split, usable_count in prepared.side.value_counts().items():
        assert (
            counts["given"][f"{split}_rows"] - counts["skipped"][f"{split}_rows"]
            == usable_count
        )


def test_exceeding_max_slots_raises_instead_of_truncating(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(MAX_SLOTS.key, 210)
    with pytest.raises(ValueError, match=MAX_SLOTS.key):
        predictions.tree_predictions(session, odd_dir)


def test_high_slot_count_only_warns_when_no_limit_is_set(
    spark, odd_dir, monkeypatch, caplog
):
    monkeypatch.setattr("tillcast.learning.encoding._SUSPECT_SLOTS", 210)
    restaurants_df = read_restaurants(spark, odd_dir)
    encoder = Encoder.learn(restaurants_df, RESTAURANT_ROLES)
    assert (
        len(encoder.vectorize(encoder.inputs(restaurants_df, [])).first().features)
        == encoder.slot_count
        > 210
    )
    assert f"{encoder.slot_count} slots" in caplog.text

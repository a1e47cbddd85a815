"""Tests for jobs that use saved models, checked against directly scoring manually built row variants."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from tests.support import (
    SMALL_MODEL_SUITE,
    compute_reference_metrics,
    read_json,
    run_sql,
    to_pandas,
    collect_tuples,
)
from tillcast.learning.examples import Examples
from tillcast.learning.models import FittedModel
from tillcast.operators.quality import is_usable
from tillcast.operators.splits import with_split
from tillcast.plans import influence, predictions
from tillcast.plans.inputs_sql import MODEL_INPUTS
from tillcast.plans.summary import final_model_summary
from tillcast.schema import MEASURES, RESTAURANT_ROLES
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants, read_table, create_local_dataframe


@pytest.fixture(scope="module")
def usable(spark, learnable_dir):
    return read_restaurants(spark, learnable_dir).where(is_usable(RESTAURANT_ROLES))


@pytest.fixture(scope="module")
def train(learnable_dir):
    return (
        run_sql(MODEL_INPUTS, learnable_dir)
        .to_pandas()
        .query("side == 'train'")
        .set_index("record_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def board(spark, learnable_dir):
    return to_pandas(
        predictions.compare_models(spark, learnable_dir, lineup=SMALL_MODEL_SUITE),
        "model",
    )


def test_recommended_format_has_highest_predicted_revenue(
    spark, learnable_dir, usable, tmp_path
):
    # With a small feature subset per split, some brands affect the forest's predictions while others remain tied.
    forest = SMALL_MODEL_SUITE.forest.with_settings(
        numTrees=20, featureSubsetStrategy="log2"
    )
    options = {
        "model_dir": tmp_path,
        "lineup": SMALL_MODEL_SUITE._replace(boosted=forest),
    }
    recommendations_df = predictions.recommend_planned_formats(
        spark, learnable_dir, **options
    )
    recommendations = {row.plan_id: row for row in recommendations_df.collect()}
    baseline_df = predictions.score_planned_restaurants(spark, learnable_dir, **options)
    assert sorted(row[:4] for row in recommendations.values()) == sorted(
        collect_tuples(baseline_df)
    )

    planned_df = read_table(spark, learnable_dir, "planned_restaurants")
    formats = sorted(
        set(collect_tuples(usable.select("brand", "service_type").dropna()))
    )
    planned_formats = {
        plan_id: tuple(pair)
        for plan_id, *pair in collect_tuples(
            planned_df.select("plan_id", "brand", "service_type")
        )
    }
    candidates = {
        plan_id: list(dict.fromkeys([pair, *formats]))
        for plan_id, pair in planned_formats.items()
    }
    rows = [(plan_id, *pair) for plan_id, pairs in candidates.items() for pair in pairs]
    variants_df = create_local_dataframe(
        spark, rows, "plan_id long, brand string, service_type string"
    )
    (model_path,) = tmp_path.glob("*/scoring-*/*")
    model = FittedModel.load(Folder(spark, str(model_path)))
    scored_df = model.score(
        variants_df.join(planned_df.drop("brand", "service_type"), "plan_id"),
        variants_df.columns,
    )
    expected = {row[:3]: row.prediction for row in scored_df.collect()}

    for plan_id, row in recommendations.items():
        if not row.is_scored:
            assert row[4:] == (0, None, None, None, None)
            continue
        scores = [expected[(plan_id, *pair)] for pair in candidates[plan_id]]
        best_format = candidates[plan_id][np.argmax(scores)]
        assert row[4:] == (
            len(scores),
            *best_format,
            max(scores),
            max(scores) - scores[0],
        )
    assert {row.gain and row.gain > 0 for row in recommendations.values()} == {
        None,
        0,
        True,
    }


def test_cross_validation_returns_out_of_fold_predictions(
    spark, learnable_dir, usable, train, board, tmp_path
):
    df = predictions.cross_validate_best_model(
        spark, learnable_dir, tmp_path, lineup=SMALL_MODEL_SUITE
    )
    pdf = to_pandas(df, "record_id")
    assert pdf.revenue.equals(train.revenue) and set(pdf.model) == {board.rmse.idxmin()}
    assert (
        pdf.fold.value_counts()[list(range(5))] - len(pdf) / 5
    ).abs().max() <= 2 * np.sqrt(len(pdf)) + 2
    np.testing.assert_array_equal(pdf.residual, pdf.revenue - pdf.prediction)

    (best_spec,) = (
        spec for spec in SMALL_MODEL_SUITE if spec.name == board.rmse.idxmin()
    )
    in_fold = expr(f"record_id IN {tuple(pdf.index[pdf.fold == 3].tolist())}")
    model = FittedModel.fit(
        best_spec,
        Examples(
            with_split(usable.where("record_id % 5 <> 0"), in_fold), RESTAURANT_ROLES
        ),
    )
    expected = to_pandas(
        model.score(usable.where(in_fold), ["record_id"]), "record_id"
    ).prediction
    np.testing.assert_allclose(pdf.prediction[expected.index], expected)

    fold_rmses = [
        compute_reference_metrics(fold.revenue, fold.prediction)[0]
        for _, fold in pdf.groupby("fold")
    ]
    report = read_json(tmp_path / "cross_validation.json")
    assert list(report["fold_rmse"].values()) == pytest.approx(fold_rmses)
    assert [report["avg_rmse"], report["test_rmse"]] == pytest.approx(
        [np.mean(fold_rmses), board.rmse.min()]
    )


def test_response_curves_vary_one_feature_across_its_deciles(
    spark, learnable_dir, usable, train
):
    curves_df = influence.driver_response_curves(
        spark, learnable_dir, lineup=SMALL_MODEL_SUITE
    )
    curves = to_pandas(curves_df, "driver_rank", "decile")
    forest = predictions.holdout_experiment(spark, learnable_dir).trial(
        SMALL_MODEL_SUITE.forest
    )
    importances = to_pandas(forest.weights(), "slot_name").weight[list(MEASURES)]
    assert list(curves.feature[:, 1]) == list(
        (-importances).sort_values(kind="stable").index[:20]
    )
    sorted_values = np.sort(np.stack(train.features)[:, -len(MEASURES) :], axis=0)
    for (_, decile), row in curves.iterrows():
        assert (
            row.feature_value
            == sorted_values[
                -(-decile * len(train) // 10) - 1, MEASURES.index(row.feature)
            ]
        )

    def summarize_predictions(df):
        return forest.model().score(df, []).agg(F.count("*"), avg("prediction")).first()

    test_df = usable.where("record_id % 5 = 0")
    count, baseline_mean = summarize_predictions(test_df)
    for row in (curves.loc[1, 1], curves.loc[2, 9]):
        _, mean = summarize_predictions(
            test_df.withColumn(row.feature, lit(row.feature_value))
        )
        assert [row.test_rows, row.avg_prediction, row.effect] == pytest.approx(
            [count, mean, mean - baseline_mean]
        )


def test_no_usable_rows_yields_empty_or_null_results(spark, unusable_dir):
    assert (
        collect_tuples(predictions.cross_validate_best_model(spark, unusable_dir)) == []
    )
    assert collect_tuples(influence.driver_response_curves(spark, unusable_dir)) == []
    recommendations_df = predictions.recommend_planned_formats(
        spark, unusable_dir
    ).drop("plan_id", "city")
    assert set(collect_tuples(recommendations_df)) == {
        (False, None, 0, None, None, None, None)
    }
    summary_df = final_model_summary(spark, unusable_dir).select(
        "test_rows", "rmse_text", "is_best"
    )
    assert collect_tuples(summary_df) == [(0, None, False)] * 5

"""Train revenue models, compare them on a holdout set, and score planned restaurants.

Restaurants whose ``record_id`` is divisible by 5 form the holdout set. Fitted models and their test predictions are
cached in ``model_dir`` and reused by later jobs as long as the table's files and the model's settings are unchanged.
Without a ``model_dir``, the cache is scoped to the current Spark application.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tillcast.learning.experiments import (
    Experiment,
    Trial,
    select_best_trial,
    compare_trials,
)
from tillcast.learning.models import FittedModel, load_or_fit_model
from tillcast.learning.recipes import DEFAULT_MODEL_SUITE, Lineup, make_cache_key
from tillcast.learning.scenarios import find_best_alternatives
from tillcast.operators.evaluation import (
    error_metrics,
    actual_vs_predicted_grid,
    residual_histogram,
    residual_stats,
    format_scorecard,
    with_residuals,
)
from tillcast.operators.lookups import join_lookup
from tillcast.operators.quality import is_usable
from tillcast.operators.splits import holdout_split
from tillcast.plans.categories import FORMAT_COLUMNS
from tillcast.schema import RESTAURANT_ROLES
from tillcast.sources.folders import Folder
from tillcast.sources.tables import (
    get_cache_folder,
    read_restaurants,
    read_table,
    create_local_dataframe,
)


def holdout_experiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> Experiment:
    """Return the holdout experiment on the restaurants table, shared by all modelling jobs."""
    split_df = holdout_split(read_restaurants(spark, data_dir), "record_id")
    return Experiment(
        split_df, get_cache_folder(spark, data_dir, model_dir) / "holdout"
    )


def _holdout_residuals(trial: Trial) -> DataFrame:
    return with_residuals(
        trial.predictions().select("record_id", "revenue", "prediction"), "revenue"
    )


def linear_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Predict holdout revenue with the baseline elastic-net linear model."""
    return _holdout_residuals(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.linear)
    )


def tree_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Predict holdout revenue with a single decision tree."""
    return _holdout_residuals(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.tree)
    )


def forest_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Predict holdout revenue with a random forest."""
    return _holdout_residuals(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.forest)
    )


def boosted_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Predict holdout revenue with gradient-boosted trees."""
    return _holdout_residuals(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.boosted)
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Fit the four models on the same split, return their holdout RMSE, MAE and R2, and flag the best."""
    return compare_trials(
        holdout_experiment(spark, data_dir, model_dir).trials(lineup)
    ).drop("mean_residual")


def model_scorecard_text(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Format the comparison of the four models as report text with dollar amounts."""
    return format_scorecard(
        compare_trials(holdout_experiment(spark, data_dir, model_dir).trials(lineup)),
        "model",
    )


def _select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the best trial, or the first if none has metrics, since all predictions are then empty."""
    return select_best_trial(trials) or trials[0]


def write_diagnostics(trials: Sequence[Trial], output: Folder) -> DataFrame:
    """Write ``residuals`` and ``actual_vs_predicted`` for the best trial, and return ``residuals``."""
    best_trial = _select_best_trial(trials)
    predictions = best_trial.predictions()

    def build_residuals() -> DataFrame:
        stats = residual_stats(predictions, "revenue").withColumnRenamed(
            "row_count", "test_rows"
        )
        histogram = residual_histogram(predictions, "revenue").withColumn(
            "model", lit(best_trial.name)
        )
        return join_lookup(histogram, stats, keys=[])

    builders = {
        "residuals": build_residuals,
        "actual_vs_predicted": lambda: actual_vs_predicted_grid(predictions, "revenue"),
    }
    return output.write_tables(builders)["residuals"]


def best_model_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Return a 40-bin histogram of the best model's holdout residuals, with their mean and spread.

    Also writes the model's actual vs. predicted revenue grid.
    """
    trials = holdout_experiment(spark, data_dir, model_dir).trials(lineup)
    return write_diagnostics(
        trials, Folder.for_job(spark, "best_model_diagnostics", output_dir)
    )


def best_model_fit_grid(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Count holdout restaurants on a 40 by 40 grid of actual vs. predicted revenue for the best model."""
    trials = holdout_experiment(spark, data_dir, model_dir).trials(lineup)
    return actual_vs_predicted_grid(_select_best_trial(trials).predictions(), "revenue")


def cross_validate_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate the best model on the training set and return its out-of-fold predictions.

    Reports the per-fold RMSE, its average and the model's holdout RMSE. The result is empty if no best model can be
    selected because there are no usable training or test rows.
    """
    experiment = holdout_experiment(spark, data_dir, model_dir)
    trials = experiment.trials(lineup)
    if (best_trial := select_best_trial(trials)) is None:
        schema = "record_id bigint, model string, fold int, revenue double, prediction double, residual double"
        return create_local_dataframe(spark, [], schema)

    predictions = experiment.out_of_fold(lineup[trials.index(best_trial)], folds)
    fold_rmse = dict(
        sorted(
            error_metrics(predictions, "revenue", ["fold"])
            .select("fold", "rmse")
            .collect()
        )
    )
    avg_rmse = fmean(fold_rmse.values()) if fold_rmse else None
    metrics = {
        "model": best_trial.name,
        "fold_rmse": fold_rmse,
        "avg_rmse": avg_rmse,
        "test_rmse": best_trial.figures["rmse"],
    }
    Folder.for_job(spark, "cross_validate_best_model", output_dir).report(
        "cross_validation", metrics
    )
    model_col = lit(best_trial.name).alias("model")
    residual_col = expr("revenue - prediction AS residual")
    return predictions.select(
        "record_id", model_col, "fold", "revenue", "prediction", residual_col
    )


def _get_scoring_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    lineup: Lineup,
    frozen: bool,
) -> FittedModel:
    if frozen and not model_dir:
        raise ValueError("A frozen model needs a model_dir to be kept in.")
    if frozen:
        folder = Folder(spark, str(model_dir)) / "frozen_scoring_model"
    else:
        folder = get_cache_folder(spark, data_dir, model_dir) / make_cache_key(
            "scoring", lineup.boosted.identity()
        )
    return load_or_fit_model(
        read_restaurants(spark, data_dir), lineup.boosted, RESTAURANT_ROLES, folder
    )


def score_planned_restaurants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    frozen: bool = False,
) -> DataFrame:
    """Predict revenue for planned restaurants with gradient-boosted trees fitted on all existing restaurants.

    The model is saved and reloaded for scoring. It is refitted when the restaurants or its settings change, unless
    ``frozen`` is set, which reuses the first model so that scores are comparable across runs. The result is written
    to ``predictions``. Plans with an invalid date or missing measures are included but not scored.
    """
    model = _get_scoring_model(spark, data_dir, model_dir, lineup, frozen)
    predictions = model.score(
        read_table(spark, data_dir, "planned_restaurants"), keep=["plan_id", "city"]
    )
    return Folder.for_job(spark, "score_planned_restaurants", output_dir).write_table(
        "predictions", predictions
    )


def recommend_planned_formats(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    frozen: bool = False,
) -> DataFrame:
    """Find the brand and service type with the highest predicted revenue per site, and the gain over the plan.

    Uses the ``score_planned_restaurants`` model to score the planned pair and every non-null pair among the usable
    restaurants. A plan that cannot be scored has no candidates.
    """
    model = _get_scoring_model(spark, data_dir, model_dir, lineup, frozen)
    formats = (
        read_restaurants(spark, data_dir)
        .filter(is_usable(RESTAURANT_ROLES))
        .select(*FORMAT_COLUMNS)
        .dropna()
    )
    planned_df = read_table(spark, data_dir, "planned_restaurants")
    is_scored = col("candidate_count").isNotNull()
    return planned_df.join(
        find_best_alternatives(model, planned_df, "plan_id", formats), "plan_id", "left"
    ).select(
        "plan_id",
        "city",
        is_scored.alias("is_scored"),
        "prediction",
        coalesce("candidate_count", lit(0)).alias("candidate_count"),
        *(
            when(is_scored, coalesce(f"best_{name}", name)).alias(f"best_{name}")
            for name in FORMAT_COLUMNS
        ),
        "best_prediction",
        expr("best_prediction - prediction AS gain"),
    )

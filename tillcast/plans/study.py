"""End-to-end study pipeline, from raw CSV exports to the final model summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillcast.learning.experiments import (
    Experiment,
    Trial,
    TuningResult,
    compare_trials,
)
from tillcast.learning.recipes import DEPTH_GRID, DEFAULT_MODEL_SUITE, Lineup, Search
from tillcast.operators.correlation import top_features_from_ranking
from tillcast.operators.evaluation import prediction_rollups, format_scorecard
from tillcast.operators.lookups import join_lookup
from tillcast.operators.profiles import best_combination, build_category_rankings
from tillcast.operators.quality import build_quality_report, find_invalid_rows
from tillcast.operators.splits import random_split, count_split_rows
from tillcast.plans.exploration import write_exploration
from tillcast.plans.influence import coefficients, leading_factors, slot_importances
from tillcast.plans.ingest import import_restaurants, restore_exports
from tillcast.plans.predictions import write_diagnostics
from tillcast.plans.segments import NUM_SEGMENT_FEATURES, write_segments
from tillcast.schema import DIMENSIONS, RESTAURANT_ROLES
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder


def run_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    search: Search = DEPTH_GRID,
    by_header: bool = True,
) -> DataFrame:
    """Load the CSV files under ``input_dir``, run exploration, segmentation and modelling, and return the summary.

    The files are read with ``import_restaurants``. All models share one random 80/20 split, which depends only on
    the files and the seed. Writes the following under ``output_dir``:

    - ``data``: the restaurants table (usable as input to any other job), the quarantined lines and the load report
    - ``quality``, ``exploration`` and ``segments``: descriptive analysis of the data
    - ``models``: each fitted model with its test predictions
    - ``findings``: errors, feature importances, coefficients, and predicted and actual revenue by category
    - ``summary`` and ``scorecard``: one row per model, as numeric metrics and as formatted text
    """
    output = Folder(spark, str(output_dir))
    restaurants = random_split(
        import_restaurants(spark, input_dir, (output / "data").path, by_header),
        "record_id",
    )

    experiment = Experiment(restaurants, output / "models")
    trials, tuning, _ = run_concurrently(
        spark,
        [
            lambda: experiment.trials(lineup),
            lambda: experiment.tune(search),
            lambda: _write_descriptive_analysis(restaurants, output),
        ],
    )
    _write_findings(restaurants, trials, tuning, output / "findings")

    comparison = compare_trials(trials, beside=[tuning.winner])
    builders = {
        "summary": lambda: _build_summary(comparison, restaurants),
        "scorecard": lambda: format_scorecard(comparison, "model"),
    }
    return output.write_tables(builders)["summary"]


def revenue_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
    search: Search = DEPTH_GRID,
) -> DataFrame:
    """Run the full study on the archived exports and return model metrics and the highest-revenue combination."""
    output = Folder.for_job(spark, "revenue_study", output_dir)
    return run_study(
        spark,
        restore_exports(data_dir, output),
        output.path,
        lineup,
        search,
        by_header=False,
    )


def _write_descriptive_analysis(restaurants: DataFrame, output: Folder) -> None:
    (output / "quality").write_tables(
        {
            "findings": lambda: build_quality_report(
                restaurants.drop("record_id", "side")
            ),
            "unusable_records": lambda: find_invalid_rows(
                restaurants, RESTAURANT_ROLES, ["record_id", "side"]
            ),
            "split_sizes": lambda: count_split_rows(restaurants),
        }
    )
    ranking = write_exploration(restaurants, output / "exploration")[
        "revenue_correlations"
    ]
    write_segments(
        restaurants,
        top_features_from_ranking(ranking, NUM_SEGMENT_FEATURES),
        output / "segments",
    )


def _write_findings(
    restaurants: DataFrame,
    trials: Sequence[Trial],
    tuning: TuningResult,
    output: Folder,
) -> None:
    linear, _, forest, boosted = trials
    write_diagnostics(trials, output)
    output.write_tables(
        {
            "leading_factors": lambda: leading_factors(
                [forest, boosted], linear, output
            ),
            "slot_importances": lambda: slot_importances(forest),
            "coefficients": lambda: coefficients(linear),
            "tuning": tuning.summary,
            "fold_errors": lambda: tuning.fold_errors,
            "predicted_revenue": lambda: prediction_rollups(
                tuning.winner.predictions(), "revenue", DIMENSIONS
            ),
            "actual_revenue": lambda: build_category_rankings(
                restaurants, "revenue", DIMENSIONS
            ),
        }
    )


def _build_summary(comparison: DataFrame, restaurants: DataFrame) -> DataFrame:
    model_metrics = comparison.select(
        "model",
        "rmse",
        "mae",
        "r2",
        "is_best",
        lit(restaurants.count()).cast("bigint").alias("loaded_rows"),
        (col("train_rows") + col("test_rows")).alias("usable_rows"),
        "test_rows",
    )
    best_df = best_combination(restaurants, "revenue", DIMENSIONS).drop("row_count")
    return join_lookup(
        model_metrics,
        best_df.toDF(*(f"best_{name}" for name in best_df.columns)),
        keys=[],
    )

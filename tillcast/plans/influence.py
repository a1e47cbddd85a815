"""Revenue driver analysis using the models trained and persisted by ``tillcast.plans.predictions``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillcast.functions.dates import DATE_FEATURES
from tillcast.learning import influence
from tillcast.learning.experiments import Trial
from tillcast.learning.recipes import DEFAULT_MODEL_SUITE, Lineup
from tillcast.learning.scenarios import mean_responses
from tillcast.operators.correlation import top_features_from_ranking, rank_features
from tillcast.operators.quality import is_usable
from tillcast.operators.quantiles import order_statistics
from tillcast.operators.reshape import unpivot_columns, union_all
from tillcast.operators.splits import holdout_split, get_train_test
from tillcast.operators.staging import pin
from tillcast.plans.correlations import LISTED
from tillcast.plans.predictions import holdout_experiment
from tillcast.schema import DIMENSIONS, MEASURES, RESTAURANT_ROLES
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants, create_local_dataframe

# Top-N limits for individual feature vector slots, named features and coefficients.
TOP_SLOTS = 25
TOP_FEATURES = 20
TOP_COEFFICIENTS = 15

_CURVE_SCHEMA = (
    "driver_rank int, feature string, decile int, feature_value double, test_rows bigint, avg_prediction double,"
    " effect double"
)


def slot_importances(trial: Trial) -> DataFrame:
    """Return a tree model's most important feature vector slots."""
    weights = trial.weights()
    return influence.top_features(weights, TOP_SLOTS, "importance_rank").select(
        "importance_rank",
        "slot",
        "slot_name",
        col("weight").alias("importance"),
        lit(weights.count()).alias("slot_count"),
    )


def coefficients(trial: Trial) -> DataFrame:
    """Return a linear model's intercept and coefficients."""
    return influence.coefficient_table(trial.weights(), trial.figures["intercept"])


def leading_factors(
    tree_trials: Sequence[Trial], linear: Trial, output: Folder
) -> DataFrame:
    """Return each tree model's most important features and the linear model's largest coefficients.

    Validates each model's importance sum, and reports the sums, the slot counts and the intercept.
    """
    importances = {trial.name: trial.weights() for trial in tree_trials}
    linear_weights = linear.weights()
    output.report(
        "model_inputs",
        {
            "indicator_slots": linear_weights.filter(
                col("source").isin(*DIMENSIONS)
            ).count(),
            "date_slots": len(DATE_FEATURES),
            "measure_slots": len(MEASURES),
            "importance_totals": {
                name: influence.validate_importance_sum(weights)
                for name, weights in importances.items()
            },
            "linear_intercept": linear.figures["intercept"],
        },
    )
    drivers_by_model = {
        name: influence.top_features(
            influence.aggregate_indicator_importances(weights, DIMENSIONS),
            TOP_FEATURES,
            "driver_rank",
        )
        for name, weights in importances.items()
    }
    drivers_by_model[linear.name] = (
        influence.rank_measures(linear_weights, "driver_rank")
        .filter(col("driver_rank") <= TOP_COEFFICIENTS)
        .withColumn("direction", influence.direction("weight"))
    )
    return union_all(
        drivers.withColumn("model", lit(name))
        for name, drivers in drivers_by_model.items()
    ).select(
        "model", "driver_rank", col("slot_name").alias("feature"), "weight", "direction"
    )


def explain_revenue_drivers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Return the top revenue drivers for the random forest, gradient-boosted trees and linear model."""
    experiment = holdout_experiment(spark, data_dir, model_dir)
    forest, boosted, linear = experiment.trials(
        [lineup.forest, lineup.boosted, lineup.linear]
    )
    return leading_factors(
        [forest, boosted],
        linear,
        Folder.for_job(spark, "explain_revenue_drivers", output_dir),
    )


def forest_slot_importances(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Return the random forest's top 25 slots by importance, without aggregating one-hot encoded categories."""
    return slot_importances(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.forest)
    )


def linear_coefficients(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Return the linear model's intercept and all its coefficients by name, in dollars per unit."""
    return coefficients(
        holdout_experiment(spark, data_dir, model_dir).trial(lineup.linear)
    )


def driver_group_shares(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Aggregate each tree ensemble's importances by group: anonymous measures, city, brand, service type and age."""
    trials = holdout_experiment(spark, data_dir, model_dir).trials(
        [lineup.forest, lineup.boosted]
    )
    group_importances = union_all(
        influence.importance_by_source(trial.weights(), RESTAURANT_ROLES).select(
            lit(trial.name).alias("model"), "*"
        )
        for trial in trials
    )
    return group_importances.withColumnRenamed("source", "driver_group")


def consensus_revenue_drivers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Rank every measure by correlation and by each of three models, and count the top-N lists it appears in."""
    model_specs = {
        "forest": lineup.forest,
        "boosted": lineup.boosted,
        "linear": lineup.linear,
    }
    trials = holdout_experiment(spark, data_dir, model_dir).trials(
        list(model_specs.values())
    )
    correlations = rank_features(read_restaurants(spark, data_dir), "revenue", MEASURES)
    rankings = [correlations.selectExpr("feature", "feature_rank AS correlation_rank")]
    for method, trial in zip(model_specs, trials):
        ranking = influence.rank_measures(trial.weights(), f"{method}_rank")
        rankings.append(ranking.selectExpr("slot_name AS feature", f"{method}_rank"))

    rank_limits = {
        "correlation": LISTED,
        "forest": TOP_FEATURES,
        "boosted": TOP_FEATURES,
        "linear": TOP_COEFFICIENTS,
    }
    top_list_count = sum(
        (col(f"{method}_rank") <= limit).cast("int")
        for method, limit in rank_limits.items()
    )
    return reduce(lambda left, right: left.join(right, "feature"), rankings).withColumn(
        "top_list_count", top_list_count
    )


def driver_response_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    lineup: Lineup = DEFAULT_MODEL_SUITE,
) -> DataFrame:
    """Compute partial dependence curves, in dollars, for the random forest's 20 most important measures.

    One measure at a time is set to each of its nine training-set deciles across all test rows. ``effect`` is the
    resulting mean prediction minus the baseline mean prediction for the unmodified rows.
    """
    forest = holdout_experiment(spark, data_dir, model_dir).trial(lineup.forest)
    if forest.figures["rmse"] is None:
        return create_local_dataframe(spark, [], _CURVE_SCHEMA)
    ranking = influence.rank_measures(
        forest.weights(), "feature_rank"
    ).withColumnRenamed("slot_name", "feature")
    top_features = top_features_from_ranking(ranking, TOP_FEATURES)

    train_df, test_df = get_train_test(
        holdout_split(read_restaurants(spark, data_dir), "record_id")
    )
    unpivoted_df = unpivot_columns(
        pin(train_df.filter(is_usable(RESTAURANT_ROLES)).select(*top_features)),
        top_features,
    )
    decile_indexes = {
        f"decile_{n}": expr(f"({n} * value_count + 9) DIV 10 - 1") for n in range(1, 10)
    }
    grid_points = [
        (row.position + 1, top_features[row.position], decile, row[name])
        for row in sorted(
            order_statistics(
                unpivoted_df, "value", ["position"], decile_indexes
            ).collect()
        )
        for decile, name in enumerate(decile_indexes, 1)
    ]
    row_count, baseline, means = mean_responses(
        forest.model(), test_df, [(name, value) for _, name, _, value in grid_points]
    )
    rows = (
        (
            rank,
            name,
            decile,
            value,
            row_count,
            means[name, value],
            means[name, value] - baseline,
        )
        for rank, name, decile, value in grid_points
    )
    return create_local_dataframe(spark, rows, _CURVE_SCHEMA)

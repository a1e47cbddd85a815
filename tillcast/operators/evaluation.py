"""Model-agnostic regression evaluation. Inputs need a label column and a ``prediction`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillcast.functions.money import (
    format_dollars,
    to_cents,
    to_dollars,
    mean_amount,
    format_ratio,
)
from tillcast.functions.numbers import is_finite, sample_std, is_non_constant
from tillcast.operators.binning import density_grid, histogram
from tillcast.operators.correlation import unpivot_with_label
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import descending_order, rank_rows, top_n_per_group
from tillcast.operators.reshape import with_column_names, unpivot_dimensions
from tillcast.operators.staging import stage


def with_residuals(predictions: DataFrame, label_col: str) -> DataFrame:
    """Keep rows with a finite label and prediction, and add ``residual`` (label minus prediction)."""
    valid_df = predictions.filter(is_finite(label_col) & is_finite("prediction"))
    return valid_df.withColumn("residual", col(label_col) - col("prediction"))


def error_metrics(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, RMSE, MAE, R2 (null for a constant label) and mean residual per group, in one pass."""
    mse = avg(col("residual") * col("residual"))
    return (
        with_residuals(predictions, label_col)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            sqrt(mse).alias("rmse"),
            avg(F.abs("residual")).alias("mae"),
            when(
                is_non_constant(label_col), 1 - try_divide(mse, var_pop(label_col))
            ).alias("r2"),
            avg("residual").alias("mean_residual"),
        )
    )


def build_leaderboard(
    predictions: DataFrame, label_col: str, model_col: str
) -> DataFrame:
    """Compute each model's metrics on its own rows and rank by ascending RMSE, breaking ties by name."""
    ranked = rank_rows(
        error_metrics(predictions, label_col, [model_col]),
        ["rmse", model_col],
        [],
        "model_rank",
    )
    return ranked.withColumn("is_best", col("model_rank") == 1)


def format_scorecard(leaderboard: DataFrame, model_col: str) -> DataFrame:
    """Format leaderboard metrics as strings for a report, with errors in dollars."""
    return leaderboard.select(
        model_col,
        format_dollars("rmse").alias("rmse_text"),
        format_dollars("mae").alias("mae_text"),
        format_dollars("mean_residual").alias("bias_text"),
        format_ratio("r2").alias("r2_text"),
        "is_best",
    )


def residual_stats(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's residual mean and standard deviation, and the combined range of labels and predictions."""
    return (
        with_residuals(predictions, label_col)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            avg("residual").alias("mean_residual"),
            sample_std("residual").alias("std_residual"),
            F.min(least(label_col, "prediction")).alias("axis_min"),
            F.max(greatest(label_col, "prediction")).alias("axis_max"),
        )
    )


def residual_histogram(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build an equal-width histogram of residuals per group."""
    return histogram(
        with_residuals(predictions, label_col), "residual", group_cols
    ).drop("min_value", "max_value")


def actual_vs_predicted_grid(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a density grid of actual vs. predicted values per group. Perfect predictions lie on the diagonal."""
    grid = density_grid(
        predictions, label_col, "prediction", group_cols, shared_scale=True
    )
    return grid.select(
        *group_cols,
        col("x_bin").alias("actual_bin"),
        col("y_bin").alias("predicted_bin"),
        "row_count",
    )


def _aggregate_predictions(
    predictions: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    return predictions.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        mean_amount("prediction").alias("avg_predicted"),
        mean_amount(label_col).alias("avg_actual"),
        to_dollars(avg(F.abs(to_cents(label_col) - to_cents("prediction")))).alias(
            "avg_error"
        ),
    )


def prediction_rollups(
    predictions: DataFrame,
    label_col: str,
    dimensions: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Average the prediction, label and absolute error per category, and rank by prediction within each dimension."""
    unpivoted = unpivot_dimensions(
        with_residuals(predictions, label_col),
        dimensions,
        [*group_cols, label_col, "prediction"],
    )
    averages = _aggregate_predictions(
        unpivoted, label_col, [*group_cols, "dimension", "category"]
    )
    return rank_rows(
        averages,
        descending_order("avg_predicted", "category"),
        [*group_cols, "dimension"],
        "predicted_rank",
    )


def top_predicted_combinations(
    predictions: DataFrame,
    label_col: str,
    dimensions: Sequence[str],
    group_cols: Sequence[str] = (),
    top_n: int = 10,
) -> DataFrame:
    """Return the top combinations by average prediction, with their rank by average label among all combinations."""
    averages = _aggregate_predictions(
        with_residuals(predictions, label_col), label_col, [*group_cols, *dimensions]
    ).drop("avg_error")
    ranked = rank_rows(
        averages, descending_order("avg_actual", *dimensions), group_cols, "actual_rank"
    )
    return top_n_per_group(
        ranked,
        top_n,
        descending_order("avg_predicted", *dimensions),
        group_cols,
        "predicted_rank",
    ).select(
        *group_cols,
        "predicted_rank",
        *dimensions,
        "row_count",
        "avg_predicted",
        "avg_actual",
        "actual_rank",
    )


def fit_univariate_regressions(
    train_df: DataFrame, test_df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Fit a least-squares regression of the label on each feature separately and evaluate it on the test set."""
    coefficients = stage(
        unpivot_with_label(train_df, label_col, features)
        .groupBy("position")
        .agg(
            count("*").alias("train_rows"),
            when(
                is_non_constant("value"),
                try_divide(covar_pop(label_col, "value"), var_pop("value")),
            ).alias("slope"),
            avg("value").alias("_mean_value"),
            avg(label_col).alias("_mean_label"),
        )
        .withColumn("intercept", expr("_mean_label - slope * _mean_value"))
    )
    # Use a placeholder prediction for features that could not be fitted, so that their test rows are still counted.
    prediction = expr("coalesce(_mean_label + slope * (value - _mean_value), 0)")
    joined = join_lookup(
        unpivot_with_label(test_df, label_col, features),
        coefficients,
        ["position"],
        "left",
    )
    metrics = error_metrics(
        joined.withColumn("prediction", prediction), label_col, ["position"]
    )
    return (
        with_column_names(coefficients.frame, features, "feature")
        .join(broadcast(metrics), "position", "left")
        .select(
            "feature",
            "train_rows",
            col("row_count").alias("test_rows"),
            "slope",
            "intercept",
            *(
                when(col("slope").isNotNull(), col(name)).alias(name)
                for name in ("rmse", "mae", "r2")
            ),
        )
        .fillna({"train_rows": 0, "test_rows": 0})
    )

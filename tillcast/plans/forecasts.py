"""Evaluation of logged forecasts against actual revenue.

Only rows with a finite revenue and prediction are evaluated. Forecasts are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillcast.operators import evaluation
from tillcast.schema import DIMENSIONS
from tillcast.sources.tables import read_table

_MODEL_KEYS = ("model_name",)


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revenue_forecasts")


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecasting models by RMSE, include their MAE and R2, and flag the best model."""
    return evaluation.build_leaderboard(
        _read_forecasts(spark, data_dir), "revenue", "model_name"
    ).drop("mean_residual")


def forecast_scorecard_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the leaderboard as text with dollar amounts for reporting."""
    leaderboard = evaluation.build_leaderboard(
        _read_forecasts(spark, data_dir), "revenue", "model_name"
    )
    return evaluation.format_scorecard(leaderboard, "model_name")


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast from the model with the lowest RMSE, with its residual and absolute error."""
    forecasts = _read_forecasts(spark, data_dir)
    metrics = evaluation.error_metrics(forecasts, "revenue", _MODEL_KEYS)
    best_model_df = metrics.orderBy("rmse", "model_name").limit(1).select("model_name")
    return (
        evaluation.with_residuals(forecasts, "revenue")
        .join(broadcast(best_model_df), "model_name", "left_semi")
        .select("forecast_id", "model_name", "revenue", "prediction", "residual")
        .withColumn("abs_error", F.abs("residual"))
    )


def forecast_residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's residual mean and standard deviation, and the axis range for an actual vs. predicted plot."""
    return evaluation.residual_stats(
        _read_forecasts(spark, data_dir), "revenue", _MODEL_KEYS
    )


def forecast_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each model's residuals with 40 equal-width bins."""
    return evaluation.residual_histogram(
        _read_forecasts(spark, data_dir), "revenue", _MODEL_KEYS
    )


def actual_vs_forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts on a 40 by 40 grid of actual and predicted revenue."""
    return evaluation.actual_vs_predicted_grid(
        _read_forecasts(spark, data_dir), "revenue", _MODEL_KEYS
    )


def forecast_rollup_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's average forecast with actual revenue by city, brand and service type."""
    return evaluation.prediction_rollups(
        _read_forecasts(spark, data_dir), "revenue", DIMENSIONS, _MODEL_KEYS
    )


def forecast_top_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten city, brand and service type combinations by mean forecast, with their actuals."""
    return evaluation.top_predicted_combinations(
        _read_forecasts(spark, data_dir), "revenue", DIMENSIONS, _MODEL_KEYS
    )

"""Opening date features and the relationship between restaurant age and revenue.

Dates must be valid calendar dates in strict ``yyyy-MM-dd`` format; any other value is treated as missing.
"""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.binning import density_grid
from tillcast.operators.summaries import mean_by, with_date_features
from tillcast.sources.tables import read_restaurants


def _read_with_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_date_features(
        read_restaurants(spark, data_dir).select("record_id", "revenue", "open_date")
    )


def opening_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's opening date, year and month, and its age in days at the end of 2022."""
    return _read_with_date_features(spark, data_dir).selectExpr(
        "record_id", "open_date AS opened_on", "open_year", "open_month", "days_open"
    )


def revenue_by_opening_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean revenue by opening year, with a null group for restaurants that have no valid date."""
    return mean_by(_read_with_date_features(spark, data_dir), ["open_year"], "revenue")


def age_grid(date_features_df: DataFrame) -> DataFrame:
    """Build a density grid of revenue against age from a DataFrame that already has date features."""
    rename_map = {
        "x_bin": "days_bin",
        "y_bin": "revenue_bin",
        "x_mean": "avg_days_open",
        "y_mean": "avg_revenue",
    }
    return density_grid(date_features_df, "days_open", "revenue").withColumnsRenamed(
        rename_map
    )


def revenue_by_age_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants on a 40 by 40 grid of age and revenue."""
    return age_grid(_read_with_date_features(spark, data_dir))

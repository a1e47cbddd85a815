"""Distributions of revenue and the measures. All statistics use finite values only."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.dates import DATE_FEATURES
from tillcast.operators.binning import histogram
from tillcast.operators.quantiles import (
    approx_quartiles,
    box_summaries,
    column_quartiles,
    group_quartiles,
    find_outliers,
)
from tillcast.operators.reshape import column_names, unpivot_columns, unpivot_dimensions
from tillcast.operators.summaries import describe_columns, moments, with_date_features
from tillcast.schema import DIMENSIONS, MEASURES
from tillcast.sources.tables import read_restaurants


def revenue_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the count, mean, stddev, min, max, skewness and kurtosis of revenue."""
    return moments(read_restaurants(spark, data_dir), "revenue")


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, stddev, min and max of revenue, each measure and each date feature."""
    restaurants = with_date_features(read_restaurants(spark, data_dir))
    return describe_columns(restaurants, ["revenue", *MEASURES, *DATE_FEATURES])


def revenue_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quartiles in one pass, with a relative rank error of 0.0001."""
    return approx_quartiles(read_restaurants(spark, data_dir), "revenue")


def category_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue quartiles for each city, brand and service type, accurate to within one rank."""
    long_df = unpivot_dimensions(
        read_restaurants(spark, data_dir), DIMENSIONS, ["revenue"]
    )
    return group_quartiles(long_df, "revenue", ["dimension", "category"])


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's count, min, max and quartiles (observed values, accurate to within one rank)."""
    return column_quartiles(read_restaurants(spark, data_dir), MEASURES)


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a revenue histogram with 40 equal-width bins."""
    return histogram(read_restaurants(spark, data_dir), "revenue").drop(
        "min_value", "max_value"
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 40 equal-width bins for each measure."""
    long_df = unpivot_columns(read_restaurants(spark, data_dir), MEASURES)
    return histogram(long_df, "value", ["position"]).select(
        column_names(MEASURES).alias("feature"),
        "bin",
        "min_value",
        "max_value",
        "row_count",
    )


def revenue_box_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of revenue, overall and per category."""
    return box_summaries(read_restaurants(spark, data_dir), "revenue", DIMENSIONS)


def city_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants whose revenue is an outlier within their city."""
    restaurants = read_restaurants(spark, data_dir).select(
        "record_id", "city", "revenue"
    )
    return find_outliers(restaurants.dropna(subset="city"), "revenue", ["city"])

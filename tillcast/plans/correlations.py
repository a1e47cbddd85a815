"""Correlations of the anonymous measures with revenue and with each other."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.correlation import (
    rank_features,
    scatter_grids,
    top_features,
    top_features_per_group,
)
from tillcast.operators.evaluation import fit_univariate_regressions
from tillcast.operators.matrices import (
    complete_case_correlation_matrix,
    pairwise_correlation_matrix,
)
from tillcast.operators.splits import holdout_split, get_train_test
from tillcast.schema import MEASURES
from tillcast.sources.tables import read_restaurants

# Number of top correlated measures in the per-city rankings, correlation matrix and scatter grids, respectively.
LISTED, IN_MATRIX, CHARTED = 20, 15, 6


def revenue_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all measures by absolute correlation with revenue in one pass."""
    return rank_features(read_restaurants(spark, data_dir), "revenue", MEASURES)


def top_feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of revenue and its 15 most correlated measures, for use in a heatmap."""
    restaurants = read_restaurants(spark, data_dir)
    return pairwise_correlation_matrix(
        restaurants,
        ["revenue", *top_features(restaurants, "revenue", MEASURES, IN_MATRIX)],
    )


def full_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the complete-case correlation matrix of revenue and all measures to identify redundant measures."""
    return complete_case_correlation_matrix(
        read_restaurants(spark, data_dir), ["revenue", *MEASURES]
    )


def top_feature_scatter_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40 by 40 histograms of revenue against each of its six most correlated measures."""
    restaurants = read_restaurants(spark, data_dir)
    return scatter_grids(
        restaurants, "revenue", top_features(restaurants, "revenue", MEASURES, CHARTED)
    )


def top_features_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 measures most correlated with revenue in each city."""
    restaurants = read_restaurants(spark, data_dir).filter("city IS NOT NULL")
    return top_features_per_group(restaurants, "revenue", MEASURES, ["city"], LISTED)


def single_feature_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate a univariate linear regression of revenue on each measure as a baseline."""
    train_df, test_df = get_train_test(
        holdout_split(read_restaurants(spark, data_dir), "record_id")
    )
    return fit_univariate_regressions(train_df, test_df, "revenue", MEASURES)

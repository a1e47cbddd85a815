"""Revenue analysis by city, brand and service type, to guide the location and format of new restaurants.

Categories are matched exactly, so ``Dine_In`` and ``dine_in`` are distinct. Amounts are rounded half up to cents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.numbers import is_finite
from tillcast.operators.profiles import (
    amount_profile,
    pivot_averages,
    best_combination_per_group,
    build_category_rankings,
    ranked_category_profiles,
    rank_combinations,
)
from tillcast.operators.ranking import count_dominating_rows
from tillcast.schema import DIMENSIONS, SERVICE_TYPES
from tillcast.sources.tables import read_restaurants

FORMAT_COLUMNS = ("brand", "service_type")


def category_revenue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and revenue mean, stddev, min, max and rank for each city, brand and service type."""
    return ranked_category_profiles(
        read_restaurants(spark, data_dir), "revenue", DIMENSIONS
    )


def actual_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities, brands and service types by average revenue, and list the top ten combinations."""
    return build_category_rankings(
        read_restaurants(spark, data_dir), "revenue", DIMENSIONS
    )


def brand_type_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all combinations of brand and service type by average revenue."""
    return rank_combinations(
        read_restaurants(spark, data_dir), "revenue", FORMAT_COLUMNS
    )


def pivot_revenue_by_format(restaurants: DataFrame) -> DataFrame:
    """Pivot average revenue to one row per brand and one column per known service type, plus ``other_types``."""
    return pivot_averages(
        restaurants,
        "revenue",
        *FORMAT_COLUMNS,
        categories=SERVICE_TYPES,
        other="other_types"
    )


def brand_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pivot table of average revenue by brand and service type."""
    return pivot_revenue_by_format(read_restaurants(spark, data_dir))


def best_format_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top brand and service type combination by average revenue, along with the city average."""
    return best_combination_per_group(
        read_restaurants(spark, data_dir), "revenue", "city", FORMAT_COLUMNS
    )


def steady_high_revenue_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities that Pareto-dominate each city on high average revenue and low standard deviation.

    Non-dominated cities form the Pareto frontier of the trade-off between return and risk. Cities with fewer than
    two finite revenue values are excluded.
    """
    restaurants = read_restaurants(spark, data_dir).filter(
        is_finite("revenue") & col("city").isNotNull()
    )
    city_stats = (
        amount_profile(restaurants, "revenue", ["city"])
        .filter("row_count > 1")
        .select(
            "city", col("row_count").alias("value_count"), "avg_revenue", "std_revenue"
        )
    )
    dominance_counts = count_dominating_rows(
        city_stats, higher="avg_revenue", lower="std_revenue"
    )
    return dominance_counts.withColumn("is_unbeaten", col("beaten_by") == 0)

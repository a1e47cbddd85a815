"""Exploratory data analysis, written as small summary tables for use with any charting tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.dates import DATE_FEATURES
from tillcast.operators.binning import histogram
from tillcast.operators.correlation import (
    top_features_from_ranking,
    rank_features,
    scatter_grids,
)
from tillcast.operators.matrices import pairwise_correlation_matrix
from tillcast.operators.profiles import ranked_category_profiles, rank_combinations
from tillcast.operators.quantiles import box_summaries, approx_quartile_exprs
from tillcast.operators.reshape import unpivot_dimensions, union_all
from tillcast.operators.staging import limit_partitions
from tillcast.operators.summaries import (
    describe_columns,
    mean_by,
    moments,
    with_date_features,
)
from tillcast.plans.categories import FORMAT_COLUMNS, pivot_revenue_by_format
from tillcast.plans.correlations import CHARTED, IN_MATRIX, LISTED
from tillcast.plans.openings import age_grid
from tillcast.schema import DIMENSIONS, MEASURES
from tillcast.sources.folders import Folder
from tillcast.sources.tables import read_restaurants


def write_exploration(restaurants: DataFrame, output: Folder) -> dict[str, DataFrame]:
    """Write the exploration tables for a restaurants DataFrame and return them keyed by name."""
    date_features_df = with_date_features(
        restaurants.select("revenue", *DIMENSIONS, "open_date")
    )
    tables = output.write_tables(
        {
            "revenue_correlations": lambda: rank_features(
                restaurants, "revenue", MEASURES
            ),
            "box_summaries": lambda: box_summaries(
                date_features_df, "revenue", DIMENSIONS
            ),
            "revenue_summary": lambda: moments(
                limit_partitions(date_features_df),
                "revenue",
                *approx_quartile_exprs("revenue")
            ),
            "revenue_histogram": lambda: histogram(date_features_df, "revenue"),
            "category_profiles": lambda: ranked_category_profiles(
                date_features_df, "revenue", DIMENSIONS
            ),
            "date_feature_summary": lambda: describe_columns(
                date_features_df, DATE_FEATURES
            ),
            "revenue_by_opening_year": lambda: mean_by(
                date_features_df, ["open_year"], "revenue"
            ),
            "age_grid": lambda: age_grid(date_features_df),
            "brand_type_cross": lambda: rank_combinations(
                date_features_df, "revenue", FORMAT_COLUMNS
            ),
            "brand_type_pivot": lambda: pivot_revenue_by_format(date_features_df),
        }
    )
    top_features = top_features_from_ranking(tables["revenue_correlations"], IN_MATRIX)
    return tables | output.write_tables(
        {
            "top_feature_matrix": lambda: pairwise_correlation_matrix(
                restaurants, ["revenue", *top_features]
            ),
            "top_feature_grids": lambda: scatter_grids(
                restaurants, "revenue", top_features[:CHARTED]
            ),
        }
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration tables and return summary metrics by section and item.

    The metrics cover revenue's mean, standard deviation and range, its mean per category and opening year, and its
    20 strongest correlations.
    """
    restaurants = read_restaurants(spark, data_dir)
    tables = write_exploration(
        restaurants, Folder.for_job(spark, "exploration_report", output_dir)
    )

    revenue_stats = tables["revenue_summary"].selectExpr(
        "'revenue' AS section",
        "value_count AS row_count",
        "stack(4, 'mean', avg_revenue, 'std', std_revenue, 'min', min_revenue, 'max', max_revenue)"
        " AS (item, figure)",
    )
    date_features_df = with_date_features(
        restaurants.select("revenue", *DIMENSIONS, "open_date")
    )
    unpivoted_df = unpivot_dimensions(
        date_features_df.withColumn("open_year", col("open_year").cast("string")),
        [*DIMENSIONS, "open_year"],
        ["revenue"],
    )
    category_means = mean_by(unpivoted_df, ["dimension", "category"], "revenue").toDF(
        "section", "item", "row_count", "figure"
    )
    correlations = (
        tables["revenue_correlations"]
        .filter(col("feature_rank") <= LISTED)
        .selectExpr(
            "'correlation' AS section",
            "feature AS item",
            "pair_count AS row_count",
            "correlation AS figure",
        )
    )
    return union_all([category_means, revenue_stats, correlations])

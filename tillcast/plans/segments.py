"""Cluster restaurants into segments using the 20 measures most correlated with revenue.

A restaurant is included if all 20 are finite, even if its revenue is missing. The feature selection is cached
like a fitted model, so only the first of these jobs has to rank all measures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tillcast.learning.recipes import make_cache_key
from tillcast.learning.segments import (
    Clusters,
    PrincipalComponents,
    Scaler,
    cluster_feature_z_scores,
)
from tillcast.operators.binning import with_grid_cells
from tillcast.operators.correlation import top_features
from tillcast.schema import MEASURES, RESTAURANT_ROLES
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder
from tillcast.sources.tables import get_cache_folder, read_restaurants

NUM_SEGMENT_FEATURES = 20


def _get_top_measures(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> list[str]:
    def write_ranking(attempt_folder: Folder) -> None:
        features = top_features(
            read_restaurants(spark, data_dir), "revenue", MEASURES, NUM_SEGMENT_FEATURES
        )
        attempt_folder.write_json("ranking", {"features": features})

    cache_folder = get_cache_folder(spark, data_dir, model_dir) / make_cache_key(
        "top measures", NUM_SEGMENT_FEATURES
    )
    return cache_folder.build_once(write_ranking).read_json("ranking")["features"]


def _read_with_scaler(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[DataFrame, Scaler]:
    restaurants = read_restaurants(spark, data_dir)
    return restaurants, Scaler.fit(
        restaurants, _get_top_measures(spark, data_dir, model_dir)
    )


def standardize_top_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Standardize the top 20 measures as z-scores ``z1`` to ``z20``, most correlated first."""
    restaurants, scaler = _read_with_scaler(spark, data_dir, model_dir)
    z_scores = (
        z_score.alias(f"z{rank}") for rank, z_score in enumerate(scaler.scores(), 1)
    )
    return scaler.complete_rows(restaurants).select("record_id", *z_scores)


def principal_components(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the first two principal components of the top 20 measures and their explained variance ratios."""
    restaurants, scaler = _read_with_scaler(spark, data_dir, model_dir)
    return PrincipalComponents.fit(scaler.with_points(restaurants), scaler).table(
        spark, scaler.features
    )


def cluster_revenue_profile(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the size, revenue and centroid of each of the three clusters, lowest revenue first."""
    restaurants, scaler = _read_with_scaler(spark, data_dir, model_dir)
    points = scaler.pinned_points(restaurants, RESTAURANT_ROLES)
    clusters = Clusters.fit(points, "revenue")
    profile = clusters.profile(clusters.assign(points), "revenue")
    cluster_col, count_col, *stat_cols = profile.columns
    return profile.select(
        cluster_col,
        count_col,
        lit(scaler.rows).cast("bigint").alias("total_rows"),
        *stat_cols,
    )


def cluster_feature_contrast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each cluster's deviation from the overall mean of every measure as a z-score."""
    restaurants, scaler = _read_with_scaler(spark, data_dir, model_dir)
    clusters = Clusters.fit(
        scaler.pinned_points(restaurants, RESTAURANT_ROLES), "revenue"
    )
    return cluster_feature_z_scores(
        clusters.assign(scaler.with_points(restaurants)), MEASURES
    )


def _build_segment_grid(members: DataFrame) -> DataFrame:
    """Count each segment's restaurants on a shared grid of the two principal components."""
    return (
        with_grid_cells(members, "pc1", "pc2")
        .groupBy(
            "cluster_id", col("x_bin").alias("pc1_bin"), col("y_bin").alias("pc2_bin")
        )
        .agg(
            count("*").alias("row_count"),
            avg("pc1").alias("avg_pc1"),
            avg("pc2").alias("avg_pc2"),
        )
    )


def _fit_segments(
    restaurants: DataFrame, scaler: Scaler
) -> tuple[DataFrame, Clusters, PrincipalComponents]:
    points = scaler.pinned_points(restaurants, RESTAURANT_ROLES)
    clusters, components = run_concurrently(
        points.sparkSession,
        [
            lambda: Clusters.fit(points, "revenue"),
            lambda: PrincipalComponents.fit(points, scaler),
        ],
    )
    return (
        components.project(clusters.assign(points)).drop("point"),
        clusters,
        components,
    )


def write_segments(
    restaurants: DataFrame, features: Sequence[str], output: Folder
) -> dict[str, DataFrame]:
    """Segment the given restaurants, then write and return ``members``, ``profile``, ``components`` and ``map``."""
    scaler = Scaler.fit(restaurants, features)
    members, clusters, components = _fit_segments(restaurants, scaler)
    members = output.write_table("members", members)
    output.report(
        "segmentation",
        {
            "features": scaler.features,
            "kept_rows": scaler.rows,
            "left_out_rows": restaurants.count() - scaler.rows,
            "explained_variance": components.explained_variance,
        },
    )
    return {"members": members} | output.write_tables(
        {
            "profile": lambda: clusters.profile(members, "revenue"),
            "components": lambda: components.table(output.spark, scaler.features),
            "map": lambda: _build_segment_grid(members),
        }
    )


def segment_restaurants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each restaurant's segment and 2D PCA coordinates, and write the segment tables."""
    features = _get_top_measures(spark, data_dir, model_dir)
    output = Folder.for_job(spark, "segment_restaurants", output_dir)
    return write_segments(read_restaurants(spark, data_dir), features, output)[
        "members"
    ]


def segment_map_grid(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count each segment's restaurants on a 40 by 40 PCA grid to show how well the segments are separated."""
    members, _, _ = _fit_segments(*_read_with_scaler(spark, data_dir, model_dir))
    return _build_segment_grid(members)

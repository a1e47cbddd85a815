"""Segmentation: feature standardisation, k-means clustering, and PCA for visualisation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tillcast.functions.numbers import all_finite, finite_or_null, columns_to_array
from tillcast.learning.examples import repartition_for_fit, room_to_fit
from tillcast.operators.profiles import amount_profile
from tillcast.operators.reshape import column_names, unpivot_columns
from tillcast.operators.staging import pin
from tillcast.operators.summaries import describe_columns, mean_by
from tillcast.schema import SEED, Roles
from tillcast.sources.tables import create_local_dataframe

# k-means runs until its centres converge. Reaching this iteration limit is an error.
_MOST_ITERATIONS = 10_000

# Increasing ``initSteps`` values to retry with while any cluster is empty.
_INIT_STEPS = (2, 5, 10)


@dataclass(frozen=True)
class Scaler:
    """Scales features to zero mean and unit sample standard deviation, using rows where all features are finite."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    deviations: tuple[float | None, ...]
    rows: int

    @classmethod
    def fit(cls, frame: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute each feature's mean and standard deviation in one pass."""
        stats = describe_columns(
            frame.filter(all_finite(columns_to_array(features))), features
        )
        stats_by_name = {row.column_name: row for row in stats.collect()}
        means = tuple(stats_by_name[name].mean_value for name in features)
        stddevs = tuple(stats_by_name[name].std_value for name in features)
        return cls(
            tuple(features), means, stddevs, stats_by_name[features[0]].value_count
        )

    def complete_rows(self, frame: DataFrame) -> DataFrame:
        """Return the rows whose features are all finite."""
        return frame.filter(all_finite(columns_to_array(self.features)))

    def scores(self) -> list[Column]:
        """Return a z-score expression for each feature, or 0 for a constant feature."""
        return [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def with_points(self, frame: DataFrame) -> DataFrame:
        """Filter to complete rows and add the standardised feature vector as ``point``."""
        return self.complete_rows(frame).withColumn(
            "point", array_to_vector(array(*self.scores()))
        )

    def pinned_points(self, frame: DataFrame, roles: Roles) -> DataFrame:
        """Materialize the key, label and ``point`` of the complete rows for fitting."""
        points = self.with_points(frame).select(roles.key, roles.label, "point")
        return pin(repartition_for_fit(points, roles.key, self.rows))


@dataclass(frozen=True)
class Clusters:
    """K-means clusters, numbered from 0 by ascending mean label so that cluster IDs are interpretable."""

    model: KMeansModel | None
    order: tuple[int, ...]

    @classmethod
    def fit(
        cls, points: DataFrame, label: str, count: int = 3, seed: int = SEED
    ) -> Clusters:
        """Fit ``count`` clusters to materialized points, or fewer only if there are too few distinct points."""
        if not (row_count := points.count()):
            return cls(None, ())
        k_means = KMeans(
            featuresCol="point",
            predictionCol="_cluster",
            k=count,
            seed=seed,
            maxIter=_MOST_ITERATIONS,
        )
        for init_steps in _INIT_STEPS:
            with room_to_fit(points.sparkSession, row_count):
                model = k_means.setInitSteps(init_steps).fit(points)
            if model.summary.numIter >= _MOST_ITERATIONS:
                raise RuntimeError(
                    f"The cluster centres have not settled in {_MOST_ITERATIONS} iterations."
                )
            means = mean_by(model.transform(points), ["_cluster"], label)
            sorted_clusters = means.orderBy(
                asc_nulls_last(f"avg_{label}"), "_cluster"
            ).take(count)
            if len(sorted_clusters) == count:
                break
        return cls(model, tuple(row["_cluster"] for row in sorted_clusters))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of each point's nearest centre."""
        if self.model is None:
            return points.withColumn("cluster_id", lit(None).cast("int"))
        cluster_id = (
            array_position(lit(list(self.order)), col("_cluster")).cast("int") - 1
        )
        return (
            self.model.transform(points)
            .withColumn("cluster_id", cluster_id)
            .drop("_cluster")
        )

    def profile(self, assigned: DataFrame, label: str) -> DataFrame:
        """Return each cluster's size, label statistics (mean, standard deviation, range) and ``centre``."""
        centres = self.model.clusterCenters() if self.model else []
        rows = [
            (cluster_id, centres[raw_id].tolist())
            for cluster_id, raw_id in enumerate(self.order)
        ]
        centres_df = create_local_dataframe(
            assigned.sparkSession, rows, "cluster_id int, centre array<double>"
        )
        return amount_profile(assigned, label, ["cluster_id"]).join(
            broadcast(centres_df), "cluster_id"
        )


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components, one per row of ``loadings``, each signed so that its largest loading is positive."""

    loadings: np.ndarray
    explained_variance: tuple[float | None, ...]

    @classmethod
    def fit(
        cls, points: DataFrame, scaler: Scaler, count: int = 2
    ) -> PrincipalComponents:
        """Fit PCA. If no feature varies, use the first ``count`` axes and leave the explained variance undefined."""
        if not any(scaler.deviations):
            return cls(np.eye(count, len(scaler.features)), (None,) * count)
        model = PCA(k=count, inputCol="point").fit(points)
        loadings = model.pc.toArray().T
        # Perfectly anticorrelated features have loadings of equal magnitude; round so that ties always pick the first.
        largest = loadings[np.arange(count), np.abs(loadings).round(9).argmax(axis=1)]
        return cls(
            loadings * np.sign(largest)[:, None],
            tuple(model.explainedVariance.toArray().tolist()),
        )

    def project(self, points: DataFrame) -> DataFrame:
        """Add each point's projected coordinates as ``pc1``, ``pc2`` and so on."""
        coordinates = {
            f"pc{component}": expr(
                " + ".join(
                    f"_scores[{index}] * {weight!r}D"
                    for index, weight in enumerate(row)
                )
            )
            for component, row in enumerate(self.loadings.tolist(), 1)
        }
        return (
            points.withColumn("_scores", vector_to_array(col("point")))
            .withColumns(coordinates)
            .drop("_scores")
        )

    def table(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return the loadings and explained variance, with one row per component and feature."""
        rows = (
            (component, feature, loading, variance_ratio)
            for component, (row, variance_ratio) in enumerate(
                zip(self.loadings, self.explained_variance), 1
            )
            for feature, loading in zip(features, row)
        )
        return create_local_dataframe(
            spark,
            rows,
            "component int, feature string, loading double, explained_variance double",
        )


def cluster_feature_z_scores(assigned: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the z-score of each cluster's feature means against the overall mean and standard deviation.

    Overall statistics are pooled from the per-cluster aggregates, so the input is scanned only once.
    """
    value = finite_or_null("value")
    cluster_stats = (
        unpivot_columns(assigned, features, ["cluster_id"])
        .groupBy("position", "cluster_id")
        .agg(
            F.count(value).alias("value_count"),
            avg(value).alias("cluster_mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    feature_window = Window.partitionBy("position")
    count = F.sum("value_count").over(feature_window)
    mean_diff = col("cluster_mean") - col("overall_mean")

    def weighted_sum(statistic: Column) -> Column:
        return F.sum(col("value_count") * statistic).over(feature_window)

    stddev = sqrt(
        try_divide(weighted_sum(col("variance") + mean_diff * mean_diff), count - 1)
    )
    has_variance = F.min("low").over(feature_window) < F.max("high").over(
        feature_window
    )
    return (
        cluster_stats.withColumn(
            "overall_mean", try_divide(weighted_sum(col("cluster_mean")), count)
        )
        .withColumn("overall_std", when(has_variance, stddev).when(count > 1, 0.0))
        .select(
            "cluster_id",
            column_names(features).alias("feature"),
            "value_count",
            "cluster_mean",
            "overall_mean",
            "overall_std",
            try_divide(mean_diff, "overall_std").alias("gap"),
        )
    )

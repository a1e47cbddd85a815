"""Tests for clustering and PCA, checked against NumPy using standardised values from the reference SQL."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tests.odd_tables import make_restaurant
from tests.support import (
    read_json,
    read_pandas,
    run_sql,
    get_test_data_dir,
    to_pandas,
    collect_tuples,
    write_tables,
)
from tillcast.plans import segments
from tillcast.plans.correlations_sql import REVENUE_CORRELATIONS
from tillcast.plans.segments_sql import STANDARD_SCORES
from tillcast.schema import MEASURES


@dataclass
class ClusteringCase:
    data_dir: str
    features: list[str]
    points: pd.DataFrame
    kept: pd.DataFrame

    def components(self):
        eigenvalues, eigenvectors = np.linalg.eigh(np.cov(self.points.T))
        loadings = eigenvectors.T[[-1, -2]]
        signs = np.sign([row[np.abs(row).round(9).argmax()] for row in loadings])
        return loadings * signs[:, None], eigenvalues[[-1, -2]] / eigenvalues.sum()

    def nearest(self, centroids):
        return np.linalg.norm(
            self.points.to_numpy()[:, None] - np.asarray(centroids), axis=2
        ).argmin(axis=1)


@pytest.fixture(scope="module", params=["odd", "supplied"])
def case(request, odd_dir):
    data_dir = odd_dir if request.param == "odd" else get_test_data_dir("sf0.01")
    ranked_features = (
        run_sql(REVENUE_CORRELATIONS, data_dir)
        .sort_by("feature_rank")["feature"]
        .to_pylist()
    )
    points = (
        run_sql(STANDARD_SCORES, data_dir)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    raw_values = (
        read_pandas(data_dir)
        .set_index("record_id")
        .loc[points.index, ["revenue", *MEASURES]]
    )
    return ClusteringCase(
        data_dir,
        ranked_features[:20],
        points,
        raw_values.where(np.isfinite(raw_values)),
    )


@pytest.fixture(scope="module")
def output_dir(case, tmp_path_factory):
    return tmp_path_factory.mktemp("segments")


@pytest.fixture(scope="module")
def members(spark, case, output_dir):
    return to_pandas(
        segments.segment_restaurants(spark, case.data_dir, output_dir), "record_id"
    )


def test_members_are_assigned_to_nearest_centroid(case, members):
    assert list(members.index) == list(case.points.index)
    centroids = case.points.groupby(members.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2]
    assert (case.nearest(centroids) == members.cluster_id).mean() >= 0.98
    assert case.kept.revenue.groupby(members.cluster_id).mean().is_monotonic_increasing


def test_members_are_projected_onto_principal_components(case, members):
    loadings, _ = case.components()
    np.testing.assert_allclose(
        members[["pc1", "pc2"]], case.points @ loadings.T, atol=1e-8
    )


def test_output_tables_account_for_all_rows(spark, case, members, output_dir):
    report = read_json(output_dir / "segmentation.json")
    assert report["features"] == case.features
    assert report["left_out_rows"] == len(read_pandas(case.data_dir)) - len(members)
    np.testing.assert_allclose(report["explained_variance"], case.components()[1])
    for name in ("profile", "map"):
        sizes_df = (
            spark.read.parquet(str(output_dir / name))
            .groupBy("cluster_id")
            .sum("row_count")
        )
        assert (
            dict(collect_tuples(sizes_df))
            == members.cluster_id.value_counts().to_dict()
        )


def test_segment_map_counts_members_per_bin(spark, case, members):
    coords = members[["pc1", "pc2"]]
    bins = np.floor(40 * (coords - coords.min()) / (coords.max() - coords.min())).clip(
        upper=39
    )
    grid = to_pandas(
        segments.segment_map_grid(spark, case.data_dir),
        "cluster_id",
        "pc1_bin",
        "pc2_bin",
    )
    assert (
        grid.row_count.to_dict()
        == members.groupby(["cluster_id", bins.pc1, bins.pc2]).size().to_dict()
    )


def test_components_are_the_leading_eigenvectors(spark, case):
    pdf = to_pandas(
        segments.principal_components(spark, case.data_dir), "component", "feature"
    )
    assert len(pdf) == 40
    for component, (loadings, variance_ratio) in enumerate(zip(*case.components()), 1):
        np.testing.assert_allclose(
            pdf.loading[component][case.features], loadings, atol=1e-8
        )
        np.testing.assert_allclose(pdf.explained_variance[component], variance_ratio)


def test_centroids_reproduce_revenue_profile(spark, case):
    profile = to_pandas(
        segments.cluster_revenue_profile(spark, case.data_dir), "cluster_id"
    )
    centroids = np.stack(profile.centre)
    cluster_ids = case.nearest(centroids)
    expected = case.kept.revenue.groupby(cluster_ids).agg(
        ["size", "mean", "std", "min", "max"]
    )
    actual = profile[
        ["row_count", "avg_revenue", "std_revenue", "min_revenue", "max_revenue"]
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=0.0051)
    assert profile.avg_revenue.is_monotonic_increasing
    assert set(profile.total_rows) == {len(case.points)}
    assert (
        np.linalg.norm(
            case.points.groupby(cluster_ids).mean() - centroids, axis=1
        ).max()
        < 0.1
    )


def test_feature_contrast_compares_cluster_means_with_overall_means(
    spark, case, members
):
    contrast = to_pandas(
        segments.cluster_feature_contrast(spark, case.data_dir), "cluster_id", "feature"
    )
    measures = case.kept[list(MEASURES)]
    stddev = measures.std().where(measures.min() < measures.max(), 0)
    assert len(contrast) == 3 * len(MEASURES)
    for cluster_id, group in measures.groupby(members.cluster_id):
        standardised_diff = (group.mean() - measures.mean()) / stddev.replace(0, np.nan)
        expected = pd.concat(
            [group.count(), group.mean(), measures.mean(), stddev, standardised_diff],
            axis=1,
        )
        np.testing.assert_allclose(
            contrast.loc[cluster_id].loc[expected.index], expected, rtol=1e-8, atol=1e-8
        )


@pytest.mark.parametrize("distinct_points", [0, 1, 3])
def test_few_distinct_points_form_one_cluster_each(spark, tmp_path, distinct_points):
    levels = [0.0] * 30 * bool(distinct_points) + [
        float(level) for level in range(1, distinct_points)
    ]
    rows = [
        make_restaurant(record_id, revenue=100 + level, x1=level)
        for record_id, level in enumerate(levels)
    ]
    members = to_pandas(
        segments.segment_restaurants(
            spark, write_tables(tmp_path, {"restaurants": rows})
        ),
        "record_id",
    )
    assert list(members.cluster_id) == levels

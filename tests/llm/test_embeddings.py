import math

import numpy as np
import pytest

from tests.llm.corpora import collect_sorted_by_id, min_reachable_nodes
from tillcast.llm.embeddings import group_by_cosine
from tillcast.llm.subspaces import Subspaces, range_join, within_squared_distance
from tillcast.sources.tables import create_local_dataframe


def make_vectors_at_cosine(rng, vectors, cosines):
    """Return a unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        unit_vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]
    )


def make_embeddings(spark, vectors, element_type="float"):
    return create_local_dataframe(
        spark, enumerate(vectors), f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


@pytest.mark.parametrize("dims, block_dims", [(64, 8), (64, 4), (10, 8), (3, 8)])
def test_pair_at_threshold_matches_in_at_least_one_subspace(dims, block_dims):
    rng = np.random.default_rng(0)
    subspaces = Subspaces.for_cosine(0.95, dims, block_dims, seed=1)
    left = rng.normal(size=(500, dims))
    blocks = zip(
        subspaces.points(left),
        subspaces.points(make_vectors_at_cosine(rng, left, np.full(500, 0.95))),
    )
    assert np.any(
        [within_squared_distance(a, b, subspaces.budget).diagonal() for a, b in blocks],
        axis=0,
    ).all()


def test_range_join_returns_each_matching_pair_once():
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(-9, 10, (rows, 4)).astype(np.float32) for rows in (1500, 3000)
    )
    left[:300], right[:2100] = 0, 1
    match_counts = np.zeros((len(left), len(right)), int)
    for rows, columns, pairs in range_join(left, right, 16):
        match_counts[np.ix_(rows, columns)] += pairs
    assert (match_counts == (((left[:, None] - right) ** 2).sum(axis=2) <= 16)).all()


@pytest.mark.parametrize("cell_rows", [8192, 24])
def test_links_match_brute_force_with_skewed_cluster_sizes(spark, cell_rows):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(150, 64))
    near_threshold = make_vectors_at_cosine(
        rng, base_vectors[:100], rng.uniform(0.9499, 0.9501, 100)
    )
    cluster = make_vectors_at_cosine(
        rng, np.tile(base_vectors[100], (160, 1)), rng.uniform(0.96, 1, 160)
    )
    chain = [base_vectors[101:102]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], np.array([0.96])))
    vectors = np.vstack(
        [base_vectors, 7 * near_threshold, cluster, cluster[:20], cluster[:5], *chain]
    ).astype(np.float32)
    vectors = rng.permutation(vectors).astype(np.float64)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = min_reachable_nodes(len(unit_vectors), np.argwhere(adjacency))
    rows = collect_sorted_by_id(
        group_by_cosine(make_embeddings(spark, vectors.tolist()), cell_rows=cell_rows)
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == components
    assert [row.vec_id for row in rows if row.kept] == sorted(set(components))


def test_invalid_or_dimension_mismatched_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [1.0] * 20,
        [2.0] * 20,
    ]
    rows = collect_sorted_by_id(
        group_by_cosine(
            make_embeddings(spark, valid_vectors + invalid_vectors, "double")
        )
    )
    assert [row.n_links for row in rows] == [2, 2, 2, 0, 0, 1, 1] + [0] * len(
        invalid_vectors
    )
    assert [row.component_id for row in rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        *range(7, len(rows)),
    ]

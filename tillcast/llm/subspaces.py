"""Task-local range search over low-dimensional blocks of rotated vectors.

Coordinates are quantized to integers that float32 multiplies and adds exactly, so all tasks agree on whether a pair is
within range in a block. The squared distance threshold is widened to allow for the quantization error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import offsets_from_flags, change_mask

# Norm of a quantized unit vector. Four times its square stays below 2 ** 24, the float32 limit for exact integers.
_SCALE = 2000
_POINTS_PER_CELL = 96
# Maximum shape of a distance matrix tile.
_TILE_ROWS, _TILE_COLUMNS = 256, 2048


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale them by powers of two so that their squares neither overflow nor underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


@dataclass(frozen=True)
class Subspaces:
    """A random rotation with its axes split into blocks, and a per-block squared distance threshold (``budget``)."""

    rotation: np.ndarray
    block_dims: int
    budget: float

    @classmethod
    def for_cosine(
        cls, threshold: float, dims: int, block_dims: int, seed: int
    ) -> Subspaces:
        """Build subspaces where any pair with cosine similarity >= ``threshold`` is within ``budget`` in some block."""
        num_blocks = math.ceil(dims / block_dims)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_blocks * block_dims,) * 2)
        )
        radius = _SCALE * math.sqrt(2 * (1 - threshold) / num_blocks) + math.sqrt(
            block_dims
        )
        return cls(rotation, block_dims, math.floor(radius**2) + 1)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize into shape (block, vector, axis). Dropping extra dimensions only reduces distances."""
        vectors = rescale_vectors(vectors)
        unit_vectors = (vectors / np.linalg.norm(vectors, axis=1)[:, None])[
            :, : len(self.rotation)
        ]
        quantized = np.rint(
            _SCALE * unit_vectors @ self.rotation[: unit_vectors.shape[1]]
        ).astype(np.float32)
        return np.ascontiguousarray(
            quantized.reshape(len(vectors), -1, self.block_dims).swapaxes(0, 1)
        )


@dataclass(frozen=True)
class Grid:
    """A grid index defined by split points on each axis of a block. Their placement affects only cell balance."""

    cuts: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, points: np.ndarray, target_cells: float) -> Grid:
        """Fit a grid of roughly ``target_cells`` cells, split at the quantiles of ``points``."""
        bins_per_axis = [1] * points.shape[1]
        while math.prod(bins_per_axis) < target_cells:
            bins_per_axis[bins_per_axis.index(min(bins_per_axis))] += 1
        quantiles = (np.arange(1, num_bins) / num_bins for num_bins in bins_per_axis)
        return cls(
            tuple(
                np.unique(np.quantile(coords, q, method="lower"))
                for coords, q in zip(points.T, quantiles)
            )
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        cell_ids = np.zeros(len(points), np.int64)
        for coords, splits in zip(points.T, self.cuts):
            cell_ids = cell_ids * (len(splits) + 1) + np.searchsorted(splits, coords)
        return cell_ids

    def reach(
        self, points: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point index, cell id) pairs within squared distance ``max_sq_dist``, ordered by point."""
        rows = np.arange(len(points))
        cell_ids = np.zeros(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for coords, splits in zip(points.T, self.cuts):
            if len(splits):
                edges = np.concatenate([[-np.inf], splits, [np.inf]])
                axis_dists = np.maximum(
                    np.maximum(
                        edges[:-1] - coords[:, None], coords[:, None] - edges[1:]
                    ),
                    0,
                )
                new_sq_dists = sq_dists[:, None] + np.square(axis_dists)[rows]
                in_range, bins = np.nonzero(new_sq_dists <= max_sq_dist)
                rows = rows[in_range]
                cell_ids = cell_ids[in_range] * (len(splits) + 1) + bins
                sq_dists = new_sq_dists[in_range, bins]
        return rows, cell_ids


def within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) pairs whose squared distance is at most ``max_sq_dist``."""
    left_sq_norms, right_sq_norms = (
        np.einsum("ij,ij->i", points, points) for points in (left, right)
    )
    left = np.column_stack([-2 * left, left_sq_norms, np.ones_like(left_sq_norms)])
    return (
        left @ np.column_stack([right, np.ones_like(right_sq_norms), right_sq_norms]).T
        <= max_sq_dist
    )


def compact_pair_matrix(
    rows: np.ndarray, columns: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the empty rows and columns of a pair matrix. Return the remaining row indices, column indices and matrix."""
    row_mask = pairs.any(axis=1)
    column_mask = pairs.any(axis=0)
    return rows[row_mask], columns[column_mask], pairs[:, column_mask][row_mask]


def range_join(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each pair within ``max_sq_dist`` exactly once, in ``compact_pair_matrix`` tiles of bounded size."""
    if not len(left) or not len(right):
        return
    grid = Grid.fit(left, len(left) / _POINTS_PER_CELL)
    left_cells = grid.home(left)
    left_order = np.argsort(left_cells)
    right_indices, right_cells = grid.reach(right, max_sq_dist)
    probe_keys = np.sort(right_cells << 32 | right_indices)
    for cell_rows in np.split(
        left_order, offsets_from_flags(change_mask(left_cells[left_order]))[1:-1]
    ):
        start, end = np.searchsorted(
            probe_keys,
            [left_cells[cell_rows[0]] << 32, left_cells[cell_rows[0]] + 1 << 32],
        )
        for rows in np.split(cell_rows, range(_TILE_ROWS, len(cell_rows), _TILE_ROWS)):
            for columns in np.split(
                probe_keys[start:end] & 0xFFFFFFFF,
                range(_TILE_COLUMNS, end - start, _TILE_COLUMNS),
            ):
                yield compact_pair_matrix(
                    rows,
                    columns,
                    within_squared_distance(left[rows], right[columns], max_sq_dist),
                )

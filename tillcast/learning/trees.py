"""Histogram-based regression trees: the NumPy routines that run inside Spark tasks.

Each row is a vector of *codes*: a category index per categorical feature, then a bin index per numeric feature.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batch sizes that fit in the CPU cache: codes with their cells and weights, and rows during tree traversal.
_CODES_AT_ONCE, _ROWS_AT_ONCE = 50_000, 3_000
# Cell limit that keeps a joint histogram of several columns in the CPU cache.
_MAX_JOINT_CELLS = 2**15
# Maximum cardinality of columns stored in pairs, and the number of bundle tables that fit in the cache together.
_MOST_PAIRED_CODES = 32
_BUNDLES_COUNTED_TOGETHER = 4
# Cache-friendly batch sizes for fetching bundled rows and for aggregating a few of their bundles.
_ROWS_FETCHED_TOGETHER = 1_000
_ROWS_COUNTED_TOGETHER = 8_000
# Above this fraction of selected rows, giving the rest zero weight is faster than filtering them out.
_IN_PLACE_COUNT_FRACTION = 2 / 3
# Above this fraction of rows, evaluating a split on the whole column is faster than gathering the node's codes.
_MASK_TRAVERSAL_FRACTION = 1 / 16
_EXACT_BITS, _INTEGER_BITS = 53, 63

# A node's column, low, high and gain as in ``Tree``, followed by the row counts and mean targets of its two children.
Split = tuple[int, int, int, float, tuple[float, float], tuple[float, float]]


def hash_to_uniform(values: np.ndarray, *salt: int) -> np.ndarray:
    """Hash each 64-bit value to a uniform float in [0, 1), deterministically for a given salt (SplitMix64)."""
    return hash_to_uniform_by_salt(values, [salt])[0]


def hash_to_uniform_by_salt(
    values: np.ndarray, salts: Sequence[tuple[int, ...]]
) -> np.ndarray:
    """Return one row of ``hash_to_uniform`` results per salt."""
    offsets = np.array([hash(salt) % 2**64 for salt in salts], np.uint64)
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + offsets[:, None]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    mixed >>= 11
    return mixed.view(np.int64) * 2.0**-53


def count_edges_below(edges: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Count the edges below each value. With few edges, comparing against all of them is faster than binary search."""
    is_below = np.array(edges)[:, None] < np.ascontiguousarray(values)
    return is_below.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(edges)))


def finite_row_indices(lists: pa.Array) -> np.ndarray:
    """Return the indices of the lists that contain only finite values. All lists must have the same length."""
    is_finite = np.isfinite(lists.flatten().to_numpy(zero_copy_only=False))
    return np.flatnonzero(
        is_finite.reshape(len(lists), -1).all(axis=1) if len(lists) else is_finite
    )


def group_indices_by_node(nodes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct node with the indices at which it occurs."""
    sizes = np.bincount(nodes)
    order = np.argsort(nodes.astype(np.min_scalar_type(len(sizes))), kind="stable")
    ends = np.cumsum(sizes)
    return (
        (node, order[ends[node] - sizes[node] : ends[node]])
        for node in np.flatnonzero(sizes).tolist()
    )


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean row mask into a bitset of 64-bit words."""
    packed = np.packbits(mask)
    return np.concatenate([packed, np.zeros(-len(packed) % 8, np.uint8)]).view(
        np.uint64
    )


def _bundle_columns(widths: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Yield bundles of column indices: as many narrow columns as fit, followed by the widest remaining column."""
    remaining = sorted(range(len(widths)), key=widths.__getitem__)
    while remaining:
        bundle = [remaining.pop()]
        cells = widths[bundle[0]]
        while remaining and (cells := cells * widths[remaining[0]]) <= max_cells:
            bundle.insert(0, remaining.pop(0))
        yield bundle


def _exact_sum_chunks(
    weights: np.ndarray, sums: np.ndarray
) -> Iterator[tuple[slice, float | None]]:
    """Yield row slices, each with a factor above its total weight such that ``sums * factor + weights`` sums exactly.

    This packing lets one pass aggregate both. The factor is None if the sums are too large even for a small chunk.
    """
    count = math.ceil(len(sums) / _ROWS_COUNTED_TOGETHER)
    chunks = [
        slice(len(sums) * i // count, len(sums) * (i + 1) // count)
        for i in range(count)
    ]
    while chunks:
        values = sums[chunk := chunks.pop()]
        factor = 2.0 ** int(weights[chunk].sum()).bit_length()
        max_sum = (np.abs(values).sum() + abs(values.sum())) / 2
        if (max_sum + 1) * factor <= 2**_EXACT_BITS:
            yield chunk, factor
        elif len(values) <= _ROWS_FETCHED_TOGETHER:
            yield chunk, None
        else:
            chunks += slice(
                chunk.start, middle := chunk.start + len(values) // 2
            ), slice(middle, chunk.stop)


class _FeatureBundles:
    """Bundles low-cardinality columns in pairs and the rest individually, so a row updates one joint cell per bundle.

    A few adjacent bundles form a *part*, whose joint codes index into a shared table.
    """

    def __init__(self, widths: np.ndarray):
        stride = _MOST_PAIRED_CODES
        narrow = np.flatnonzero(widths <= stride)
        self._wide = np.flatnonzero(widths > stride)
        self._pairs = np.append(narrow, narrow[: len(narrow) % 2]).reshape(2, -1)
        self._paired = self._pairs.shape[1]
        sizes = [stride**2] * self._paired + widths[self._wide].tolist()
        sizes = np.reshape(
            sizes + [1] * (-len(sizes) % _BUNDLES_COUNTED_TOGETHER),
            (-1, _BUNDLES_COUNTED_TOGETHER),
        )
        self._part_sizes = sizes.sum(axis=1).tolist()
        self._firsts = (
            (sizes.cumsum(axis=1) - sizes)
            .ravel()
            .astype(np.min_scalar_type(max(self._part_sizes)))
        )

        # Map each histogram cell to its index in the concatenated pair marginals and wide-column cells.
        starts = np.empty(len(widths), np.intp)
        starts[narrow] = np.arange(len(narrow)) * stride
        starts[self._wide] = (
            self._pairs.size * stride + widths[self._wide].cumsum() - widths[self._wide]
        )
        self._cells = (starts - widths.cumsum() + widths).repeat(widths) + np.arange(
            widths.sum()
        )

    def joint_codes(self, codes: np.ndarray) -> np.ndarray:
        """Encode each row as one joint code per bundle."""
        joint, (upper, lower) = np.tile(self._firsts, (len(codes), 1)), self._pairs
        for start in range(0, len(codes), _ROWS_FETCHED_TOGETHER):
            batch, out = (
                array[start : start + _ROWS_FETCHED_TOGETHER]
                for array in (codes, joint)
            )
            out[:, : self._paired] += (
                batch[:, upper].astype(joint.dtype) * _MOST_PAIRED_CODES
                + batch[:, lower]
            )
            out[:, self._paired : self._paired + len(self._wide)] += batch[
                :, self._wide
            ]
        return joint

    def histogram(
        self, joint: np.ndarray, rows: np.ndarray, weights: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Build the histogram of ``rows`` over all columns. Weights and weighted targets must be integer-valued."""
        histogram = np.zeros((2, len(self._cells)))
        for chunk, factor in _exact_sum_chunks(weights, sums):
            parts = self._parts(joint, rows[chunk])
            if factor is None:
                histogram += [
                    self._totals(parts, values[chunk]) for values in (weights, sums)
                ]
                continue
            packed = self._totals(parts, sums[chunk] * factor + weights[chunk])
            histogram[1] += (totals := np.floor(packed * (1 / factor)))
            histogram[0] += packed - totals * factor
        return histogram

    def _parts(self, joint: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Gather the joint codes of the given rows, grouped by part."""
        by_row = joint.view(f"V{joint.itemsize * _BUNDLES_COUNTED_TOGETHER}")
        parts = np.empty((by_row.shape[1], len(rows)), by_row.dtype)
        for start in range(0, len(rows), _ROWS_FETCHED_TOGETHER):
            chunk = slice(start, start + _ROWS_FETCHED_TOGETHER)
            parts[:, chunk] = by_row.take(rows[chunk], 0).T
        return parts.view(joint.dtype)

    def _totals(self, parts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-row values into histogram cells."""
        stride = _MOST_PAIRED_CODES
        repeated = values.astype(float).repeat(_BUNDLES_COUNTED_TOGETHER)
        tables = np.concatenate(
            [
                np.bincount(part, repeated, size)
                for part, size in zip(parts, self._part_sizes)
            ]
        )
        pairs = tables[: self._paired * stride**2].reshape(-1, stride, stride)
        ones = np.ones(stride)
        marginals = (
            pairs.reshape(-1, stride) @ ones,
            (ones @ pairs).ravel(),
            tables[pairs.size :],
        )
        return np.concatenate(marginals).take(self._cells)


@dataclass(frozen=True)
class Bins:
    """The number of known categories per dimension, and the upper bin edges of each numeric feature.

    A *histogram* has one cell per code of each included column, and two rows: row counts and target sums.
    """

    sizes: Sequence[int]
    edges: Sequence[Sequence[float]]

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of possible codes in each column."""
        return np.array([*self.sizes, *map(len, self.edges)]) + 1

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first feature slot of each column, followed by the total slot count."""
        return np.cumsum([0, *self.sizes, *[1] * len(self.edges)])

    def codes(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Build the code matrix from category index columns followed by a list column of numeric features."""
        *indexes, lists = columns
        numeric = (
            lists.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(lists), len(self.edges))
        )
        codes = np.empty((len(self.widths), len(lists)), self.code_type)
        for column, index in enumerate(indexes):
            codes[column] = index.to_numpy()
        for column, (edges, values) in enumerate(
            zip(self.edges, numeric.T), len(indexes)
        ):
            codes[column] = count_edges_below(edges, values)
        return np.ascontiguousarray(codes.T)

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type(self.widths.max())

    def bundled(self, codes: np.ndarray) -> np.ndarray:
        """Return the joint codes of the feature bundles in row-major order."""
        return _FeatureBundles(self.widths).joint_codes(codes)

    def columns_of(self, slot_mask: np.ndarray) -> np.ndarray:
        """Return the column indices of all dimensions and of the numeric features selected by ``slot_mask``."""
        is_needed = slot_mask[self.first_slots[:-1]]
        # Keep at least one column, since any column provides the node's totals.
        is_needed[: max(len(self.sizes), 1)] = True
        return np.flatnonzero(is_needed)

    def histogram(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
        sums: np.ndarray,
    ) -> np.ndarray:
        """Build the histogram of ``rows``. Weights and weighted targets must be integer-valued."""
        ends = np.cumsum(self.widths[columns])
        size = ends[-1]
        step = max(_CODES_AT_ONCE, ends[-1]) // len(columns)
        starts = (ends - self.widths[columns]).astype(np.min_scalar_type(size))
        histogram = np.zeros((2, size))
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            batch = codes.take(rows[chunk], 0)
            cells = (
                (
                    (
                        batch
                        if len(columns) == batch.shape[1]
                        else batch.take(columns, 1)
                    )
                    + starts
                )
                .ravel()
                .astype(np.intp)
            )
            factor = 2.0 ** (np.frexp(np.abs(sums[chunk]).sum())[1] + 1)
            if factor * (weights[chunk].sum() + 1) <= 2**_EXACT_BITS:
                # Pack the count into the bits above the sum to aggregate both in one pass.
                packed = np.bincount(
                    cells,
                    (weights[chunk] * factor + sums[chunk]).repeat(len(columns)),
                    size,
                )
                counts = np.rint(packed * (1 / factor))
                histogram[0] += counts
                histogram[1] += packed - counts * factor
            else:
                histogram += [
                    np.bincount(cells, stat[chunk].repeat(len(columns)), size)
                    for stat in (weights, sums)
                ]
        return histogram

    def histograms(
        self,
        codes: np.ndarray,
        groups: list[np.ndarray],
        columns: np.ndarray,
        weights: np.ndarray,
        sums: np.ndarray,
        bundled: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build a histogram for each group of rows, given the weights and weighted targets of all rows.

        Faster than ``histogram`` when the codes are column-major and the groups cover a sizeable fraction of the rows.
        Each row updates one joint cell per bundle, and the per-column histograms are the marginals of that table. When
        all columns are included, passing precomputed ``bundled`` codes for the same rows is faster still.
        """
        if bundled is not None:
            bundler = _FeatureBundles(self.widths)
            return np.array(
                [
                    bundler.histogram(bundled, idx, weights.take(idx), sums.take(idx))
                    for idx in groups
                ]
            )
        rows = np.concatenate(groups)
        sizes = list(map(len, groups))
        widths = self.widths[columns].tolist()
        # ``add.at`` is much slower when the values and the table have different dtypes.
        stats, starts = [
            weights.take(rows).astype(sums.dtype),
            sums.take(rows),
        ], np.cumsum([0, *widths]).tolist()
        max_cells = max(_MAX_JOINT_CELLS, len(groups) * max(widths))
        group_ids = np.arange(len(groups), dtype=np.min_scalar_type(max_cells)).repeat(
            sizes
        )
        max_weight, max_sum = (
            np.bincount(group_ids, np.abs(stat)).max() for stat in stats
        )
        bits = math.frexp(max_sum)[1] + 1
        if bits + int(max_weight + 1).bit_length() <= _INTEGER_BITS:
            stats = [(stats[0].astype(np.int64) << bits) + stats[1].astype(np.int64)]
        if (
            in_place := len(groups) == 1
            and len(rows) > len(codes) * _IN_PLACE_COUNT_FRACTION
        ):
            padded, group_ids = np.zeros(
                (len(stats), len(codes)), stats[-1].dtype
            ), np.zeros(len(codes), group_ids.dtype)
            padded[:, rows] = stats
            stats = padded

        totals = np.empty((len(groups), len(stats), starts[-1]), stats[-1].dtype)
        for bundle in _bundle_columns(
            widths, min(len(rows), _MAX_JOINT_CELLS) // len(groups)
        ):
            cells = group_ids
            for index in bundle:
                cells = cells * widths[index]
                column = codes[:, columns[index]]
                cells += column if in_place else column.take(rows, mode="wrap")
            size = len(groups) * math.prod(widths[index] for index in bundle)
            for stat_index, stat in enumerate(stats):
                table = np.zeros(size, totals.dtype)
                np.add.at(table, cells, stat)
                for index in bundle[:-1]:
                    table = table.reshape(len(groups), widths[index], -1)
                    totals[:, stat_index, starts[index] : starts[index + 1]] = (
                        np.einsum("gcr->gc", table)
                    )
                    table = np.einsum("gcr->gr", table)
                totals[:, stat_index, starts[bundle[-1]] : starts[bundle[-1] + 1]] = (
                    table.reshape(len(groups), -1)
                )
        if len(stats) > 1:
            return totals
        counts = (totals + 2 ** (bits - 1)) >> bits
        return np.concatenate([counts, totals - (counts << bits)], axis=1, dtype=float)

    def best_split(
        self, histogram: np.ndarray, slot_mask: np.ndarray
    ) -> tuple[float, Split | None]:
        """Return a node's mean target and its highest-gain split within ``slot_mask``, or None if none reduces error.

        Ties go to the first split. The histogram must cover either ``columns_of(slot_mask)`` or all columns.
        """
        columns = self.columns_of(slot_mask)
        widths = self.widths[columns]
        if histogram.shape[1] > widths.sum():
            histogram = histogram.compress(
                np.bincount(columns, minlength=len(self.widths)).repeat(self.widths),
                axis=1,
            )
        starts = np.cumsum(widths) - widths
        count, total = histogram[:, : widths[0]].sum(axis=1)
        # Every column covers all rows, so subtracting the totals resets the cumulative sums at each column boundary.
        left = histogram.copy()
        left[:, starts[1:]] -= [[count], [total]]
        left = left.cumsum(axis=1)
        for start, size, slot in zip(starts, self.sizes, self.first_slots):
            known_cells = slice(start, start + size)
            left[:, known_cells] = (
                [[count], [total]] - histogram[:, known_cells]
            ) * slot_mask[slot : slot + size]
        counts = left[0], count - left[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            means = left[1] / counts[0], (total - left[1]) / counts[1]
            gains = (
                (count_products := counts[0] * counts[1])
                / count
                * (means[0] - means[1]) ** 2
            )
        gains[count_products <= 0] = 0
        if not gains.any():
            return total / count, None
        best = gains.argmax()
        index = np.searchsorted(starts, best, "right") - 1
        code = best - starts[index]
        low, high = (
            (code, code) if index < len(self.sizes) else (code + 1, widths[index] - 1)
        )
        child_stats = (
            (float(left_stat[best]), float(right_stat[best]))
            for left_stat, right_stat in (counts, means)
        )
        return total / count, (
            int(columns[index]),
            int(low),
            int(high),
            float(gains[best]),
            *child_stats,
        )


class Tree(NamedTuple):
    """A tree stored in level order. The right child is at ``left + 1``, and a leaf is its own left child.

    A row goes right if its code in ``column`` is within [``low``, ``high``]. ``gain`` is the squared error reduction.
    """

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def leaves(self, codes: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index of every row, or only of ``rows`` if given."""
        starts = (np.arange(len(codes)) if rows is None else rows) * codes.shape[1]
        nodes = np.zeros(len(starts), np.intp)
        depth = 0
        level_end = 0
        while level_end < len(self.left) - 1:
            depth = depth + 1
            level_end = self.left[: level_end + 1].max() + 1
        for chunk in (
            slice(start, start + _ROWS_AT_ONCE)
            for start in range(0, len(starts), _ROWS_AT_ONCE)
        ):
            for _ in range(depth):
                np.add(
                    self.left.take(nodes[chunk]),
                    self._go_right(codes, starts[chunk], nodes[chunk]),
                    out=nodes[chunk],
                )
        return nodes

    def rows_in(
        self, leaves: Sequence[int], codes: np.ndarray, rows: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map the given leaves to the indices of the rows that reach them, omitting empty leaves.

        Fastest with column-major codes. ``rows`` is an index array or, for more speed, a boolean mask.
        """
        columns, lows, highs, lefts = (
            array.tolist() for array in (self.column, self.low, self.high, self.left)
        )
        needed = set(leaves)
        split_nodes = []
        node_rows = {0: rows}
        for node, left in reversed(list(enumerate(lefts))):
            if left != node and needed.intersection((left, left + 1)):
                needed.add(node)
                split_nodes.append(node)
        for node in reversed(split_nodes):
            subset, column = node_rows.pop(node), codes[:, columns[node]]
            if (
                subset.dtype == bool
                and np.count_nonzero(subset) < len(subset) * _MASK_TRAVERSAL_FRACTION
            ):
                subset = np.flatnonzero(subset)
            split_codes = column if subset.dtype == bool else column.take(subset)
            go_right = (lows[node] <= split_codes) & (split_codes <= highs[node])
            for child, mask in enumerate((~go_right, go_right), lefts[node]):
                if child in needed:
                    node_rows[child] = (
                        subset & mask if subset.dtype == bool else subset.compress(mask)
                    )
        leaf_rows = (
            (
                leaf,
                (
                    np.flatnonzero(subset)
                    if (subset := node_rows[leaf]).dtype == bool
                    else subset
                ),
            )
            for leaf in leaves
        )
        return {leaf: indices for leaf, indices in leaf_rows if len(indices)}

    def possible_leaves(
        self, codes: np.ndarray, is_wildcard: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all reachable (row, leaf) pairs as two arrays, letting the ``is_wildcard`` columns take any value."""
        rows = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.intp)
        pairs = []
        while len(rows) or not pairs:
            is_leaf = self.left.take(nodes) == nodes
            pairs.append((rows.compress(is_leaf), nodes.compress(is_leaf)))
            if is_leaf.any():
                rows = rows.compress(~is_leaf)
                nodes = nodes.compress(~is_leaf)
            left = self.left.take(nodes)
            forks = np.flatnonzero(is_wildcard[self.column].take(nodes))
            go_right = self._go_right(codes, rows * codes.shape[1], nodes)
            rows = np.append(rows, rows[forks])
            nodes = np.append(left + go_right, left[forks] + ~go_right[forks])
        return tuple(map(np.concatenate, zip(*pairs)))

    def admits(self, variants: np.ndarray, is_varied: np.ndarray) -> np.ndarray:
        """Return a node-by-variant mask of the leaves that are reachable given the codes in the varied columns."""
        variant_indices, leaves = self.possible_leaves(variants, ~is_varied)
        reachable = np.zeros((len(self.left), len(variants)), bool)
        reachable[leaves, variant_indices] = True
        return reachable

    def arrivals(
        self,
        rows: np.ndarray,
        right_bitset: Callable[..., np.ndarray],
        columns: Sequence[int],
    ) -> np.ndarray:
        """Count the rows that reach each leaf, then the rows that can reach it with each given column as a wildcard.

        Row sets are bitsets, to process 64 rows at once. ``right_bitset(column, low, high)`` returns those going right.
        """
        size = len(self.left)
        is_leaf = self.left == np.arange(size)
        split_nodes = np.flatnonzero(~is_leaf)
        parents = np.zeros(size, np.intp)
        masks = np.tile(rows, (size, 1))
        splits = (
            array[split_nodes].tolist()
            for array in (self.left, self.column, self.low, self.high)
        )
        for left, *condition in zip(*splits):
            masks[left + 1] = right_bitset(*condition)
        lefts = self.left[split_nodes]
        parents[lefts], parents[lefts + 1], masks[lefts] = (
            split_nodes,
            split_nodes,
            ~masks[lefts + 1],
        )

        # The second half is for descendants of splits on the wildcard column. Other nodes keep their baseline rows.
        reached = np.empty((2 * size, len(rows)), rows.dtype)
        starts = [1]
        reached[0] = rows
        while starts[-1] < size:
            level = slice(starts[-1], self.left[: starts[-1]].max() + 2)
            reached[level] = reached[parents[level]] & masks[level]
            starts.append(level.stop)
        counts = np.tile(
            np.bitwise_count(reached[:size]).sum(axis=1, dtype=np.int64) * is_leaf,
            (len(columns) + 1, 1),
        )
        for column_counts, column in zip(counts[1:], columns):
            is_wildcard = (self.column[parents] == column) & (np.arange(size) > 0)
            is_affected = is_wildcard.copy()
            for level in map(slice, starts, starts[1:]):
                is_affected[level] |= is_affected[parents[level]]
            affected = np.flatnonzero(is_affected)
            sources = (parents + size * is_affected[parents])[affected]
            mask_indices = affected * ~is_wildcard[affected]
            offsets = np.unique(np.searchsorted(affected, starts)).tolist()
            for level in map(slice, offsets, offsets[1:]):
                reached[size + affected[level]] = reached.take(
                    sources[level], 0
                ) & masks.take(mask_indices[level], 0)
            leaves = affected[is_leaf[affected]]
            column_counts[leaves] = np.bitwise_count(
                reached.take(size + leaves, 0)
            ).sum(axis=1)
        return counts

    def _go_right(
        self, codes: np.ndarray, starts: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        split_codes = codes.take(starts + self.column.take(nodes))
        return (self.low.take(nodes) <= split_codes) & (
            split_codes <= self.high.take(nodes)
        )


@dataclass(frozen=True)
class Ensemble:
    """An additive tree ensemble whose predictions are clipped to ``limits``."""

    bins: Bins
    trees: Sequence[Tree]
    limits: Sequence[float | None]

    def predict(self, codes: np.ndarray, tree_count: int | None = None) -> np.ndarray:
        """Predict each row using the first ``tree_count`` trees, or all trees by default."""
        return np.clip(
            sum(tree.value[tree.leaves(codes)] for tree in self.trees[:tree_count]),
            *self.limits,
        )

    def predict_variants(
        self, codes: np.ndarray, columns: Sequence[int], variants: np.ndarray
    ) -> np.ndarray:
        """Predict each row under each variant, where a variant is a vector of codes for the given columns.

        A row traverses each tree once for all variants, following both branches at splits on those columns.
        """
        variant_codes, is_varied = self._lines(columns, variants)
        totals = np.zeros((len(codes), len(variants)))
        for tree in self.trees:
            reachable, (rows, leaves) = tree.admits(
                variant_codes, is_varied
            ), tree.possible_leaves(codes, is_varied)
            for leaf, indices in group_indices_by_node(leaves):
                totals[rows[indices]] += reachable[leaf] * tree.value[leaf]
        return np.clip(totals, *self.limits)

    def arrivals(self, codes: np.ndarray, columns: Sequence[int]) -> np.ndarray:
        """Concatenate the ``Tree.arrivals`` leaf counts of all trees. Results can be summed across row batches."""
        by_column = np.ascontiguousarray(codes.T)
        rows = _to_bitset(np.ones(len(codes), bool))
        right_bitset = cache(
            lambda column, low, high: _to_bitset(
                (low <= by_column[column]) & (by_column[column] <= high)
            )
        )
        return np.hstack(
            [tree.arrivals(rows, right_bitset, columns) for tree in self.trees]
        )

    def total_effects(
        self, leaf_counts: np.ndarray, variants: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Compute, per column and code, the change in the sum of predictions when every row is set to that code."""
        effects = {column: np.zeros(len(codes)) for column, codes in variants.items()}
        by_tree = np.hsplit(
            leaf_counts, np.cumsum([len(tree.left) for tree in self.trees])
        )
        for tree, (baseline_counts, *by_column) in zip(self.trees, by_tree):
            for (column, codes), wildcard_counts in zip(variants.items(), by_column):
                reachable = tree.admits(*self._lines([column], codes[:, None]))
                effects[column] += (
                    (reachable.T * wildcard_counts - baseline_counts) * tree.value
                ).sum(axis=1)
        return effects

    def importances(self) -> np.ndarray:
        """Return each feature slot's fraction of the total split gain."""
        gains = np.zeros(self.bins.first_slots[-1])
        for tree in self.trees:
            slots = (
                self.bins.first_slots[tree.column]
                + (tree.column < len(self.bins.sizes)) * tree.high
            )
            gains += np.bincount(slots, tree.gain, len(gains))
        return gains / (gains.sum() or 1)

    def _lines(
        self, columns: Sequence[int], variants: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        variant_codes = np.zeros(
            (len(variants), len(self.bins.widths)), self.bins.code_type
        )
        variant_codes[:, columns] = variants
        return variant_codes, np.isin(np.arange(variant_codes.shape[1]), columns)

"""Level-wise training of decision trees, random forests and gradient-boosted trees on large tables.

The algorithm and its parameters follow MLlib, but rows are cached as one byte per column rather than as one-hot
vectors. In each pass, every task aggregates its rows into one histogram per active node, and splits are chosen from the
merged histograms. While there are few active nodes, only the smaller child is aggregated; its sibling's histogram is
derived by subtraction from the parent's.

Sampling is deterministic in the row key, and targets are summed in fixed point, so summation order does not matter.
The trees are therefore independent of the partition count, which can be tuned to the cores rather than the row count.
"""

from __future__ import annotations

import gc
import math
import pickle
import shutil
import sys
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import regression
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from tillcast.functions.hashing import hash_uniform
from tillcast.learning.encoding import Encoder
from tillcast.learning.mapped import filed, create_mmap_dir
from tillcast.learning.recipes import Recipe
from tillcast.learning.trees import (
    Bins,
    Ensemble,
    Split,
    Tree,
    hash_to_uniform,
    hash_to_uniform_by_salt,
    count_edges_below,
    finite_row_indices,
)
from tillcast.operators.staging import pin
from tillcast.schema import SEED

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREE_REGRESSORS = (
    regression.DecisionTreeRegressor,
    regression.RandomForestRegressor,
    regression.GBTRegressor,
)
_DEFAULTS = {
    "maxDepth": 5,
    "numTrees": 20,
    "maxIter": 20,
    "stepSize": 0.1,
    "subsamplingRate": 1.0,
    "seed": SEED,
}

# As in MLlib, bin edges are quantiles of a sample of roughly this size. All rows are then binned and used for training.
_BINS, _ROWS_FOR_EDGES = 32, 10_000
# Approximate bit width of the fixed-point label sum, leaving headroom within the 53 bits a double holds exactly.
_ACCUMULATOR_BITS = 48

_ROWS_DEALT_TOGETHER = 1000
# Small enough for a batch's random values to fit in the CPU cache.
_SAMPLING_BATCH_ROWS = 16_000
# Large blocks are faster to aggregate but slower to copy from the JVM.
_ROWS_PER_MAPPED_BLOCK = 250_000
_ROWS_PER_COPIED_BLOCK = 64_000
_ROWS_WORTH_A_TASK = 60_000
_MOST_ROWS_PER_TASK = 4_000_000
# Forests have many nodes, so it pays to coalesce blocks and visit each node fewer times.
_COALESCED_BLOCK_ROWS = 500_000
# Nodes with less than this fraction of a block's rows are read row-major, as columnar access has poor locality.
_SHARE_READ_BY_COLUMN = 1 / 40

# Maximum histogram cells per pass held by a task and collected to the driver, respectively.
_CELLS_PER_PASS = 8_000_000
_CELLS_COLLECTED = 5_000_000
# Tree batches are sized so the driver can hold this many nodes per tree, with a minimum size to amortize each pass.
_NODES_KEPT_PER_TREE = 64
_FEWEST_TREES_TOGETHER = 10
_NODES_PER_BATCH = 16
_TREES_PER_CHECKPOINT = 10
# The garbage collector can scan this many objects in a few milliseconds.
_MAX_OBJECTS_COLLECTED = 10_000

# Column holding the bin codes of a binned test row.
CODES = "_codes"

# (tree ID, node ID)
NodeKey = tuple[int, int]


def can_grow(recipe: Recipe) -> bool:
    """Return whether the spec is a tree model that uses only parameters supported by ``fit_ensemble``."""
    return (
        recipe.estimator in _TREE_REGRESSORS
        and recipe.settings.keys() <= _DEFAULTS.keys()
    )


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints between distinct values, keeping those nearest evenly spaced quantiles if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    upper_indices = np.arange(1, len(distinct))
    if len(distinct) > _BINS:
        steps = np.arange(1, _BINS)
        nearest = np.searchsorted(
            counts.cumsum() - counts / 2, steps * len(values) / _BINS, "right"
        )
        upper_indices = np.maximum.accumulate(np.maximum(nearest - steps, 0)) + steps
        upper_indices = upper_indices[upper_indices < len(distinct)]
    return (distinct[upper_indices - 1] / 2 + distinct[upper_indices] / 2).tolist()


def _joined(blocks: Iterable[tuple], rows: int) -> Iterator[tuple]:
    """Concatenate adjacent blocks until each has at least ``rows`` rows. The last block may be smaller."""
    blocks = iter(blocks)
    for block in blocks:
        buffer, size = [block], len(block[0])
        while size < rows and (next_block := next(blocks, None)):
            buffer.append(next_block)
            size += len(next_block[0])
        yield (
            buffer[0] if len(buffer) == 1 else tuple(map(np.concatenate, zip(*buffer)))
        )


def _reserialize_for_zip(rdd: RDD) -> RDD:
    """Pickle records individually so that ``zip`` does not copy them into equal-sized batches on every pass."""
    return rdd._reserialize(CPickleSerializer())


def _persist_blocks(
    chunks_df: DataFrame, deserialize: Callable[[Sequence[bytes]], tuple], bins: Bins
) -> RDD:
    """Coalesce chunks into blocks and persist them in a stable order. Memory-mapped files live as long as the RDD."""
    if (mmap_dir := create_mmap_dir(chunks_df.sparkSession)) is None:
        return _reserialize_for_zip(
            pin(chunks_df)
            .rdd.map(deserialize)
            .mapPartitions(partial(_joined, rows=_ROWS_PER_COPIED_BLOCK))
        )
    coalesced = chunks_df.rdd.map(deserialize).mapPartitions(
        partial(_joined, rows=_ROWS_PER_MAPPED_BLOCK)
    )
    bundled = coalesced.map(lambda block: (*block, bins.bundled(block[2])))
    blocks = _reserialize_for_zip(bundled.map(partial(filed, mmap_dir))).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    weakref.finalize(blocks, shutil.rmtree, mmap_dir, ignore_errors=True)
    blocks.checkpoint()
    blocks.count()
    return blocks.unpersist(blocking=True)


@dataclass(frozen=True)
class BinnedRows:
    """Training data as ``blocks`` of hashed keys, labels and bin codes, with the fixed-point ``unit`` for target sums.

    Bin codes are stored column-major. Memory-mapped blocks have no copy cost, so they also include bundled codes.
    """

    bins: Bins
    blocks: RDD
    unit: float
    typical_label: float

    @classmethod
    def of(
        cls, train: DataFrame, encoder: Encoder, max_rows: int, concurrent_fits: int = 1
    ) -> BinnedRows:
        """Bin the valid rows and persist them in a stable order. Expects between 1 and ``max_rows`` valid rows.

        Concurrent fits share the available cores, so each uses fewer, larger partitions.
        """
        spark = train.sparkSession
        key = encoder.roles.key
        label = col(encoder.roles.label).cast("double")
        passthrough_cols = [key, encoder.roles.label]
        encoder.check_width(spark)

        def collect_sample(rows: int) -> pa.Table:
            sampled_df = train.filter(
                hash_uniform(key, SEED, "bins") * rows < _ROWS_FOR_EDGES
            )
            return (
                encoder.usable_inputs(sampled_df, passthrough_cols)
                .select(label, encoder.input_columns[-1])
                .toArrow()
            )

        if len(sample := collect_sample(max_rows)) < min(max_rows, _ROWS_FOR_EDGES) / 2:
            sample = collect_sample(
                encoder.usable_inputs(train, passthrough_cols).count()
            )
        labels = sample[0].to_numpy()
        numeric_values = sample[1].combine_chunks().flatten().to_numpy()
        bins = Bins(
            list(encoder.sizes.values()),
            [
                _compute_bin_edges(values)
                for values in numeric_values.reshape(len(sample), -1).T
            ],
        )

        def serialize_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, batch_labels, *columns in (batch.columns for batch in batches):
                valid_indices = finite_row_indices(columns[-1])
                arrays = keys.to_numpy(), batch_labels.to_numpy(), bins.codes(columns)
                for start in range(0, len(valid_indices), _ROWS_DEALT_TOGETHER):
                    chunk_indices = valid_indices[start : start + _ROWS_DEALT_TOGETHER]
                    yield pa.record_batch(
                        [[array[chunk_indices].tobytes("F")] for array in arrays],
                        ["keys", "labels", "codes"],
                    )

        def deserialize_chunk(chunk: Sequence[bytes]) -> tuple:
            keys, chunk_labels, codes = map(
                np.frombuffer, chunk, (np.int64, np.float64, bins.code_type)
            )
            return keys, chunk_labels, codes.reshape(len(keys), -1, order="F")

        parallelism = min(
            spark.sparkContext.defaultParallelism,
            max_rows / (_ROWS_WORTH_A_TASK * concurrent_fits),
        )
        chunks_df = (
            encoder.unchecked_inputs(train, passthrough_cols)
            .select(xxhash64(key), label, *encoder.input_columns)
            .mapInArrow(serialize_chunks, "keys binary, labels binary, codes binary")
            .repartition(math.ceil(max(parallelism, max_rows / _MOST_ROWS_PER_TASK)))
        )
        label_scale = np.median(np.abs(labels[labels != 0])) if labels.any() else 1.0
        unit = 2.0 ** (math.frexp(label_scale * max_rows)[1] - _ACCUMULATOR_BITS)
        return cls(
            bins,
            _persist_blocks(chunks_df, deserialize_chunk, bins),
            unit,
            float(np.median(labels)),
        )

    def coded(self, inputs_df: DataFrame, encoder: Encoder) -> DataFrame:
        """Filter ``unchecked_inputs`` to valid rows and replace the input columns with a binary ``CODES`` column."""
        bins = self.bins
        passthrough_cols = inputs_df.drop(*encoder.input_columns).columns

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                valid_indices, codes = finite_row_indices(
                    batch.columns[-1]
                ), bins.codes(batch.columns[len(passthrough_cols) :])
                packed_codes = pa.array(
                    [row.tobytes() for row in codes[valid_indices]], pa.binary()
                )
                yield batch.select(passthrough_cols).take(valid_indices).append_column(
                    CODES, packed_codes
                )

        schema = inputs_df.select(
            *passthrough_cols, lit(None).cast("binary").alias(CODES)
        ).schema
        return inputs_df.select(*passthrough_cols, *encoder.input_columns).mapInArrow(
            encode_batches, schema
        )

    def label_figures(self) -> tuple[int, float, float]:
        """Return the row count and the minimum and maximum label."""
        block_stats = self.blocks.map(
            lambda block: (len(block[1]), float(block[1].min()), float(block[1].max()))
        )
        return block_stats.reduce(
            lambda a, b: (a[0] + b[0], min(a[1], b[1]), max(a[2], b[2]))
        )


@dataclass(frozen=True)
class Sampling:
    """Row sampling per tree and feature subsampling per node."""

    seed: int
    rate: float
    with_replacement: bool
    slots: int
    slots_offered: int

    def weights(self, keys: np.ndarray, tree: int) -> np.ndarray:
        """Return the number of times each row is sampled for the given tree."""
        draws = (
            hash_to_uniform(batch, self.seed, tree)
            for batch in np.array_split(keys, len(keys) // _SAMPLING_BATCH_ROWS + 1)
        )
        if not self.with_replacement:
            return np.concatenate([batch < self.rate for batch in draws])
        poisson_pmf = math.exp(-self.rate) * np.cumprod(
            [1, *self.rate / np.arange(1, 15)]
        )
        return np.concatenate(
            [
                count_edges_below(np.nextafter(poisson_pmf.cumsum(), 0), batch)
                for batch in draws
            ]
        )

    def offered(self, node_key: NodeKey) -> np.ndarray:
        """Return the mask of candidate split features for a node."""
        if self.slots_offered == self.slots:
            return np.ones(self.slots, bool)
        return self.offered_to([node_key])[0]

    def offered_to(self, node_keys: Sequence[NodeKey]) -> np.ndarray:
        """Return one candidate feature mask per node. This is the vectorized form of ``offered``."""
        draws = hash_to_uniform_by_salt(
            np.arange(self.slots), [(self.seed, *node_key) for node_key in node_keys]
        )
        return (
            draws
            <= np.partition(draws, self.slots_offered - 1)[:, [self.slots_offered - 1]]
        )


def _reduce_gc_overhead() -> None:
    """Exclude a worker's imported modules from post-task garbage collection, which takes longer than a short pass."""
    if len(gc.get_objects()) > _MAX_OBJECTS_COLLECTED:
        gc.collect()
        gc.freeze()


def _compute_histograms(
    bins: Bins,
    sampling: Sampling,
    nodes_by_tree: dict[int, tuple[Tree, list[int]]],
    blocks: Iterator[tuple],
) -> dict[NodeKey, np.ndarray]:
    """Compute histograms for the requested nodes of each tree from blocks of keys, targets and bin codes."""
    _reduce_gc_overhead()
    histograms = {}
    if sampling.slots_offered < sampling.slots:
        blocks = _joined((block[:3] for block in blocks), _COALESCED_BLOCK_ROWS)
    for keys, targets, codes, *bundled in blocks:
        row_major = (
            _to_row_major(codes) if sampling.slots_offered < sampling.slots else None
        )
        for tree_id, (tree, nodes) in nodes_by_tree.items():
            weights = sampling.weights(keys, tree_id)
            rows_by_node, weighted_targets = (
                tree.rows_in(nodes, codes, weights.astype(bool)),
                weights * targets,
            )
            if row_major is not None:
                feature_masks = sampling.offered_to(
                    [(tree_id, node) for node in rows_by_node]
                )
                for (node, rows), columns in zip(
                    rows_by_node.items(), map(bins.columns_of, feature_masks)
                ):
                    if len(rows) < len(keys) * _SHARE_READ_BY_COLUMN:
                        histogram = bins.histogram(
                            row_major,
                            rows,
                            columns,
                            weights[rows].astype(float),
                            weighted_targets[rows],
                        )
                    else:
                        (histogram,) = bins.histograms(
                            codes, [rows], columns, weights, weighted_targets
                        )
                    _merge_histograms(histograms, {(tree_id, node): histogram})
            elif rows_by_node:
                columns = np.arange(codes.shape[1])
                block_histograms = bins.histograms(
                    codes,
                    list(rows_by_node.values()),
                    columns,
                    weights,
                    weighted_targets,
                    *bundled,
                )
                _merge_histograms(
                    histograms,
                    {
                        (tree_id, node): histogram
                        for node, histogram in zip(rows_by_node, block_histograms)
                    },
                )
    return histograms


def _to_row_major(codes: np.ndarray) -> np.ndarray:
    """Return a row-major copy of the bin codes, copying in chunks that fit in the CPU cache."""
    row_major = np.empty(codes.shape, codes.dtype)
    for start in range(0, len(codes), _ROWS_DEALT_TOGETHER):
        row_major[start : start + _ROWS_DEALT_TOGETHER] = codes[
            start : start + _ROWS_DEALT_TOGETHER
        ].copy("F")
    return row_major


def _merge_histograms(
    histograms: dict[NodeKey, np.ndarray], more: dict[NodeKey, np.ndarray]
) -> dict[NodeKey, np.ndarray]:
    for node_key, histogram in more.items():
        if histograms.setdefault(node_key, histogram) is not histogram:
            histograms[node_key] += histogram
    return histograms


def _compact(histograms: dict[NodeKey, np.ndarray]) -> Iterator[tuple]:
    """Compact histograms for transfer by batching adjacent nodes, dropping empty cells and downcasting counts."""
    for batch_key, node_keys in groupby(
        sorted(histograms),
        lambda node_key: (node_key[0], node_key[1] // _NODES_PER_BATCH),
    ):
        sizes = {node_key: histograms[node_key].shape[1] for node_key in node_keys}
        counts, sums = np.concatenate(
            [histograms[node_key] for node_key in sizes], axis=1
        )
        cells = np.flatnonzero(is_nonempty := counts > 0)
        downcast_counts = counts.take(cells).astype(
            np.min_scalar_type(int(counts.max()))
        )
        yield batch_key, (
            sizes,
            np.packbits(is_nonempty),
            downcast_counts,
            sums.take(cells),
        )


def _merged(sent: Iterable[tuple]) -> dict[NodeKey, np.ndarray]:
    def to_dense(
        sizes: dict[NodeKey, int],
        bitmap: np.ndarray,
        counts: np.ndarray,
        sums: np.ndarray,
    ) -> dict:
        offsets = list(accumulate(sizes.values(), initial=0))
        dense = np.zeros((2, offsets[-1]))
        cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        dense[0][cells], dense[1][cells] = counts, sums
        return {
            node_key: dense[:, start:end]
            for node_key, start, end in zip(sizes, offsets, offsets[1:])
        }

    return reduce(_merge_histograms, (to_dense(*payload) for _, payload in sent), {})


class _PrePickled:
    """Wrapper that pickles a value once for reuse across jobs and unpickles as the original value."""

    def __init__(self, value: object):
        self._bytes = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._bytes,)


def _leaf(node: int, value: float) -> tuple:
    return 0, 1, 0, 0.0, node, value


def _build_tree(nodes: Sequence[tuple]) -> Tree:
    return Tree(*map(np.array, zip(*nodes)))


def _grow_together(
    blocks: RDD,
    bins: Bins,
    sampling: Sampling,
    numbers: Sequence[int],
    depth: int,
    fallback: float,
) -> list[Tree]:
    """Train trees on shared blocks of keys, targets and bin codes. A tree with no samples predicts ``fallback``."""
    nodes = {tree_id: [_leaf(0, fallback)] for tree_id in numbers}
    num_partitions = blocks.getNumPartitions()
    categorical_cells, numeric_cells = (
        widths.sum() for widths in np.split(bins.widths, [len(bins.sizes)])
    )
    total_cells = categorical_cells + numeric_cells
    sampled_cells = (
        categorical_cells + numeric_cells * sampling.slots_offered / sampling.slots
    )

    def aggregate_partition(
        nodes_by_tree: dict[int, tuple[tuple, list[int]]],
        all_features: bool,
        partition: Iterator[tuple],
    ) -> Iterator[tuple]:
        trees = {
            tree_id: (Tree(*fields), active_nodes)
            for tree_id, (fields, active_nodes) in nodes_by_tree.items()
        }
        effective_sampling = (
            replace(sampling, slots_offered=sampling.slots)
            if all_features
            else sampling
        )
        return _compact(_compute_histograms(bins, effective_sampling, trees, partition))

    # Pickle once, since serializing the closure and the bins takes as long as a short pass.
    pickled_aggregate = _PrePickled(aggregate_partition)

    def compute_partials(
        node_keys: Sequence[NodeKey], all_features: bool = True
    ) -> RDD:
        nodes_by_tree = {
            tree_id: (tuple(_build_tree(nodes[tree_id])), [])
            for tree_id in dict(node_keys)
        }
        for tree_id, node in node_keys:
            nodes_by_tree[tree_id][1].append(node)
        return blocks.mapPartitions(
            lambda partition: pickled_aggregate(nodes_by_tree, all_features, partition)
        )

    def aggregate_by_node(
        node_keys: Sequence[NodeKey], all_features: bool = True
    ) -> RDD:
        return (
            compute_partials(node_keys, all_features)
            .partitionBy(num_partitions)
            .mapPartitions(lambda sent: [_merged(sent)])
        )

    def find_best_split(
        entry: tuple[NodeKey, np.ndarray],
    ) -> tuple[NodeKey, tuple[float, Split | None]]:
        return entry[0], bins.best_split(entry[1], sampling.offered(entry[0]))

    def collect_and_clean_up(rdd: RDD) -> list:
        rows = rdd.collect()
        rdd.cleanShuffleDependencies()
        return rows

    # ``derived_nodes`` maps each node computed by histogram subtraction to its sibling and its parent's histogram.
    frontier, derived_nodes = [(tree_id, 0) for tree_id in numbers], {}
    for _ in range(max(depth, 1)):
        if frontier and len(frontier) * total_cells <= _CELLS_COLLECTED:
            to_aggregate = [
                node_key for node_key in frontier if node_key not in derived_nodes
            ]
            fits_on_driver = (
                num_partitions * len(to_aggregate) * total_cells <= _CELLS_COLLECTED
            )
            compacted = (
                compute_partials(to_aggregate).collect()
                if fits_on_driver
                else collect_and_clean_up(
                    aggregate_by_node(to_aggregate).flatMap(_compact)
                )
            )
            histograms = _merged(compacted)
            histograms |= {
                node_key: parent - histograms[sibling]
                for node_key, (sibling, parent) in derived_nodes.items()
            }
            best_splits = map(find_best_split, histograms.items())
        else:
            histograms, best_splits, batch_size = (
                {},
                [],
                math.ceil(_CELLS_PER_PASS / sampled_cells),
            )
            for start in range(0, len(frontier), batch_size):
                merged = aggregate_by_node(
                    frontier[start : start + batch_size], all_features=False
                )
                best_splits += collect_and_clean_up(
                    merged.flatMap(dict.items).map(find_best_split)
                )

        frontier, derived_nodes = [], {}
        for (tree_id, node), (mean, split) in sorted(
            best_splits, key=lambda entry: entry[0]
        ):
            tree_nodes = nodes[tree_id]
            left = len(nodes[tree_id])
            tree_nodes[node] = _leaf(node, mean)
            if split and depth:
                *split_fields, counts, means = split
                tree_nodes[node] = (*split_fields, left, mean)
                tree_nodes += map(_leaf, (left, left + 1), means)
                frontier += [(tree_id, left), (tree_id, left + 1)]
                if histograms:
                    smaller, larger = (
                        frontier[-2:] if counts[0] <= counts[1] else frontier[:-3:-1]
                    )
                    derived_nodes[larger] = smaller, histograms[tree_id, node]
    return [_build_tree(nodes[tree_id]) for tree_id in numbers]


def _boost(
    rows: BinnedRows,
    sampling: Sampling,
    initial_tree: Tree,
    count: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Run gradient boosting with squared loss from ``initial_tree``, scaling each new tree by ``learning_rate``."""
    unit = rows.unit
    trees = [initial_tree]
    residuals = None
    previous_residuals = None

    def update_residuals(tree: Tree, pair: tuple) -> np.ndarray:
        (_, _, codes, *_), block_residuals = pair
        predictions = np.empty(len(codes))
        leaves = np.flatnonzero(tree.left == np.arange(len(tree.left))).tolist()
        for leaf, row_indices in tree.rows_in(
            leaves, codes, np.ones(len(codes), bool)
        ).items():
            predictions[row_indices] = tree.value[leaf]
        return block_residuals - predictions

    def with_gradients(pair: tuple) -> tuple:
        (keys, _, *codes), block_residuals = pair
        return keys, np.rint(2 * block_residuals), *codes

    pairs = rows.blocks.map(lambda block: (block, block[1] / unit))
    for tree_id in range(1, count):
        previous_residuals = residuals
        residuals = _reserialize_for_zip(
            pairs.map(partial(update_residuals, trees[-1]))
        )
        residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if tree_id % _TREES_PER_CHECKPOINT == 0:
            residuals.checkpoint()
        pairs = rows.blocks.zip(residuals)
        (tree,) = _grow_together(
            pairs.map(with_gradients), rows.bins, sampling, [tree_id], depth, 0.0
        )
        trees.append(tree._replace(value=tree.value * learning_rate))
        if previous_residuals is not None:
            previous_residuals.unpersist()
    if residuals is not None:
        residuals.unpersist()
    return trees


def fit_ensemble(
    recipe: Recipe, rows: BinnedRows, label_range: Sequence[float]
) -> Ensemble:
    """Fit a tree ensemble. Forests, which average labels, and constant-label models are clipped to the label range."""
    params = _DEFAULTS | dict(recipe.settings)
    unit = rows.unit
    num_features = int(rows.bins.first_slots[-1])
    is_forest = recipe.estimator is regression.RandomForestRegressor
    depth = params["maxDepth"]
    num_trees = params["numTrees"] if is_forest else 1
    features_per_node = math.ceil(num_features / 3) if num_trees > 1 else num_features
    sampling = Sampling(
        params["seed"],
        params["subsamplingRate"],
        is_forest,
        num_features,
        features_per_node,
    )

    quantized_blocks = rows.blocks.map(
        lambda block: (block[0], np.rint(block[1] / unit), *block[2:])
    )
    trees, batch_size = [], max(
        _CELLS_COLLECTED // (_NODES_KEPT_PER_TREE * rows.bins.widths.sum()),
        _FEWEST_TREES_TOGETHER,
    )
    for tree_ids in (
        range(num_trees)[start : start + batch_size]
        for start in range(0, num_trees, batch_size)
    ):
        trees += _grow_together(
            quantized_blocks,
            rows.bins,
            sampling,
            tree_ids,
            depth,
            rows.typical_label / unit,
        )
    if recipe.estimator is regression.GBTRegressor:
        trees = _boost(
            rows, sampling, trees[0], params["maxIter"], depth, params["stepSize"]
        )
    if is_forest:
        # Normalize gains so that each tree contributes equally to the feature importances.
        trees = [
            tree._replace(gain=tree.gain / (tree.gain.sum() or 1)) for tree in trees
        ]
    limits = (
        list(label_range) if is_forest or len(set(label_range)) == 1 else [None, None]
    )
    return Ensemble(
        rows.bins,
        [tree._replace(value=tree.value * unit / num_trees) for tree in trees],
        limits,
    )

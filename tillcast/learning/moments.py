"""Single-pass linear regression on large tables.

Least squares depends only on the means and covariances of the data. Tasks aggregate these with matrix products, which
is much faster than going row by row. MLlib's solver then runs on a small synthetic dataset with the same moments.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.learning.encoding import Encoder
from tillcast.learning.recipes import Recipe
from tillcast.learning.trees import finite_row_indices
from tillcast.operators.staging import limit_partitions
from tillcast.sources.tables import create_local_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUPPORTED_PARAMS = {"maxIter", "regParam", "elasticNetParam"}
# Matrix size is quadratic in the feature count, and high-cardinality one-hot features are better kept sparse.
_MAX_FEATURES = 1500
_BATCH_ROWS = 2000


def can_fit_from_moments(spec: Recipe, encoder: Encoder) -> bool:
    """Return whether ``Moments`` are sufficient to fit the spec and small enough to compute."""
    return (
        spec.is_linear
        and spec.settings.keys() <= _SUPPORTED_PARAMS
        and encoder.slot_count <= _MAX_FEATURES
    )


class Moments(NamedTuple):
    """Row count, means and scatter matrix (summed products of deviations) of the features and label."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        """Compute moments, shifting by the first row so that constant columns have zero deviation despite rounding."""
        deviations = values - values[0]
        deviations -= (offset := deviations.mean(axis=0))
        return cls(len(values), values[0] + offset, deviations.T @ deviations)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        row_count = self.rows + other.rows
        delta = other.means - self.means
        between_scatter = np.outer(delta, delta * (self.rows * other.rows / row_count))
        return Moments(
            row_count,
            self.means + delta * (other.rows / row_count),
            self.products + other.products + between_scatter,
        )


def compute_moments(train_df: DataFrame, encoder: Encoder) -> Moments:
    """Compute the moments of all valid rows. Requires at least one valid row."""
    label = encoder.roles.label
    num_indicators = encoder.indicator_count
    num_features = encoder.slot_count
    one_hot_layout = [
        (encoder.first_slots[name], size) for name, size in encoder.sizes.items()
    ]

    def iter_batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Moments]:
        for labels, *category_indices, numeric_lists in (
            batch.columns for batch in batches
        ):
            valid_indices = finite_row_indices(numeric_lists)
            numeric_values = (
                numeric_lists.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(numeric_lists), num_features - num_indicators)
            )
            for row_indices in (
                valid_indices[start : start + _BATCH_ROWS]
                for start in range(0, len(valid_indices), _BATCH_ROWS)
            ):
                values = np.zeros((len(row_indices), num_features + 1))
                values[:, num_indicators:num_features], values[:, num_features] = (
                    numeric_values[row_indices],
                    labels.to_numpy()[row_indices],
                )
                for index, (first_slot, size) in zip(
                    (index.to_numpy()[row_indices] for index in category_indices),
                    one_hot_layout,
                ):
                    values[index < size, first_slot + index[index < size]] = 1
                yield Moments.of(values)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if first := next(batch_moments := iter_batch_moments(batches), None):
            row_count, means, products = reduce(Moments.merged, batch_moments, first)
            yield pa.record_batch(
                {
                    "rows": [row_count],
                    "means": [means.tobytes()],
                    "products": [products.tobytes()],
                }
            )

    def deserialize_moments(row: Sequence) -> tuple:
        return (
            row[0],
            np.frombuffer(row[1]),
            np.frombuffer(row[2]).reshape(num_features + 1, -1),
        )

    labelled_df = encoder.unchecked_inputs(train_df, [label]).select(
        col(label).cast("double"), *encoder.input_columns
    )
    partial_moments_df = limit_partitions(labelled_df).mapInArrow(
        aggregate_partition, "rows long, means binary, products binary"
    )
    return Moments(
        *partial_moments_df.rdd.map(deserialize_moments).treeReduce(
            _merge_moment_tuples
        )
    )


def _merge_moment_tuples(one: tuple, other: tuple) -> tuple:
    """Merge moments as plain tuples, since a class shipped to executors by value cannot be pickled by reference."""
    return tuple(Moments(*one).merged(Moments(*other)))


def synthesize_rows_from_moments(
    spark: SparkSession, moments: Moments, label: str
) -> DataFrame:
    """Build labelled ``features`` with the given moments, using two rows per principal axis, symmetric about the mean.

    Constant features are zeroed out, as they could otherwise get huge coefficients from rounding error.
    """
    norms = np.sqrt(moments.products.diagonal())
    scales = np.where(norms > 0, norms, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.products / np.outer(scales, scales)
    )
    offsets = (
        eigenvectors * np.sqrt(eigenvalues.clip(0) * len(norms) / moments.rows)
    ).T * norms
    values = moments.means + np.vstack([offsets, -offsets])
    synthetic_df = create_local_dataframe(
        spark,
        zip(values[:, -1], values[:, :-1] * (norms[:-1] > 0)),
        "y double, x array<double>",
    )
    return synthetic_df.select(
        col("y").alias(label), array_to_vector(col("x")).alias("features")
    )

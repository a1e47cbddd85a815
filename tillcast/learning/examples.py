"""Encoded datasets for each training strategy, and concurrency limits for model fitting."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numbers import columns_to_array, quoted
from tillcast.learning.encoding import Encoder
from tillcast.learning.growth import BinnedRows, can_grow
from tillcast.learning.moments import Moments, can_fit_from_moments, compute_moments
from tillcast.learning.recipes import Recipe
from tillcast.operators.quality import is_usable
from tillcast.operators.splits import get_train_test
from tillcast.operators.staging import pin
from tillcast.operators.summaries import with_date_features
from tillcast.schema import Roles
from tillcast.session import CONCURRENT_JOBS, TASK_ROWS, configure_reader_batch_size

_MAX_ROWS_PER_TASK = 250_000

# Sending a task's split statistics costs about as much as computing them from this many rows.
_ROWS_WORTH_A_TASK = 2_500

_ROWS_COMPARED = 100

# Above this many training rows, trees are trained on binned rows, using a fraction of MLlib's time and memory.
# Linear models are fitted from moments above the same threshold.
_MOST_ROWS_AS_VECTORS = 100_000

_active_fit_row_counts: list[int] = []
_fit_ended = threading.Condition()


@contextmanager
def room_to_fit(spark: SparkSession, rows: int) -> Iterator[None]:
    """Block until the cluster has capacity for a fit on ``rows`` rows. The limit is shared across the application.

    Each fit caches its own copy of the data. Small fits run concurrently to use otherwise idle cores; a fit that
    saturates the cluster gets exclusive use of its cores and memory. This affects only run time, never results.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _MAX_ROWS_PER_TASK
    max_concurrent_fits = CONCURRENT_JOBS.of(spark)
    active_counts = _active_fit_row_counts
    with _fit_ended:
        _fit_ended.wait_for(
            lambda: not active_counts
            or (
                sum(active_counts) + rows <= row_capacity
                and len(active_counts) < max_concurrent_fits
            )
        )
        active_counts.append(rows)
    try:
        yield
    finally:
        with _fit_ended:
            active_counts.remove(rows)
            _fit_ended.notify_all()


def repartition_for_fit(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Repartition and sort within partitions by ``key``, choosing the partition count for a fit on ``rows`` rows.

    MLlib samples by partition and row position. This layout depends only on the data, so a seed reproduces the same
    fit regardless of input files, cluster or configuration. Every task sends a large block of statistics on each
    pass, so the partition count grows with the square root of the row count, and faster only to cap partition size.
    """
    num_partitions = math.ceil(
        max(1, math.sqrt(rows / _ROWS_WORTH_A_TASK), rows / _MAX_ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


class Examples:
    """The usable rows of a train/test split, encoded for reuse across fits.

    The vocabulary is learned from all training rows, or from the dimension columns of ``categories`` if given.
    ``categories`` must include every usable training row.
    ``concurrent_fits`` is the number of fits expected to share the cluster. It affects only run time, never results.
    """

    def __init__(
        self,
        split_df: DataFrame,
        roles: Roles,
        categories: DataFrame | None = None,
        concurrent_fits: int = 1,
    ):
        self._fits_at_once = concurrent_fits
        self._given, self._held_out = get_train_test(split_df)
        categories = self._given if categories is None else categories
        self.encoder = Encoder.learn(categories, roles)
        self.given_rows = categories.count()
        if self.given_rows > _MOST_ROWS_AS_VECTORS:
            configure_reader_batch_size(split_df.sparkSession)
        self._kept = [roles.key, "side", *roles.dimensions, roles.label]
        self._inputs = self.encoder.usable_inputs(split_df, self._kept)
        self._stored: DataFrame | None = None
        self._binned: BinnedRows | None = None
        self._binned_fits = 0
        self._binned_test: DataFrame | None = None
        self._storing = threading.Lock()
        self._storing_test = threading.Lock()

    def are_binned_for(self, spec: Recipe) -> bool:
        """Return whether the model is fitted on ``binned`` rows rather than by MLlib."""
        return can_grow(spec) and self.given_rows > _MOST_ROWS_AS_VECTORS

    def are_condensed_for(self, spec: Recipe) -> bool:
        """Return whether the model is fitted from ``moments`` rather than individual rows."""
        return (
            can_fit_from_moments(spec, self.encoder)
            and self.given_rows > _MOST_ROWS_AS_VECTORS
        )

    def moments(self) -> Moments:
        """Compute the moments of all usable training rows."""
        self.encoder.check_width(self._given.sparkSession)
        return compute_moments(self._given, self.encoder)

    @contextmanager
    def binned(self) -> Iterator[BinnedRows]:
        """Yield the usable training rows, binned once and cached while any fit is using them."""
        with self._storing:
            self._binned = self._binned or BinnedRows.of(
                self._given, self.encoder, self.given_rows, self._fits_at_once
            )
            if not self._binned_fits:
                self._binned.blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            self._binned_fits += 1
        try:
            yield self._binned
        finally:
            with self._storing:
                self._binned_fits -= 1
                if not self._binned_fits:
                    self._binned.blocks.unpersist()

    def sides_for(self, spec: Recipe) -> tuple[DataFrame, DataFrame]:
        """Return the train and test DataFrames with key, dimension, label and ``features`` columns.

        For trees, the data is repartitioned and materialized once, so a partition lost during a fit is recovered in
        the same order and sampled identically. Linear fits only compute sums, so they read the table directly, unless
        it is small enough for a single task: repartitioning is then three times faster than a single-task read.

        Fits on binned rows or moments do not need ``features`` and receive the encoder's input columns instead.
        """
        if self.are_binned_for(spec) or self.are_condensed_for(spec):
            train_df, test_df = self._inputs_by_side
        elif spec.is_linear and self.given_rows > TASK_ROWS.of(
            self._inputs.sparkSession
        ):
            train_df, test_df = map(self.encoder.vectorize, self._inputs_by_side)
        else:
            train_df, test_df = get_train_test(self._laid_out())
        return train_df.drop("side"), test_df.drop("side")

    def unchecked_test_side(self) -> DataFrame:
        """Return the test set's ``unchecked_inputs`` with key, dimension and label columns."""
        return self.encoder.unchecked_inputs(self._held_out, self._kept).drop("side")

    def test_side_after(self, spec: Recipe) -> DataFrame:
        """Return the test set for a model just fitted from ``spec``. Binned tree models share one binned copy."""
        if self._binned is None or not self.are_binned_for(spec):
            return self.sides_for(spec)[1]
        with self._storing_test:
            if self._binned_test is None:
                self._binned_test = pin(
                    self._binned.coded(self.unchecked_test_side(), self.encoder)
                )
            return self._binned_test

    def constant_slots(self) -> list[int]:
        """Return the slots of numeric features that are constant and nonzero across all usable training rows.

        A small sample rules out nearly all features. The filter for rows that differ in a remaining candidate is
        pushed down to the scan, which skips Parquet row groups whose statistics show those features are constant.
        """
        roles = self.encoder.roles
        feature_names = self.encoder.numbers
        usable_df = with_date_features(self._given.filter(is_usable(roles)), roles.date)
        candidates, samples, predicate = range(len(feature_names)), [], "true"
        while candidates and (
            rows := usable_df.filter(predicate)
            .select(columns_to_array(feature_names))
            .take(_ROWS_COMPARED)
        ):
            samples += [values for (values,) in rows]
            candidates = [
                index
                for index in candidates
                if all(values[index] == samples[0][index] != 0 for values in samples)
            ]
            predicate = " OR ".join(
                f"{quoted(feature_names[index])} <> {samples[0][index]!r}D"
                for index in candidates
            )
        return [self.encoder.indicator_count + index for index in candidates]

    @cached_property
    def _inputs_by_side(self) -> list[DataFrame]:
        """Train and test inputs. Spark applies filters in order, so splitting first avoids validating the other set."""
        return [
            self.encoder.usable_inputs(df, self._kept)
            for df in (self._given, self._held_out)
        ]

    def _laid_out(self) -> DataFrame:
        with self._storing:
            if self._stored is None:
                partitioned_df = repartition_for_fit(
                    self._inputs, self.encoder.roles.key, self.given_rows
                )
                self._stored = pin(self.encoder.vectorize(partitioned_df))
            return self._stored

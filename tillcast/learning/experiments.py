"""Fit and evaluate models on a train/test split, caching the results so that later jobs can skip refitting."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillcast.learning.examples import Examples
from tillcast.learning.models import FittedModel
from tillcast.learning.recipes import Recipe, Search, make_cache_key
from tillcast.learning.tuning import (
    average_fold_errors,
    fold_errors,
    out_of_fold_predictions,
)
from tillcast.operators.evaluation import error_metrics
from tillcast.operators.reshape import union_all
from tillcast.operators.splits import get_train_test
from tillcast.schema import RESTAURANT_ROLES, Roles
from tillcast.session import run_concurrently
from tillcast.sources.folders import Folder

log = logging.getLogger(__name__)


class Trial:
    """A fitted model saved on disk, with its test predictions and metrics."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.figures = folder.read_json("figures")
        self.name = self.figures["model"]

    def model(self) -> FittedModel:
        """Load the model and its encoder for scoring new rows."""
        return FittedModel.load(self.folder / "model")

    def predictions(self) -> DataFrame:
        """Return the key, dimensions, label and prediction for each usable test row."""
        return self.folder.read_table("predictions")

    def weights(self) -> DataFrame:
        """See ``FittedModel.weights``."""
        return self.folder.read_table("weights")

    def metrics(self) -> DataFrame:
        """Return a single row with the model name, usable train and test row counts, and test metrics."""
        return self.folder.read_table("metrics")


@dataclass(frozen=True)
class TuningResult:
    """Grid search results: each candidate's per-fold and average error, and the refitted best model."""

    fold_errors: DataFrame
    candidates: DataFrame
    winner: Trial

    def summary(self) -> DataFrame:
        """Return one row per candidate, with test metrics populated for the best one only."""
        metrics = self.winner.figures
        count_cols = (
            lit(metrics[name]).cast("bigint").alias(name)
            for name in ("train_rows", "test_rows")
        )
        metric_cols = (
            when(col("is_best"), lit(metrics[name]).cast("double")).alias(
                f"test_{name}"
            )
            for name in ("rmse", "mae", "r2")
        )
        return self.candidates.select(
            "max_depth", "tree_count", *count_cols, "avg_rmse", "is_best", *metric_cols
        )


class Experiment:
    """Fits models on the training set of a split DataFrame and evaluates them on its test set.

    Results are cached in ``folder``, keyed by their settings, and reused instead of refitted.
    The folder must therefore be dedicated to this dataset and split.
    """

    def __init__(
        self, split_df: DataFrame, folder: Folder, roles: Roles = RESTAURANT_ROLES
    ):
        self._split = split_df
        self._folder = folder
        self._roles = roles
        self._examples: Examples | None = None
        self._preparing = threading.Lock()

    def trial(self, spec: Recipe) -> Trial:
        """Fit and evaluate a single model."""
        trial = Trial(
            self._entry(spec.name, spec.identity()).build_once(partial(self._run, spec))
        )
        log.info("test result: %s", trial.figures)
        return trial

    def trials(self, specs: Sequence[Recipe]) -> list[Trial]:
        """Run several trials on a shared encoded dataset, concurrently as cluster capacity allows."""
        return run_concurrently(
            self._folder.spark, (partial(self.trial, spec) for spec in specs)
        )

    def out_of_fold(self, spec: Recipe, num_folds: int) -> DataFrame:
        """See ``out_of_fold_predictions``. The test set is not used."""

        def write_predictions(output_folder: Folder) -> None:
            train_df, _ = get_train_test(self._split)
            output_folder.write_table(
                "predictions",
                out_of_fold_predictions(train_df, spec, num_folds, self._roles),
            )

        return (
            self._entry("folds", (spec.identity(), num_folds))
            .build_once(write_predictions)
            .read_table("predictions")
        )

    def cross_validate(self, grid: Search) -> DataFrame:
        """Return each candidate's RMSE on each fold of the training set. The test set is not used."""

        def write_fold_errors(output_folder: Folder) -> None:
            train_df, _ = get_train_test(self._split)
            output_folder.write_table(
                "fold_errors", fold_errors(train_df, grid, self._roles)
            )

        return (
            self._entry("search", grid.identity())
            .build_once(write_fold_errors)
            .read_table("fold_errors")
        )

    def tune(self, grid: Search) -> TuningResult:
        """Cross-validate, then refit the best candidate on the full training set."""
        errors_df = self.cross_validate(grid)
        candidates_df = average_fold_errors(errors_df)
        best = candidates_df.filter("is_best").first()
        return TuningResult(
            errors_df,
            candidates_df,
            self.trial(grid.candidate(best.max_depth, best.tree_count)),
        )

    def _entry(self, name: str, identity: tuple) -> Folder:
        return self._folder / make_cache_key(name, identity, self._roles)

    def _prepared_examples(self) -> Examples:
        with self._preparing:
            self._examples = self._examples or Examples(self._split, self._roles)
            return self._examples

    def _run(self, spec: Recipe, folder: Folder) -> None:
        dataset = self._prepared_examples()
        model = FittedModel.fit(spec, dataset)

        def evaluate() -> None:
            predictions_df = folder.write_table(
                "predictions", model.predict(dataset.test_side_after(spec))
            )
            errors_df = error_metrics(predictions_df, self._roles.label).drop(
                "row_count"
            )
            row_counts = {
                "train_rows": model.train_rows,
                "test_rows": predictions_df.count(),
            }
            count_cols = (
                lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            )
            metrics_df = folder.write_table(
                "metrics",
                errors_df.select(lit(spec.name).alias("model"), *count_cols, "*"),
            )
            details = {"intercept": model.intercept, "settings": dict(spec.settings)}
            folder.write_json("figures", metrics_df.first().asDict() | details)

        steps = [
            evaluate,
            lambda: model.save(folder / "model"),
            lambda: folder.write_table("weights", model.weights()),
        ]
        run_concurrently(folder.spark, steps)


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the lowest test RMSE, or None if no trial has an RMSE."""
    evaluated_trials = (trial for trial in trials if trial.figures["rmse"] is not None)
    return min(evaluated_trials, key=lambda trial: trial.figures["rmse"], default=None)


def compare_trials(trials: Sequence[Trial], beside: Sequence[Trial] = ()) -> DataFrame:
    """Return each trial's metrics with an ``is_best`` flag. Trials in ``beside`` are included but never marked best."""
    best_trial = select_best_trial(trials)
    return union_all(
        trial.metrics().withColumn("is_best", lit(trial is best_trial))
        for trial in [*trials, *beside]
    )

"""Cross-validation for a single model, and grid search over the depth and tree count of boosted trees."""

import math
from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, avg, col, lit

from tillcast.learning.examples import Examples
from tillcast.learning.models import FittedModel, compute_squared_errors
from tillcast.learning.recipes import Recipe, Search
from tillcast.operators.quality import is_usable
from tillcast.operators.ranking import rank_small_groups
from tillcast.operators.reshape import union_all
from tillcast.operators.splits import random_folds, with_split
from tillcast.operators.staging import pin
from tillcast.schema import Roles
from tillcast.session import CONCURRENT_JOBS, Result, run_concurrently
from tillcast.sources.tables import create_local_dataframe


def fold_errors(train: DataFrame, grid: Search, roles: Roles) -> DataFrame:
    """Compute each candidate's RMSE on each fold, with encodings and trees fitted on the other folds.

    Boosting adds one tree at a time, so a smaller ensemble is a prefix of a larger one. One fit per fold and depth
    therefore covers all tree counts, whereas ``CrossValidator`` would re-encode and refit for each. A fold without
    usable rows has a null RMSE.
    """
    spark = train.sparkSession

    def evaluate_fold(fold: int, dataset: Examples) -> list[tuple]:
        by_depth = zip(grid.depths, _rmse_by_depth(dataset, grid))
        return [
            (depth, tree_count, fold, rmse)
            for depth, errors in by_depth
            for tree_count, rmse in errors.items()
        ]

    by_fold = _map_folds(
        train, train, grid.folds, roles, evaluate_fold, len(grid.depths)
    )
    return create_local_dataframe(
        spark, chain(*by_fold), "max_depth int, tree_count int, fold int, rmse double"
    )


def out_of_fold_predictions(
    train: DataFrame, spec: Recipe, num_folds: int, roles: Roles
) -> DataFrame:
    """Return each usable row's key, ``fold``, label and ``prediction`` from a model fitted only on the other folds."""

    def predict_fold(fold: int, dataset: Examples) -> DataFrame:
        _, held_out = dataset.sides_for(spec)
        predictions = FittedModel.fit(spec, dataset).predict(held_out)
        return predictions.select(
            roles.key, lit(fold).alias("fold"), roles.label, "prediction"
        )

    # Filtering to usable rows reads every measure, so do it once and reuse the result to encode all folds.
    categories = pin(
        train.filter(is_usable(roles)).select(roles.key, *roles.dimensions)
    )
    return union_all(_map_folds(train, categories, num_folds, roles, predict_fold))


def _map_folds(
    train: DataFrame,
    categories: DataFrame,
    num_folds: int,
    roles: Roles,
    fold_fn: Callable[[int, Examples], Result],
    fits_per_fold: int = 1,
) -> list[Result]:
    """Run ``fold_fn`` concurrently for each fold, on a dataset that uses that fold as its test split.

    Encodings are fitted on the other folds of ``categories``, which holds the keys and dimensions of eligible rows.
    """
    train_folds, category_folds = (
        random_folds(df, roles.key, num_folds) for df in (train, categories)
    )
    concurrent_fits = min(
        num_folds * fits_per_fold, CONCURRENT_JOBS.of(train.sparkSession)
    )

    def run_fold(fold: int) -> Result:
        is_test = col("fold") == fold
        return fold_fn(
            fold,
            Examples(
                with_split(train_folds, is_test),
                roles,
                category_folds.filter(~is_test),
                concurrent_fits,
            ),
        )

    return run_concurrently(
        train.sparkSession, (partial(run_fold, fold) for fold in range(num_folds))
    )


def _rmse_by_depth(dataset: Examples, grid: Search) -> list[dict[int, float | None]]:
    specs = [grid.candidate(depth, max(grid.tree_counts)) for depth in grid.depths]
    train, test = dataset.sides_for(specs[0])
    if train.isEmpty() or test.isEmpty():
        return [dict.fromkeys(grid.tree_counts) for _ in specs]
    models = run_concurrently(
        train.sparkSession, (partial(FittedModel.fit, spec, dataset) for spec in specs)
    )
    held_out = (
        dataset.unchecked_test_side() if dataset.are_binned_for(specs[0]) else test
    )
    by_depth = compute_squared_errors(models, held_out, grid.tree_counts)
    return [
        {tree_count: math.sqrt(errors[tree_count]) for tree_count in grid.tree_counts}
        for errors in by_depth
    ]


def average_fold_errors(errors: DataFrame) -> DataFrame:
    """Average each candidate's RMSE across folds and flag the lowest as ``is_best``. Ties go to the smaller model."""
    # Decimal addition is order-independent, so candidates with the same fold errors tie on every run.
    average = avg(col("rmse").try_cast("decimal(34,12)")).cast("double")
    averages = errors.groupBy("max_depth", "tree_count").agg(average.alias("avg_rmse"))
    ranked = rank_small_groups(
        averages, [asc_nulls_last("avg_rmse"), "max_depth", "tree_count"], [], "_rank"
    )
    return ranked.withColumn("is_best", col("_rank") == 1).drop("_rank")

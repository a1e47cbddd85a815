"""Correlation matrices in long format, with one row per pair of columns.

Pearson correlations are rounded to 6 decimals, and are null with fewer than two rows or if either column is constant.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillcast.functions.numbers import (
    CORRELATION_DECIMALS,
    is_finite,
    columns_to_array,
    pearson,
)
from tillcast.operators.reshape import column_names, union_all
from tillcast.operators.staging import limit_partitions
from tillcast.sources.tables import create_local_dataframe

Batches = Iterator[pa.RecordBatch]

_MOMENTS_SCHEMA = (
    "a int, b int, rows bigint, moment_ab double, moment_aa double, moment_bb double, "
    "mean_a double, mean_b double, low_a double, low_b double, high_a double, high_b double"
)


def pairwise_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns, including the diagonal, over the rows where both are finite.

    Intended for a few columns. For hundreds, use ``complete_case_correlation_matrix``.
    """
    cells = list(combinations_with_replacement(range(len(columns)), 2))
    upper_triangle_sql = ", ".join(
        f"struct({cell}, {a}, {b})" for cell, (a, b) in enumerate(cells)
    )
    correlations = (
        df.select(columns_to_array(columns).alias("values"))
        .selectExpr("values", f"inline(array({upper_triangle_sql})) AS (cell, a, b)")
        .selectExpr("cell", "values[a] AS x", "values[b] AS y")
        .filter(is_finite("x") & is_finite("y"))
        .groupBy("cell")
        .agg(count("*").alias("pair_count"), pearson("x", "y").alias("correlation"))
    )
    ordered_pairs = {
        (cell, columns[a], columns[b])
        for cell, pair in enumerate(cells)
        for a, b in (pair, pair[::-1])
    }
    all_pairs = create_local_dataframe(
        df.sparkSession,
        sorted(ordered_pairs),
        "cell int, column_a string, column_b string",
    )
    return (
        all_pairs.join(broadcast(correlations), "cell", "left")
        .fillna({"pair_count": 0})
        .drop("cell")
    )


def complete_case_correlation_matrix(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Correlate each pair of distinct columns once, in the given order, over the rows where all columns are finite.

    Each task reduces its partition to co-moments with one matrix product per batch. Spark then merges these partial
    aggregates per pair, adding the between-partition variation to the within-partition variation.
    """
    moments = (
        limit_partitions(df)
        .select(columns_to_array(columns))
        .mapInArrow(_make_moment_reducer(len(columns)), _MOMENTS_SCHEMA)
    )
    # List every pair explicitly so that it appears in the output even when there are no complete rows.
    all_pairs = create_local_dataframe(
        df.sparkSession, combinations(range(len(columns)), 2), "a int, b int"
    )
    pair_window = Window.partitionBy("a", "b")

    def mean_delta(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(col("rows") * mean).over(pair_window) / F.sum("rows").over(
            pair_window
        )

    def pool_moments(left: str, right: str) -> Column:
        return F.sum(expr(f"moment_{left}{right} + rows * gap_{left} * gap_{right}"))

    both_non_constant = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    correlation = try_divide(
        pool_moments("a", "b"),
        sqrt(pool_moments("a", "a")) * sqrt(pool_moments("b", "b")),
    )
    return (
        union_all([moments, all_pairs])
        .withColumns({"gap_a": mean_delta("a"), "gap_b": mean_delta("b")})
        .groupBy("a", "b")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            when(both_non_constant, F.round(correlation, CORRELATION_DECIMALS)).alias(
                "correlation"
            ),
        )
        .select(
            column_names(columns, "a").alias("column_a"),
            column_names(columns, "b").alias("column_b"),
            "row_count",
            "correlation",
        )
    )


def _make_moment_reducer(num_cols: int) -> Callable[[Batches], Batches]:
    """Build the per-partition reducer. Nested functions are pickled by value, so executors do not need this package."""

    def reduce_to_moments(batches: Batches) -> Batches:
        row_count, shift = 0, None
        sums = np.zeros(num_cols)
        products = np.zeros((num_cols, num_cols))
        mins = np.full(num_cols, np.inf)
        maxs = np.full(num_cols, -np.inf)
        for batch in batches:
            block = (
                batch.column(0)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_cols)
            )
            block = block[np.isfinite(block).all(axis=1)]
            if not len(block):
                continue
            mins = np.minimum(mins, block.min(axis=0))
            maxs = np.maximum(maxs, block.max(axis=0))
            # Shift by an approximate mean to avoid losing precision on columns with a large mean and small variance.
            shift = block.mean(axis=0) if shift is None else shift
            block -= shift
            row_count += len(block)
            sums += block.sum(axis=0)
            products += block.T @ block
        if row_count:
            a, b = (index.astype("int32") for index in np.triu_indices(num_cols, 1))
            moments = products - np.outer(sums, sums) / row_count
            means = shift + sums / row_count
            stats = {"a": a, "b": b, "rows": np.full(len(a), row_count)}
            stats |= {
                "moment_ab": moments[a, b],
                "moment_aa": moments[a, a],
                "moment_bb": moments[b, b],
            }
            for name, per_column in (("mean", means), ("low", mins), ("high", maxs)):
                stats |= {f"{name}_a": per_column[a], f"{name}_b": per_column[b]}
            yield pa.record_batch(stats)

    return reduce_to_moments

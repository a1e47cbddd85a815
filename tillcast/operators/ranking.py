"""Ranks and running totals over groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillcast.operators.lookups import join_lookup
from tillcast.operators.staging import pin, stage
from tillcast.session import TASK_ROWS

SortOrder = Sequence[Column | str]


def descending_order(metric: Column | str, *tiebreakers: str) -> list[Column]:
    """Build a sort order of ``metric`` descending, then ``tiebreakers`` ascending, all with nulls last."""
    return [desc_nulls_last(metric), *map(asc_nulls_last, tiebreakers)]


def with_running_total(
    df: DataFrame,
    weight: Column | str,
    order_by: SortOrder,
    by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of ``weight``. ``order_by`` must have no ties within a group.

    A window sorts each group in one task, so it is used directly only when the row count fits one task. Larger
    inputs are range partitioned, and each partition's running total is offset by the total of the preceding ones.
    """
    staged = stage(df)
    num_partitions = math.ceil(staged.rows / TASK_ROWS.of(df.sparkSession))
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if num_partitions <= 1:
        return staged.frame.withColumn(
            output_col, F.sum(weight).over(running_window.partitionBy(*by))
        )

    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitioning.
    partition_key = struct(*by, spark_partition_id().alias("_range"))
    partitioned_df = pin(
        staged.frame.repartitionByRange(num_partitions, *by, *order_by).withColumn(
            "_run", partition_key
        )
    )
    offset_window = (
        Window.partitionBy(*(col("_run")[key] for key in by))
        .orderBy("_run._range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy("_run")
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_run",
            coalesce(F.sum("_total").over(offset_window), lit(0)).alias("_offset"),
        )
    )
    return (
        partitioned_df.withColumn(
            output_col, F.sum(weight).over(running_window.partitionBy("_run"))
        )
        .join(offsets.hint("merge"), "_run")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_run", "_offset")
    )


def rank_rows(
    df: DataFrame, order_by: SortOrder, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, lit(1), order_by, by, output_col).withColumn(
        output_col, col(output_col).cast("int")
    )


def rank_small_groups(
    df: DataFrame, order_by: SortOrder, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers like ``rank_rows``, for groups known to be small, such as one row per column or model."""
    return df.withColumn(
        output_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, n: int, order_by: SortOrder, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Each task keeps only its local top ``n`` before shuffling."""
    if not by:
        return rank_small_groups(
            df.orderBy(*order_by).limit(n), order_by, by, output_col
        )
    return rank_small_groups(df, order_by, by, output_col).filter(col(output_col) <= n)


def count_dominating_rows(
    df: DataFrame, higher: str, lower: str, output_col: str = "beaten_by"
) -> DataFrame:
    """Add the number of rows that Pareto-dominate each row, maximizing ``higher`` and minimizing ``lower``.

    With the distinct points sorted by ``higher`` descending, a point is dominated by the preceding points whose
    ``lower`` is no greater. As in merge sort, the sequence is split into blocks of 2, 4, 8... points, and any two
    points lie in opposite halves of exactly one block. A running total per block, ordered by ``lower``, therefore
    counts all dominating rows using O(n log n) intermediate rows and no pairwise comparison.
    """
    staged = stage(df)
    points = staged.frame.groupBy(higher, lower).agg(count("*").alias("_copies"))
    ranked_points = with_running_total(
        points, lit(1), [desc(higher), lower], [], "_place"
    )
    blocks = ranked_points.withColumn(
        "_level", explode(sequence(lit(0), lit(staged.rows.bit_length())))
    ).selectExpr(
        "*",
        "shiftright(_place, _level + 1) AS _block",
        "getbit(_place, _level) = 1 AS _in_later_half",
    )
    first_half_weight = when(col("_in_later_half"), 0).otherwise(col("_copies"))
    counts = (
        with_running_total(
            blocks, first_half_weight, [lower, "_place"], ["_level", "_block"], "_ahead"
        )
        .filter("_in_later_half")
        .groupBy(higher, lower)
        .agg(F.sum("_ahead").alias(output_col))
    )
    return join_lookup(staged.frame, counts, [higher, lower]).select(
        *df.columns, output_col
    )

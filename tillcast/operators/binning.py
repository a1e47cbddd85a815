"""Fixed-size aggregates for charts: histograms, and density grids in place of scatter plots.

Each takes one pass to compute the range and one to count. Group keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillcast.functions.numbers import bin_index, is_finite
from tillcast.operators.lookups import join_lookup

NUM_BINS = 40


def histogram(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    num_bins: int = NUM_BINS,
) -> DataFrame:
    """Return the edges, row count and group range of each equal-width bin per group, including empty bins.

    A group whose finite values are all equal has only bin 0. A group with no finite values has no rows.
    """
    values = df.filter(is_finite(value_col)).select(*group_cols, value_col)
    low, high = col("min_value"), col("max_value")
    ranges = values.groupBy(*group_cols).agg(
        F.min(value_col).alias("min_value"), F.max(value_col).alias("max_value")
    )
    counts = (
        join_lookup(values, ranges, group_cols)
        .groupBy(
            *group_cols,
            low,
            high,
            bin_index(value_col, low, high, num_bins).alias("bin"),
        )
        .count()
        .groupBy(*group_cols, low, high)
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias(
                "_count_by_bin"
            )
        )
    )
    all_bins = sequence(lit(0), when(high > low, num_bins - 1).otherwise(0))
    return counts.withColumn("bin", explode(all_bins)).select(
        *group_cols,
        "bin",
        (low + col("bin") * (high - low) / num_bins).alias("bin_low"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("bin_high"),
        low,
        high,
        coalesce(try_element_at("_count_by_bin", col("bin")), lit(0)).alias(
            "row_count"
        ),
    )


def with_grid_cells(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    shared_scale: bool = False,
    num_bins: int = NUM_BINS,
) -> DataFrame:
    """Keep rows where both values are finite and add their grid cell as ``x_bin`` and ``y_bin``.

    Each group has its own axes. With ``shared_scale`` both span the same range, so equal values lie on the
    diagonal.
    """
    points = df.filter(is_finite(x) & is_finite(y))
    lows = (F.min(x), F.min(y))
    highs = (F.max(x), F.max(y))
    if shared_scale:
        lows = [least(*lows)] * 2
        highs = [greatest(*highs)] * 2
    ranges = (
        points.groupBy(*group_cols)
        .agg(*lows, *highs)
        .toDF(*group_cols, "_x_low", "_y_low", "_x_high", "_y_high")
    )
    return (
        join_lookup(points, ranges, group_cols)
        .withColumns(
            {
                "x_bin": bin_index(x, "_x_low", "_x_high", num_bins),
                "y_bin": bin_index(y, "_y_low", "_y_high", num_bins),
            }
        )
        .drop("_x_low", "_y_low", "_x_high", "_y_high")
    )


def density_grid(
    df: DataFrame,
    x: str,
    y: str,
    group_cols: Sequence[str] = (),
    shared_scale: bool = False,
    num_bins: int = NUM_BINS,
) -> DataFrame:
    """Return the row count and centroid (``x_mean``, ``y_mean``) of each non-empty grid cell per group."""
    return (
        with_grid_cells(
            df.select(*group_cols, x, y), x, y, group_cols, shared_scale, num_bins
        )
        .groupBy(*group_cols, "x_bin", "y_bin")
        .agg(
            count("*").alias("row_count"),
            avg(x).alias("x_mean"),
            avg(y).alias("y_mean"),
        )
    )

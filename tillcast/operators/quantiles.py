"""Distributed quartiles, box plot statistics and outlier detection that never collect a group into one task."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    when,
)

from tillcast.functions.numbers import is_finite
from tillcast.operators.lookups import join_lookup
from tillcast.operators.ranking import with_running_total
from tillcast.operators.reshape import (
    with_column_names,
    unpivot_columns,
    unpivot_dimensions,
    union_all,
)
from tillcast.operators.staging import StagedFrame, limit_partitions, stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The rank error of an approximate quartile is at most this fraction of the group size, plus one.
RANK_ERROR = 0.0001

# Distance from the quartiles to the Tukey fences, in interquartile ranges.
IQR_MULTIPLIER = 1.5

# Veltkamp's splitting with this factor rounds a double to nine significant bits, unless the product overflows.
_SPLITTER, _LARGEST_SPLIT = 2.0**44 + 1, 1e290


def approx_quartile_exprs(
    value_col: str, rank_error: float = RANK_ERROR
) -> list[Column]:
    """Build aggregates for the three quartiles from one sketch. Each is an observed value within the rank error."""
    # Use half the error tolerance, because the sketch rounds up both the target rank and its own error.
    quartiles = percentile_approx(
        value_col, list(QUARTILES.values()), round(2 / rank_error)
    )
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def approx_quartiles(
    df: DataFrame, value_col: str, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute the exact count and approximate quartiles of the finite values in one pass."""
    finite_df = limit_partitions(df).filter(is_finite(value_col))
    return finite_df.agg(
        count("*").alias("value_count"), *approx_quartile_exprs(value_col, rank_error)
    )


def exact_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute the count and linearly interpolated quartiles for each group with non-null keys.

    Spark's ``percentile`` holds a whole group in one task. To avoid that, the first pass counts values in narrow
    buckets to find the buckets containing the quartiles. The second pass counts each distinct value in those
    buckets only, and a distributed running total locates the values at the target positions.
    """
    buckets = stage(
        _find_candidate_buckets(
            df, value_col, by, map(_quantile_position, QUARTILES.values())
        )
    )
    grouped = _get_candidate_values(buckets, df, value_col, by).groupBy(
        *by, "value_count"
    )
    return grouped.agg(
        *(
            _interpolate(value_col, share).alias(name)
            for name, share in QUARTILES.items()
        )
    )


def order_statistics(
    df: DataFrame, value_col: str, by: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's count of finite values and the values at the given sorted positions, including null keys.

    Positions are 0-based expressions over ``value_count``. Uses the same algorithm as ``exact_quartiles``.
    """
    keyed_df = df.select(struct(*by).alias("_group"), value_col)
    buckets = stage(
        _find_candidate_buckets(keyed_df, value_col, ["_group"], positions.values())
    )
    grouped = _get_candidate_values(buckets, keyed_df, value_col, ["_group"]).groupBy(
        "_group", "value_count"
    )
    stats = grouped.agg(
        *(
            _value_at(value_col, position).alias(name)
            for name, position in positions.items()
        )
    )
    return stats.select("_group.*", "value_count", *positions)


def group_quartiles(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's count and quartiles, taking the lower value instead of interpolating.

    A sketch per group would take one pass instead of two, but Spark falls back to sort-based aggregation beyond
    128 groups.
    """
    return order_statistics(
        df,
        value_col,
        by,
        {name: floor(_quantile_position(share)) for name, share in QUARTILES.items()},
    )


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max and quartiles per ``feature``, taking the lower value instead of interpolating.

    Uses the same algorithm as ``exact_quartiles``, which on hundreds of columns is several times faster than a
    sketch per column. The first pass resolves columns with single-value buckets, such as counts, ratings and flags,
    so the second pass reads only the remaining columns.
    """
    by = ["position"]
    buckets = stage(
        _find_candidate_buckets(
            unpivot_columns(df, columns),
            "value",
            by,
            map(_quantile_position, QUARTILES.values()),
        )
    )
    unresolved = sorted(
        {
            row.position
            for row in _filter_multi_value_buckets(buckets).frame.select(*by).collect()
        }
    ) or [0]
    long_df = unpivot_columns(df, [columns[position] for position in unresolved])
    stats = (
        _get_candidate_values(
            buckets,
            long_df.withColumn("position", get(lit(unresolved), "position")),
            "value",
            by,
        )
        .groupBy(*by, "value_count")
        .agg(
            F.min("min_value").alias("min_value"),
            *(
                _value_at("value", floor(_quantile_position(share))).alias(name)
                for name, share in QUARTILES.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )
    return (
        with_column_names(stats, columns, "feature")
        .fillna({"value_count": 0})
        .drop("position")
    )


def _quantile_position(share: float) -> Column:
    """Return the 0-based, possibly fractional position of a quantile in the group's sorted values."""
    return share * (col("value_count") - 1)


def _with_buckets(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Select the finite values and assign each a bucket (``_band``), with 256 buckets per power of two."""
    clamped = greatest(least(value_col, lit(_LARGEST_SPLIT)), lit(-_LARGEST_SPLIT))
    bucket = clamped * _SPLITTER - (clamped * _SPLITTER - clamped)
    return df.filter(is_finite(value_col)).select(*by, value_col, bucket.alias("_band"))


def _find_candidate_buckets(
    df: DataFrame, value_col: str, by: Sequence[str], positions: Iterable[Column]
) -> DataFrame:
    """Return the buckets covering the floor or ceiling of any target position, with the group's count, min and max.

    A bucket covers sorted positions ``[_start, _end)`` and values ``[_low, _high]``. The window runs over buckets
    rather than input rows: typically a few thousand, and about a million for the full range of doubles.
    """
    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("_size").over(group_window.orderBy("_band"))
    conditions = (
        (position > col("_start") - 1) & (position < col("_end"))
        for position in positions
    )
    return (
        _with_buckets(df, value_col, by)
        .groupBy(*by, "_band")
        .agg(
            count("*").alias("_size"),
            F.min(value_col).alias("_low"),
            F.max(value_col).alias("_high"),
        )
        .withColumns(
            {
                "_start": cumulative_count - col("_size"),
                "_end": cumulative_count,
                "value_count": F.sum("_size").over(group_window),
                "min_value": F.min("_low").over(group_window),
                "max_value": F.max("_high").over(group_window),
            }
        )
        .filter(reduce(or_, conditions))
    )


def _filter_multi_value_buckets(buckets: StagedFrame) -> StagedFrame:
    """Keep the buckets that contain more than one distinct value."""
    return replace(buckets, frame=buckets.frame.filter("_low < _high"))


def _get_candidate_values(
    buckets: StagedFrame, df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the distinct values in the buckets, each with its inclusive cumulative count in the group (``_end``)."""
    value_counts = (
        join_lookup(
            _with_buckets(df, value_col, by),
            _filter_multi_value_buckets(buckets),
            [*by, "_band"],
        )
        .groupBy(*by, "value_count", "_start", value_col)
        .agg(count("*").alias("_copies"))
    )
    cumulative_df = with_running_total(
        value_counts, "_copies", [value_col], [*by, "_start"], "_within_band"
    )
    return union_all(
        [
            cumulative_df.withColumn("_end", expr("_start + _within_band")),
            buckets.frame.withColumnRenamed("_high", value_col),
        ]
    )


def _value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate that selects the candidate value at an integer position."""
    return F.min(when(col("_end") > position, col(value_col)))


def _interpolate(value_col: str, share: float) -> Column:
    position = _quantile_position(share)
    lower = _value_at(value_col, floor(position))
    upper = _value_at(value_col, ceil(position))
    return lower + (upper - lower) * (position - floor(position))


def with_fences(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add each group's quartiles and Tukey fences, keeping only rows with a finite value and non-null keys."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    joined_df = join_lookup(
        df.filter(is_finite(value_col)), exact_quartiles(df, value_col, by), by
    )
    return joined_df.withColumns(
        {"fence_low": col("q1") - margin, "fence_high": col("q3") + margin}
    )


def box_summaries(
    df: DataFrame, value_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute box plot statistics per non-null category and overall (dimension ``all``, category ``*``)."""
    by = ["dimension", "category"]
    with_overall = df.select(value_col, lit("*").alias("all"), *dimensions)
    long_df = unpivot_dimensions(
        with_overall, ["all", *dimensions], [value_col]
    ).dropna(subset="category")
    is_inlier = col(value_col).between(col("fence_low"), col("fence_high"))
    return (
        with_fences(long_df, value_col, by)
        .groupBy(*by, "value_count", *QUARTILES)
        .agg(
            F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
            F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )


def find_outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return the rows strictly outside their group's fences, with the ``direction`` and the ``fence`` crossed."""
    is_low_outlier = col(value_col) < col("fence_low")
    return (
        with_fences(df, value_col, by)
        .filter(is_low_outlier | (col(value_col) > col("fence_high")))
        .select(
            *df.columns,
            when(is_low_outlier, "low").otherwise("high").alias("direction"),
            when(is_low_outlier, col("fence_low"))
            .otherwise(col("fence_high"))
            .alias("fence"),
        )
    )

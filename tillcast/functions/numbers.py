"""Finite-value checks, numeric array helpers, and statistics that handle degenerate input."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    count,
    covar_pop,
    expr,
    floor,
    least,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Round correlations so that equal values tie regardless of floating-point summation order.
CORRELATION_DECIMALS = 6


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, treating dots literally. A Column is returned unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Never returns null, and supports Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def columns_to_array(columns: Iterable[str], data_type: str = "double") -> Column:
    """Combine columns into an array using one SQL expression, which is much faster to build than one Column each."""
    return expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<{data_type}>)")


def all_finite(values: Column | str) -> Column:
    """Check that an array contains only finite numbers.

    NaN sorts above infinity, and ``array_contains`` returns null if there is no match and the array contains a null.
    Two compiled loops therefore detect null, NaN and both infinities without an interpreted lambda.
    """
    return (
        (array_max(values) < math.inf) & ~array_contains(values, -math.inf)
    ).eqNullSafe(True)


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the group has at least two distinct values.

    Variance is unreliable here, as merging partial aggregates can give a constant column a tiny positive variance.
    """
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: compute the sample standard deviation; exactly 0 if constant, null for fewer than two values."""
    return when(is_non_constant(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: compute the rounded Pearson correlation of two non-null columns; null if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y),
        F.round(correlation, CORRELATION_DECIMALS),
    )


def bin_index(
    value: Column | str, low: Column | str, high: Column | str, num_bins: int
) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes ``high``; an empty range maps to bin 0."""
    value, low, high = (
        as_column(column).cast("double") for column in (value, low, high)
    )
    index = least(floor(num_bins * (value - low) / (high - low)), lit(num_bins - 1))
    return when(high > low, index).otherwise(0).cast("int")

"""Descriptive statistics of numeric columns, overall and by category. Statistics use finite values only."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, kurtosis, skewness, when

from tillcast.functions.dates import AS_OF, date_features, parse_strict_date
from tillcast.functions.numbers import (
    finite_or_null,
    is_finite,
    sample_std,
    is_non_constant,
)
from tillcast.operators.reshape import with_column_names, unpivot_columns


def with_date_features(
    frame: DataFrame, column: str = "open_date", as_of: date = AS_OF
) -> DataFrame:
    """Parse a date column in place and add its year, month and age in days. This operation is idempotent."""
    return frame.withColumn(column, parse_strict_date(column)).withColumns(
        date_features(column, as_of)
    )


def moments(frame: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, population skewness, excess kurtosis and any ``extra_aggs``."""
    return frame.filter(is_finite(column)).agg(
        count("*").alias("value_count"),
        avg(column).alias(f"avg_{column}"),
        sample_std(column).alias(f"std_{column}"),
        F.min(column).alias(f"min_{column}"),
        F.max(column).alias(f"max_{column}"),
        when(is_non_constant(column), skewness(column)).alias("skewness"),
        when(is_non_constant(column), kurtosis(column)).alias("kurtosis"),
        *extra_aggs,
    )


def describe_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count, mean, sample stddev, min and max of its finite values."""
    stats = (
        unpivot_columns(frame, columns)
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(
            count("*").alias("value_count"),
            avg("value").alias("mean_value"),
            sample_std("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        with_column_names(stats, columns, "column_name")
        .fillna({"value_count": 0})
        .drop("position")
    )


def mean_by(
    frame: DataFrame, by: Sequence[str], label: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count, any ``extra_aggs`` and the unrounded mean of the label for each group."""
    return frame.groupBy(*by).agg(
        count("*").alias("row_count"),
        *extra_aggs,
        avg(finite_or_null(label)).alias(f"avg_{label}"),
    )

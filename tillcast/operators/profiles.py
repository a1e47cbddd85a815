"""Summary statistics for a dollar amount by category and by combination of categories.

Strings are matched exactly and null is its own category. Row counts include all rows in a group; amount statistics
use only finite values and are rounded half up to cents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stddev_samp, struct, try_divide, when

from tillcast.functions.money import to_cents, to_dollars, mean_amount
from tillcast.functions.numbers import finite_or_null, is_finite
from tillcast.operators.ranking import descending_order, rank_rows, top_n_per_group
from tillcast.operators.reshape import unpivot_dimensions, union_all
from tillcast.operators.staging import pin


def amount_profile(
    df: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute row count, mean, sample standard deviation, min and max per group. Supports streaming input."""
    amount = finite_or_null(label_col)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        mean_amount(label_col).alias(f"avg_{label_col}"),
        F.round(stddev_samp(amount), 2).alias(f"std_{label_col}"),
        F.round(F.min(amount), 2).alias(f"min_{label_col}"),
        F.round(F.max(amount), 2).alias(f"max_{label_col}"),
    )


def category_profiles(
    df: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Profile every category of every dimension in a single scan."""
    return amount_profile(
        unpivot_dimensions(df, dimensions, [label_col]),
        label_col,
        ["dimension", "category"],
    )


def ranked_category_profiles(
    df: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return ``category_profiles`` ranked by average within each dimension."""
    profiles = category_profiles(df, label_col, dimensions)
    return rank_rows(
        profiles,
        descending_order(f"avg_{label_col}", "category"),
        ["dimension"],
        f"{label_col}_rank",
    )


def rank_combinations(
    df: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return every observed combination of the dimensions with its row count, ranked by average."""
    averages = df.groupBy(*dimensions).agg(
        count("*").alias("row_count"), mean_amount(label_col).alias(f"avg_{label_col}")
    )
    return rank_rows(
        averages,
        descending_order(f"avg_{label_col}", *dimensions),
        [],
        f"{label_col}_rank",
    )


def pivot_averages(
    df: DataFrame,
    label_col: str,
    group_col: str,
    pivot_col: str,
    categories: Sequence[str],
    other: str,
) -> DataFrame:
    """Build a pivot table of averages with a column per listed category and an ``other`` column for the rest.

    The pivot values are fixed up front, so dirty data cannot add columns. Cells with no rows are null.
    """
    pivot_value = when(col(pivot_col).isin(*categories), col(pivot_col)).otherwise(
        other
    )
    return (
        df.filter(is_finite(label_col))
        .dropna(subset=[group_col, pivot_col])
        .select(group_col, pivot_value.alias(pivot_col), label_col)
        .groupBy(group_col)
        .pivot(pivot_col, [*categories, other])
        .agg(mean_amount(label_col))
    )


def _totals(df: DataFrame, label_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute additive aggregates that can be rolled up to coarser groups without another scan."""
    cents = to_cents(label_col)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count(cents).alias("_amounts"),
        F.sum(cents).alias("_cents"),
    )


def _mean_cents() -> Column:
    return try_divide("_cents", "_amounts")


def _pooled_mean_cents() -> Column:
    return try_divide(F.sum("_cents"), F.sum("_amounts"))


def best_combination_per_group(
    df: DataFrame, label_col: str, group_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return each group's combination of ``dimensions`` with the highest average, plus the group's overall average.

    Rows with a non-finite amount or a null in any of these columns are excluded.
    """
    keys = [group_col, *dimensions]
    avg_col = f"avg_{label_col}"
    candidate = struct(
        (-col(avg_col)).alias("_order"), *dimensions, "row_count", avg_col
    )
    return (
        _totals(df.filter(is_finite(label_col)).dropna(subset=keys), label_col, keys)
        .withColumn(avg_col, to_dollars(_mean_cents()))
        .groupBy(group_col)
        .agg(
            F.min(candidate).alias("_best"),
            to_dollars(_pooled_mean_cents()).alias(f"{group_col}_{avg_col}"),
        )
        .select(group_col, "_best.*", f"{group_col}_{avg_col}")
        .drop("_order")
    )


def best_combination(
    df: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Return the single combination with the highest mean, leaving the mean unrounded."""
    best = (
        _totals(df, label_col, dimensions)
        .orderBy(*descending_order(_mean_cents(), *dimensions))
        .limit(1)
    )
    return best.select(
        *dimensions, "row_count", (_mean_cents() / 100).alias(f"avg_{label_col}")
    )


def build_category_rankings(
    df: DataFrame, label_col: str, dimensions: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Build rankings by average as sections of one table, all rolled up from a single scan.

    There is one section per dimension, plus ``top_combination`` with the top combinations of all dimensions,
    and ``best_combination`` with the one whose unrounded mean is highest.
    """
    avg_col = f"avg_{label_col}"
    rank_col = f"{label_col}_rank"
    combinations = pin(_totals(df, label_col, dimensions)).withColumn(
        avg_col, to_dollars(_mean_cents())
    )
    categories = (
        unpivot_dimensions(
            combinations, dimensions, ["row_count", "_amounts", "_cents"]
        )
        .groupBy(col("dimension").alias("section"), "category")
        .agg(
            F.sum("row_count").alias("row_count"),
            to_dollars(_pooled_mean_cents()).alias(avg_col),
        )
    )
    dimension_exprs = {
        name: when(col("section") == name, col("category")) for name in dimensions
    }

    def build_top_section(section: str, limit: int, metric: Column | str) -> DataFrame:
        ranked = top_n_per_group(
            combinations, limit, descending_order(metric, *dimensions), [], rank_col
        )
        return ranked.withColumn("section", lit(section))

    sections = [
        rank_rows(
            categories, descending_order(avg_col, "category"), ["section"], rank_col
        ).withColumns(dimension_exprs),
        build_top_section("top_combination", top_n, avg_col),
        build_top_section("best_combination", 1, _mean_cents()),
    ]
    return union_all(sections).select(
        "section", rank_col, *dimensions, "row_count", avg_col
    )

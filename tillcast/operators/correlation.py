"""Feature-label correlations for wide tables.

Each feature uses the rows where both it and the label are finite; missing values are never treated as zero. Pearson
correlations are rounded to 6 decimals, and are null if there are fewer than two rows or either column is constant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillcast.functions.numbers import is_finite, pearson
from tillcast.operators.binning import density_grid
from tillcast.operators.ranking import (
    descending_order,
    rank_small_groups,
    top_n_per_group,
)
from tillcast.operators.reshape import column_names, with_column_names, unpivot_columns


def unpivot_with_label(
    df: DataFrame, label_col: str, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into rows of label, ``position`` and ``value``, dropping non-finite labels and values."""
    return unpivot_columns(
        df.filter(is_finite(label_col)), features, [*id_cols, label_col]
    ).filter(is_finite("value"))


def _label_correlations(
    df: DataFrame, label_col: str, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    return (
        unpivot_with_label(df, label_col, features, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            count("*").alias("pair_count"),
            pearson("value", label_col).alias("correlation"),
        )
    )


def rank_features(df: DataFrame, label_col: str, features: Sequence[str]) -> DataFrame:
    """Rank all features by absolute correlation with the label, with nulls last and ties in input order."""
    correlations = with_column_names(
        _label_correlations(df, label_col, features, []), features, "feature"
    )
    ranked = rank_small_groups(
        correlations,
        descending_order(F.abs("correlation"), "position"),
        [],
        "feature_rank",
    )
    return ranked.fillna({"pair_count": 0}).drop("position")


def top_features_from_ranking(ranking: DataFrame, top_n: int) -> list[str]:
    """Return the first ``top_n`` feature names from the output of ``rank_features``."""
    return [
        row.feature
        for row in ranking.orderBy("feature_rank").select("feature").take(top_n)
    ]


def top_features(
    df: DataFrame, label_col: str, features: Sequence[str], top_n: int
) -> list[str]:
    """Return the names of the features most correlated with the label, strongest first."""
    return top_features_from_ranking(rank_features(df, label_col, features), top_n)


def top_features_per_group(
    df: DataFrame,
    label_col: str,
    features: Sequence[str],
    group_cols: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return each group's most correlated features, excluding those whose correlation is undefined in that group."""
    correlations = _label_correlations(df, label_col, features, group_cols).filter(
        col("correlation").isNotNull()
    )
    ranked = top_n_per_group(
        correlations,
        top_n,
        descending_order(F.abs("correlation"), "position"),
        group_cols,
        "feature_rank",
    )
    return ranked.select(
        *group_cols,
        column_names(features).alias("feature"),
        "feature_rank",
        "pair_count",
        "correlation",
    )


def scatter_grids(
    df: DataFrame, label_col: str, ranked_features: Sequence[str]
) -> DataFrame:
    """Build a density grid of the label against each feature."""
    return density_grid(
        unpivot_with_label(df, label_col, ranked_features),
        "value",
        label_col,
        ["position"],
    ).select(
        column_names(ranked_features).alias("feature"),
        (col("position") + 1).alias("feature_rank"),
        col("x_bin").alias("feature_bin"),
        col("y_bin").alias(f"{label_col}_bin"),
        "row_count",
    )

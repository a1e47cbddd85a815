"""Feature importance and coefficient summaries for fitted models.

These functions take a model's weights table, which has one row per feature slot.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillcast.learning.encoding import MEASURE_SOURCE
from tillcast.operators.ranking import (
    descending_order,
    rank_small_groups,
    top_n_per_group,
)
from tillcast.operators.reshape import union_all
from tillcast.schema import Roles
from tillcast.sources.tables import create_local_dataframe


def direction(weight_col: str) -> Column:
    """Return ``+`` for a positive weight and ``-`` otherwise."""
    return when(col(weight_col) > 0, "+").otherwise("-")


def _abs_weight_order() -> list[Column]:
    return descending_order(F.abs("weight"), "slot")


def validate_importance_sum(importances: DataFrame) -> float:
    """Validate and return the sum of a tree model's importances, which must be 1, or 0 if the model has no splits."""
    total, min_weight = importances.agg(F.sum("weight"), F.min("weight")).first()
    if min_weight < 0 or not (total == 0 or math.isclose(total, 1)):
        raise ValueError(
            f"Importances must be shares of 1, but total {total} and start at {min_weight}."
        )
    return total


def top_features(weights: DataFrame, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` features by absolute weight, ranked from 1. Ties go to the lower slot index."""
    return top_n_per_group(weights, n, _abs_weight_order(), [], rank_col)


def rank_measures(weights: DataFrame, rank_col: str) -> DataFrame:
    """Filter to the measure features and rank them by absolute weight."""
    return rank_small_groups(
        weights.filter(col("source") == MEASURE_SOURCE),
        _abs_weight_order(),
        [],
        rank_col,
    )


def aggregate_indicator_importances(
    importances: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Sum the importances of all one-hot indicators into one ``categorical`` row that sorts before the other rows."""
    is_indicator = col("source").isin(*dimensions)
    categorical_df = importances.filter(is_indicator).selectExpr(
        "-1 AS slot", "'categorical' AS slot_name", "coalesce(sum(weight), 0) AS weight"
    )
    return union_all([categorical_df, importances.filter(~is_indicator)])


def importance_by_source(importances: DataFrame, roles: Roles) -> DataFrame:
    """Return the feature count and total importance per source: each dimension, the date and the measures."""
    default_rows = [
        (name, 0.0) for name in (*roles.dimensions, roles.date, MEASURE_SOURCE)
    ]
    all_sources_df = create_local_dataframe(
        importances.sparkSession, default_rows, "source string, weight double"
    )
    return (
        union_all([importances, all_sources_df])
        .groupBy("source")
        .agg(
            count("slot").cast("int").alias("slot_count"),
            F.sum("weight").alias("importance"),
        )
    )


def coefficient_table(coefficients: DataFrame, intercept: float | None) -> DataFrame:
    """Return every term of a linear model with its coefficient and sign, ranking the measures by magnitude."""
    terms = [
        create_local_dataframe(
            coefficients.sparkSession,
            [("intercept", intercept)],
            "slot_name string, weight double",
        ),
        coefficients.filter(col("source") != MEASURE_SOURCE),
        rank_measures(coefficients, "x_rank"),
    ]
    return union_all(terms).select(
        col("slot_name").alias("term"),
        col("weight").alias("coefficient"),
        direction("weight").alias("direction"),
        "x_rank",
    )

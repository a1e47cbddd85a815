"""Wide-to-long reshaping, so that one grouped aggregation can cover hundreds of columns."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, get, lit, posexplode_outer

from tillcast.functions.numbers import columns_to_array
from tillcast.sources.tables import create_local_dataframe

COLUMNS_PER_SCAN = 50


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    data_type: str = "double",
    columns_per_scan: int | None = None,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, the 0-based ``position`` in ``columns``, and the ``value``.

    Spark disables vectorized reads and whole-stage code generation on scans of over 100 columns, so the columns
    are read in batches. In Parquet, the batches read different column chunks and run as separate tasks. For a
    row-oriented source, set ``columns_per_scan`` to the total number of columns.
    """
    batch_size = columns_per_scan or COLUMNS_PER_SCAN
    batches = (
        df.select(
            *id_columns,
            lit(start).alias("_first"),
            columns_to_array(columns[start : start + batch_size], data_type).alias(
                "_values"
            ),
        )
        for start in range(0, len(columns), batch_size)
    )
    return (
        reduce(DataFrame.union, batches)
        .select(
            *id_columns, "_first", posexplode_outer("_values").alias("_offset", "value")
        )
        .select(*id_columns, expr("_first + _offset AS position"), "value")
    )


def column_names(columns: Sequence[str], position: Column | str = "position") -> Column:
    """Return the name at a 0-based position in ``columns``, or null if it is out of bounds."""
    return get(from_json(lit(json.dumps(list(columns))), "array<string>"), position)


def with_column_names(
    stats: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Join column names to statistics keyed by ``position``. Columns absent from ``stats`` get null statistics."""
    names_df = create_local_dataframe(
        stats.sparkSession, enumerate(columns), f"position int, {output_col} string"
    )
    return names_df.join(broadcast(stats), "position", "left")


def unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``dimensions`` into rows of ``id_columns``, the ``dimension`` name and its value as ``category``."""
    return df.unpivot(list(id_columns), list(dimensions), "dimension", "category")

"""Data quality checks for missing values, duplicates and rows that are invalid for training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    isnan,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from tillcast.functions.dates import parse_strict_date
from tillcast.functions.hashing import fingerprint
from tillcast.functions.numbers import (
    all_finite,
    as_column,
    is_finite,
    columns_to_array,
    quoted,
)
from tillcast.operators.reshape import column_names, with_column_names
from tillcast.schema import Roles
from tillcast.sources.tables import create_local_dataframe

# Missing value kinds, plus a sentinel for table-level counts.
_NULL, _NAN, _INFINITE, _WHOLE_TABLE = range(4)


def schema_profile(df: DataFrame) -> DataFrame:
    """Return the 1-based position, name, data type and nullability of each column."""
    rows = (
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, 1)
    )
    schema = "column_no int, column_name string, data_type string, nullable boolean"
    return create_local_dataframe(df.sparkSession, rows, schema)


def _non_float_columns(df: DataFrame) -> list[str]:
    return [
        name for name, data_type in df.dtypes if data_type not in ("double", "float")
    ]


def _with_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_cells`` (the columns as a numeric array) and ``_gaps`` (position and kind of null or non-finite values).

    Non-float columns cannot hold NaN or infinity, so they are encoded as 0 with nulls preserved. Iterating over the
    array is several times faster than one expression per column, and only rows with missing values are searched.
    """
    non_float_columns = _non_float_columns(df)
    value_exprs = (
        f"nvl2({quoted(name)}, 0D, NULL)" if name in non_float_columns else quoted(name)
        for name in columns
    )

    def classify_missing(value: Column, position: Column) -> Column:
        kind = when(isnull(value), _NULL).when(isnan(value), _NAN).otherwise(_INFINITE)
        return when(
            ~is_finite(value), struct(position.alias("position"), kind.alias("kind"))
        )

    missing = when(all_finite("_cells"), array()).otherwise(
        array_compact(transform("_cells", classify_missing))
    )
    return df.withColumn("_cells", expr(f"array({', '.join(value_exprs)})")).withColumn(
        "_gaps", missing
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null, NaN and infinite values in each column."""
    kinds = {"null_count": _NULL, "nan_count": _NAN, "infinite_count": _INFINITE}
    counts = (
        _with_missing_values(df, df.columns)
        .select(inline_outer("_gaps"))
        .groupBy("position")
        .agg(
            *(count_if(col("kind") == kind).alias(name) for name, kind in kinds.items())
        )
    )
    return (
        with_column_names(counts, df.columns, "column_name")
        .select("column_name", *kinds)
        .fillna(0)
    )


def _group_identical_rows(
    df: DataFrame, ignored_columns: Sequence[str] = (), show: Sequence[str] = ()
) -> GroupedData:
    """Group identical rows by fingerprint to avoid shuffling full rows."""
    compared_df = df.drop(*ignored_columns)
    hashes = fingerprint("_cells", *map(as_column, _non_float_columns(compared_df)))
    return _with_missing_values(df, compared_df.columns).groupBy(
        *hashes, "_gaps", *show
    )


def find_duplicate_groups(
    df: DataFrame, key: str, show: Sequence[str] = ()
) -> DataFrame:
    """Find duplicates ignoring ``key``, and return each group's min and max key, row count and ``show`` columns."""
    key_bounds = {f"first_{key}": F.min(key), f"last_{key}": F.max(key)}
    return (
        _group_identical_rows(df, [key], show)
        .agg(
            *(bound.alias(name) for name, bound in key_bounds.items()),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select(*key_bounds, "copies", *show)
    )


def build_quality_report(df: DataFrame) -> DataFrame:
    """Report table-level counts (under column ``*``) and nonzero null and NaN counts per column, in long format.

    Each group of identical rows is exploded into one table-level entry and one entry per missing value, so a single
    scan computes both.
    """
    row_count = col("_rows")
    distinct_count = col("_sets")
    table_sentinel = expr(f"named_struct('position', 0, 'kind', {_WHOLE_TABLE})")
    totals = (
        _group_identical_rows(df)
        .count()
        .select("count", inline(array_append("_gaps", table_sentinel)))
        .groupBy("position", "kind")
        .agg(F.sum("count").alias("_rows"), count("*").alias("_sets"))
    )
    metrics = [
        (0, _WHOLE_TABLE, metric, "*")
        for metric in ("rows", "columns", "distinct_rows", "duplicate_rows")
    ]
    for position, name in enumerate(df.columns):
        metrics += [(position, _NULL, "missing", name), (position, _NAN, "nan", name)]
    metric_value = (
        when(col("measure") == "columns", len(df.columns))
        .when(col("measure") == "distinct_rows", distinct_count)
        .when(col("measure") == "duplicate_rows", row_count - distinct_count)
        .otherwise(row_count)
    )
    return (
        create_local_dataframe(
            df.sparkSession,
            metrics,
            "position int, kind int, measure string, column_name string",
        )
        .join(broadcast(totals), ["position", "kind"], "left")
        .filter(row_count.isNotNull() | (col("kind") == _WHOLE_TABLE))
        .select(
            "measure", "column_name", coalesce(metric_value, lit(0)).alias("amount")
        )
    )


def is_usable(roles: Roles) -> Column:
    """Return a predicate for valid training rows: a finite label, a valid date and finite measures."""
    return (
        is_finite(roles.label)
        & parse_strict_date(roles.date).isNotNull()
        & all_finite(columns_to_array(roles.measures))
    )


def find_invalid_rows(df: DataFrame, roles: Roles, keep: Sequence[str]) -> DataFrame:
    """Return the rows that fail ``is_usable``, with details of the failed checks."""
    invalid_flags = transform(
        columns_to_array(roles.measures), lambda value: ~is_finite(value)
    )
    first_invalid_index = array_position("_is_bad", True).cast("int") - 1
    return (
        df.filter(~is_usable(roles))
        .select(*keep, roles.label, roles.date, invalid_flags.alias("_is_bad"))
        .select(
            *keep,
            (~is_finite(roles.label)).alias(f"bad_{roles.label}"),
            parse_strict_date(roles.date).isNull().alias("bad_date"),
            size(array_remove("_is_bad", False)).alias("bad_features"),
            column_names(roles.measures, first_invalid_index).alias(
                "first_bad_feature"
            ),
        )
    )

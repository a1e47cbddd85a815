"""Checkpointed intermediate results that are computed once, survive executor loss and carry size estimates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillcast.functions.numbers import quoted
from tillcast.session import PARTIAL_RESULTS, get_shared_dir

_BYTES_PER_FIELD = 16
# Upper bound on a nested value's memory use per character of its string representation.
_BYTES_PER_NESTED_CHARACTER = 8


@dataclass(frozen=True)
class StagedFrame:
    """A materialized DataFrame with upper bounds on its size, used by operators to choose an execution strategy."""

    frame: DataFrame
    rows: int
    bytes: int


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the cluster's shared checkpoint directory."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def _variable_size_expr(field: StructField) -> str | None:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"octet_length({quoted(field.name)})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"{_BYTES_PER_NESTED_CHARACTER}L * octet_length(CAST({quoted(field.name)} AS STRING))"
    return None


def measure(frame: DataFrame) -> StagedFrame:
    """Count the rows of a materialized DataFrame and estimate its size in bytes."""
    size_exprs = (
        f"coalesce(sum({expr}), 0)"
        for expr in map(_variable_size_expr, frame.schema)
        if expr
    )
    row_count, *variable_bytes = frame.selectExpr("count(*)", *size_exprs).first()
    return StagedFrame(
        frame,
        row_count,
        row_count * len(frame.schema) * _BYTES_PER_FIELD + sum(variable_bytes),
    )


def stage(frame: DataFrame) -> StagedFrame:
    """Checkpoint a DataFrame and estimate its size."""
    return measure(pin(frame))


def limit_partitions(frame: DataFrame) -> DataFrame:
    """Coalesce to a bounded number of partitions without a shuffle.

    Intended for aggregations with large partial results, such as sketches or matrices. Each task aggregates many
    input splits, so the cost of merging partial results does not grow with the table.
    """
    return frame.coalesce(PARTIAL_RESULTS.of(frame.sparkSession))

"""Join per-group aggregates back onto rows, handling high-cardinality and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillcast.operators.staging import StagedFrame, pin, stage
from tillcast.session import BROADCAST_BYTES, TASK_ROWS

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | StagedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table that has one row per key. ``how`` is inner or left; null keys never match.

    A lookup whose measured size is small is broadcast to avoid shuffling the rows. A larger one uses a shuffle
    join with hot keys salted. With no join keys, the lookup's single row is added to every row.
    """
    if not keys:
        return _join_single_row(rows, lookup)
    lookup = lookup if isinstance(lookup, StagedFrame) else stage(lookup)
    if lookup.bytes <= BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(broadcast(lookup.frame), list(keys), how)
    if rows.isStreaming:
        # A stream's keys cannot be counted up front, but its source limits the size of each micro-batch.
        return rows.join(lookup.frame.hint("merge"), list(keys), how)
    return salted_join(rows, lookup.frame, keys, how)


def _join_single_row(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    values = lookup.first() or [None] * len(lookup.schema)
    return rows.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(lookup.schema, values)
        }
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_count: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key across a number of tasks proportional to its row count.

    ``key_count`` names a column of ``lookup`` with precomputed row counts per key, which avoids a counting pass.
    """
    key_hash = xxhash64(*keys)
    if key_count:
        counts = lookup.select(key_hash.alias("_key"), col(key_count).alias("count"))
    else:
        counts = rows.groupBy(key_hash.alias("_key")).count()
    hot_keys = pin(
        counts.select(
            "_key",
            ceil(col("count") / TASK_ROWS.of(rows.sparkSession))
            .cast("int")
            .alias("_ways"),
        )
        .filter(col("_ways") > 1)
        .orderBy(desc("_ways"), "_key")
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(broadcast(hot_keys), "_key", "left")
            .drop("_key")
        )

    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salt_count = coalesce("_ways", lit(1))
    salted_rows = (
        with_salt_count(rows)
        .withColumn("_salt", spark_partition_id() % salt_count)
        .drop("_ways")
    )
    replicated_lookup = (
        with_salt_count(lookup)
        .withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        .drop("_ways")
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")

"""Stratified sharding that preserves a corpus's source mixture in every shard, using only built-in Spark functions.

Each source's rows are shuffled by a seeded hash and spaced evenly over [0, 1). Sorting by that position interleaves the
sources proportionally, so any contiguous range, such as a shard or its first rows, is a representative sample.

Both ranking passes count the rows in small buckets and then sort each bucket separately. No task sorts a whole source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, row_number, struct

from tillcast.functions.hashing import hash_uniform
from tillcast.llm.frames import pack_input, unpack_input
from tillcast.schema import SEED

# Use several buckets per partition to reduce skew from hash partitioning.
_BUCKETS_PER_PARTITION = 8


def _add_bucketed_rank(
    df: DataFrame,
    sort_key: Column,
    tiebreakers: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add a zero-based ``rank`` and the group size ``total``, ordering by a key uniformly distributed over [0, 1)."""
    num_buckets = _BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucketed = df.withColumn("bucket", floor(sort_key * num_buckets))
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*group_cols, "bucket")
        .count()
        .withColumn(
            "offset", F.sum("count").over(group_window.orderBy("bucket")) - col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*group_cols, "bucket").orderBy(sort_key, *tiebreakers)
    )
    ranked = bucketed.join(offsets, [*group_cols, "bucket"]).withColumn(
        "rank", col("offset") + rank_in_bucket - 1
    )
    return ranked.drop("bucket", "count", "offset")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    source: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Shard sizes differ by at most one row. Assignment depends only on ids, sources and the seed, not on input layout.
    Null is treated as a separate source. Rows with the same source and id, null or not, get consecutive ranks in
    arbitrary order. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = pack_input(
        docs,
        id=col(key),
        source=struct(source),
        draw=hash_uniform(key, seed, "shard order"),
    )
    # Without a per-source offset, all single-row sources would get the same position.
    fraction = (col("rank") + hash_uniform("source", seed, "shard phase")) / col(
        "total"
    )
    positioned = _add_bucketed_rank(hashed, col("draw"), ["id"], ["source"]).select(
        "input", "source", fraction.alias("fraction")
    )
    sharded = _add_bucketed_rank(
        positioned, col("fraction"), ["source"], []
    ).withColumn("shard", expr(f"rank * {num_shards} DIV total"))
    first_rank = expr(f"(shard * total + {num_shards - 1}) DIV {num_shards}")
    return unpack_input(
        sharded, shard=col("shard").cast("int"), slot=col("rank") - first_rank
    )


def write_shards(sharded: DataFrame, path: str, rows_per_task: int = 100_000) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table partitioned by shard, each file sorted by slot."""
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_task))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)

import re
import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nullif
from tillcast.llm.sharding import assign_shards, write_shards


def make_skewed_corpus(spark, rows=6001):
    """Create a corpus sorted by source, with a hot key on half the rows, some nulls, and many single-row sources."""
    source_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 5000 THEN string(id DIV 500) WHEN id > 5800 THEN string(id) END"
    return spark.range(rows).selectExpr("id AS doc_id", f"{source_expr} AS source")


def assert_balanced_and_contiguous(sharded_pdf, num_shards):
    sizes = sharded_pdf.shard.value_counts().reindex(range(num_shards), fill_value=0)
    assert sizes.sum() == len(sharded_pdf) and sizes.max() - sizes.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_each_shard_and_its_first_half_match_source_distribution(spark):
    sharded_pdf = (
        assign_shards(make_skewed_corpus(spark, rows=5777), 20)
        .toPandas()
        .fillna({"source": "none"})
    )
    assert_balanced_and_contiguous(sharded_pdf, 20)
    for rows in (sharded_pdf, sharded_pdf[sharded_pdf.slot < 150]):
        counts = pd.crosstab(rows.shard, rows.source)
        assert (
            counts - sharded_pdf.source.value_counts(normalize=True) * len(rows) / 20
        ).abs().max(axis=None) <= 2
    assert abs(sharded_pdf.doc_id.corr(sharded_pdf.shard)) < 0.05


def test_single_row_sources_are_distributed_across_shards(spark):
    sharded_pdf = assign_shards(make_skewed_corpus(spark), 20).toPandas()
    assert_balanced_and_contiguous(sharded_pdf, 20)
    assert sharded_pdf.shard[sharded_pdf.doc_id > 5800].value_counts().max() <= 20


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assignments = sorted(assign_shards(make_skewed_corpus(spark), 7).collect())
    assert assignments == sorted(
        assign_shards(make_skewed_corpus(other_session).repartition(5), 7).collect()
    )
    assert assignments != sorted(
        assign_shards(make_skewed_corpus(spark), 7, seed=1).collect()
    )


@pytest.mark.parametrize("rows", [1, 7, 41])
def test_handles_small_inputs_and_duplicate_rows(spark, rows):
    sharded_df = assign_shards(
        make_skewed_corpus(spark, rows).withColumn(
            "doc_id", nullif(col("doc_id") % 3, lit(0))
        ),
        40,
    )
    assert sharded_df.count() == rows
    assert_balanced_and_contiguous(sharded_df.toPandas(), 40)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(make_skewed_corpus(spark), 3)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_task=500)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    assert sorted(written_df.collect()) == sorted(sharded_df.collect())
    assert all(
        pd.read_parquet(file).slot.is_monotonic_increasing
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    )

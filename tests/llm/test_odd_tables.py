"""Test that every operator handles empty tables, duplicate rows, nulls in any column, and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import generate_text
from tillcast.llm.bpe import BytePairCodec, encode_token_ids
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.embeddings import group_by_cosine
from tillcast.llm.extraction import extract_main_text, fit_block_tree
from tillcast.llm.lattice import Vocabulary
from tillcast.llm.likelihood import score_likelihood
from tillcast.llm.quality import fit_quality, score_quality
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.sharding import assign_shards
from tillcast.llm.simhash import group_by_simhash
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.tables import create_local_dataframe

SCHEMA = "doc_id string, text string, source string, html string, embedding array<float>, label int"
DUPLICATE_ROW = ("a", generate_text(0, 100), "web", "<p>page", [1.0, 2.0], 1)
ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (None,) * 6,
    (None, "no id", None, "", [], 0),
    ("a", "same id", "", "<", [0.0], None),
]
ROWS += [("b", None, "web", None, None, 1), ("c", "", "web", "text", [2.0, 4.0], 0)]

INTERNAL_COLUMN_NAMES = [
    "input",
    "row",
    "id",
    "node",
    "count",
    "spans",
    "word",
    "bucket",
    "rank",
    "_key",
    "_salt",
    "a.b c",
]
SINGLE_BYTE_CODEC = BytePairCodec.of({bytes([byte]): byte for byte in range(256)})

# Operators, each keyed by one of its output columns.
OPERATORS = {
    "quality": lambda df: score_quality(
        df, fit_quality(df, df, "label", metadata=["source"], steps=5)
    ),
    "score": lambda df: score_likelihood(
        df, Vocabulary.of({}), col("label") == 1, passes=1
    ),
    "ids": lambda df: df.withColumn("ids", encode_token_ids("text", SINGLE_BYTE_CODEC)),
    "n_hit": lambda df: mark_contamination(df, df, item_key="doc_id"),
    "text": lambda df: extract_main_text(df, fit_block_tree(df)),
    "n_links": lambda df: group_by_cosine(df, key="doc_id"),
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(df, df, "label")),
    "n_removed": remove_repeats,
    "fingerprint": group_by_simhash,
    "shard": lambda df: assign_shards(df, 1),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_input_rows_and_columns_and_adds_result(spark, result):
    input_df = create_local_dataframe(spark, ROWS, SCHEMA).withColumns(
        {name: lit("mine") for name in INTERNAL_COLUMN_NAMES}
    )
    collision_df = (
        input_df
        if result in input_df.columns
        else input_df.withColumn(result.upper(), lit("stale"))
    )
    output_rows = [row.asDict() for row in OPERATORS[result](collision_df).collect()]

    passthrough_columns = [name for name in input_df.columns if name != result]
    assert sorted(
        repr([row[name] for name in passthrough_columns]) for row in output_rows
    ) == sorted(
        repr([row[name] for name in passthrough_columns]) for row in input_df.collect()
    )
    assert all(
        row[result] not in (None, "stale") and result.upper() not in row
        for row in output_rows
    )
    first, second = (
        row[result] for row in output_rows if row["html"] == DUPLICATE_ROW[3]
    )
    assert first == second


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, tmp_path, result):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(str(tmp_path / "empty"))
    output_df = OPERATORS[result](spark.read.parquet(str(tmp_path / "empty")))
    assert result in output_df.columns and output_df.collect() == []

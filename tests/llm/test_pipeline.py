import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import INSULTS, collect_sorted_by_id, generate_text, insert_words
from tillcast.sources.tables import create_local_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 30)
PASSAGE = generate_text("passage", 100)
SHORT_PASSAGE = generate_text("short passage", 51)
CLEAN = {n: generate_text(n, 150) for n in range(200)} | {
    200: None,
    201: generate_text(201, 3000),
}
TOXIC = {
    n: insert_words(generate_text(n, 150), n, random.Random(n).choices(INSULTS, k=4))
    for n in range(300, 350)
}
DUPLICATES = {
    400: CLEAN[1],
    401: CLEAN[2].replace("ka", "KA").replace(" ", "  "),
    402: CLEAN[201] + " more",
    403: "",
}
SHARED_PASSAGE_DOCS = {
    500: f"{generate_text(500, 80)}1{PASSAGE}2",
    501: f"3{PASSAGE}4{generate_text(501, 80)}",
}
SHARED_PASSAGE_DOCS |= {
    502: f"{generate_text(502, 80)} {SHORT_PASSAGE}",
    503: f"{SHORT_PASSAGE} {generate_text(503, 80)}",
}
CONTAMINATED = {600: f"{generate_text(600, 100)} {QUESTION}"}


def write_data_dir(spark, folder, texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id % 5]
    colliding_columns = {
        name: lit("mine")
        for name in ("kept", "toxicity", "other", "kept_text", "contaminated")
    }
    create_local_dataframe(spark, rows, SCHEMA).withColumns(
        colliding_columns
    ).write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_local_dataframe(
        spark, [(0, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Run the pipeline and return the input table followed by each stage's output."""
    folder = tmp_path_factory.mktemp("corpus")
    data_dir = write_data_dir(
        spark, folder, CLEAN | TOXIC | DUPLICATES | SHARED_PASSAGE_DOCS | CONTAMINATED
    )
    corpus_pipeline.run(spark, data_dir, output_dir=data_dir)
    return [
        spark.read.parquet(f"{folder}/{name}")
        for name in ("documents.parquet", *dict(corpus_pipeline.STAGES))
    ]


def test_each_stage_drops_only_expected_documents(tables):
    ids = [{row.doc_id for row in table.collect()} for table in tables]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(TOXIC),
        set(DUPLICATES),
        set(),
        {600},
        set(),
    ]


def test_preserves_schema_and_clean_documents(tables):
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    assert (
        collect_sorted_by_id(tables[-2])[: len(CLEAN)]
        == collect_sorted_by_id(tables[0])[: len(CLEAN)]
    )


def test_removes_repeated_passages_by_byte_or_word_threshold(tables):
    assert len(SHORT_PASSAGE.encode()) < 400
    expected_texts = [
        text.replace(PASSAGE, "").replace(SHORT_PASSAGE, "")
        for text in SHARED_PASSAGE_DOCS.values()
    ]
    rows = collect_sorted_by_id(tables[-2])[-len(SHARED_PASSAGE_DOCS) :]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected_texts
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, {})).collect() == []
    )

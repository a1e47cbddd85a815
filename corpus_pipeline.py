"""Corpus preprocessing pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tillcast.functions.numbers import quoted
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.jobs import (
    TOXIC_FROM,
    encode_with_digests,
    read_corpus_table,
    standard_codec,
)
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.simhash import group_by_simhash
from tillcast.llm.toxicity import fit_toxicity, score_toxicity
from tillcast.sources.folders import Folder

# Repeated passages of more than 50 words count as duplicates, even if they are shorter than 400 bytes.
MIN_REPEATED_WORDS = 51


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``doc_id`` and ``text`` into an ``other`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct(docs.colRegex("`(?!(doc_id|text)$).*`")).alias("other")
    )


def _unpack_other_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("doc_id", "text", "other.*").selectExpr(
        *map(quoted, docs.columns)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop documents that are more likely toxic than not. Null texts are kept."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _unpack_other_columns(
        score_toxicity(_pack_other_columns(docs), model).filter(
            col("toxicity") < TOXIC_FROM
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, choosing the smallest ID. All texts without words form a single group."""
    return _unpack_other_columns(
        group_by_simhash(_pack_other_columns(docs)).filter("kept"), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words, updating ``n_chars`` for changed texts.

    All rows are kept, even if their text becomes empty. Null texts remain null.
    """
    deduped_df = remove_repeats(
        _pack_other_columns(docs), words=MIN_REPEATED_WORDS
    ).withColumn("text", col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_removed") > 0, length).otherwise(col("other.n_chars"))
        deduped_df = deduped_df.withColumn(
            "other", col("other").withField("n_chars", n_chars)
        )
    return _unpack_other_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Null texts are kept."""
    marked_df = mark_contamination(
        _pack_other_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_other_columns(marked_df.filter("NOT contaminated"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and digests of the token IDs and decoded text. Null texts have no tokens."""
    return encode_with_digests(docs, standard_codec())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    folder = Folder.for_job(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = folder.write_table(name, stage(spark, docs, sf_dir))
    return docs

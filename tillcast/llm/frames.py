"""DataFrame helpers shared by the corpus operators."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from tillcast.functions.hashing import hash_uniform
from tillcast.functions.numbers import quoted
from tillcast.operators.staging import pin
from tillcast.schema import SEED


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def valid_text(text: str) -> Column:
    """Sanitise a text column: null becomes an empty string and invalid UTF-8 becomes replacement characters."""
    return coalesce(make_valid_utf8(col(text).cast("string")), lit(""))


def row_key(key: str, text: str) -> Column:
    """Build the key for joining results back to a document, even if its id is null or shared with a different text."""
    return struct(col(key).alias("id"), xxhash64(text).alias("text_hash"))


def get_column_type(frame: DataFrame, column: str) -> str:
    """Return a column's data type as a schema string."""
    return frame.schema[column].dataType.simpleString()


def pack_input(frame: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, nesting the original columns in an ``input`` struct to avoid name collisions."""
    return frame.select(
        struct("*").alias("input"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_input(frame: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_input`` and append ``results``, replacing columns with the same names."""
    prefix = f"_{uuid4().hex}_"
    combined_df = frame.select(
        "input.*", *(column.alias(prefix + name) for name, column in results.items())
    )
    return combined_df.drop(*results).withColumnsRenamed(
        {prefix + name: name for name in results}
    )


def join_texts(results: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Join results (one per ``row`` key) to documents from ``pack_input``, adding their text bytes as ``text``."""
    # Selecting the other columns too lets all joins on the same documents reuse one shuffle.
    other_columns = col("input").withField(quoted(text), lit("")).alias("others")
    text_bytes = utf8_bytes(col("input")[text]).alias("text")
    return docs.join(results.hint("merge"), "row").select(
        *results.columns, text_bytes, other_columns
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans for each ``row`` key and sum the length they cover."""
    window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn(
            "span",
            count_if("after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("covered"),
        )
    )


def bounded_sample(pinned_df: DataFrame, key: str, rows: int) -> DataFrame:
    """Sample at most ``rows`` rows from a materialised DataFrame, deterministically by key hash."""
    key_hash = hash_uniform(key, SEED, "sample")
    # Pre-filter to about twice the sample size to keep the sort before the exact limit cheap.
    return (
        pinned_df.filter(key_hash * pinned_df.count() < 2 * rows + 100)
        .orderBy(key_hash, key)
        .limit(rows)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    label: str,
    rows: int,
    **inputs: Column,
) -> DataFrame:
    """Sample at most ``rows`` labelled documents by id hash, returning ``id``, the given inputs and ``label``.

    Labels other than 0 and 1 are ignored, and an id with both is labelled 1. Duplicate ids in ``docs`` are excluded,
    because it is ambiguous which row the label refers to. The document text is not shuffled.
    """
    binary_labels = (
        labels.select(col(key).alias("id"), col(label).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    unique_ids = docs.groupBy(col(key).alias("id")).count().filter("count = 1")
    sampled_labels = pin(
        bounded_sample(pin(binary_labels.join(unique_ids, "id", "semi")), "id", rows)
    )
    input_columns = (column.alias(name) for name, column in inputs.items())
    return docs.select(col(key).alias("id"), *input_columns).join(
        broadcast(sampled_labels), "id"
    )

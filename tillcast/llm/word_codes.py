"""Encode each word as a fixed-width code, so that a given number of words always has the same byte length.

Searching the encoded text for repeated bytes finds repeated word sequences, regardless of word length. Words are split
on ASCII whitespace. Codes are hashes, so two different words collide with probability 1 in 2 ** 32.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, floor

from tillcast.llm.arrays import chunk_batches, list_offsets, group_ids_from_offsets
from tillcast.llm.frames import join_texts, merge_spans
from tillcast.llm.texts import CHUNK_BYTES, Texts, not_blank

CODE_BYTES = 4


def word_codes(column: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its word codes."""
    words = Texts.of(column).words(not_blank)
    return Texts(
        words.hashes.astype(f"<u{CODE_BYTES}").view(np.uint8), CODE_BYTES * words.bounds
    ).to_arrow()


def _map_span_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", CHUNK_BYTES):
        texts = Texts.of(batch["text"])
        text_indices = group_ids_from_offsets(list_offsets(batch["spans"]))
        (starts, ends), base = texts.word_spans(not_blank), texts.bounds[text_indices]
        first_word, end_word = (
            np.searchsorted(starts, base) + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        columns = {
            "row": batch["row"].take(text_indices),
            "start": starts[first_word] - base,
            "end": ends[end_word - 1] - base,
        }
        yield pa.record_batch(columns)


def to_text_spans(code_spans: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """Map word-code spans to the text spans of the words they fully cover. ``docs`` comes from ``pack_input``."""
    first_word = ceil(col("start") / CODE_BYTES)
    end_word = floor(col("end") / CODE_BYTES)
    word_spans = merge_spans(
        code_spans.select("row", first_word.alias("start"), end_word.alias("end"))
    ).select("row", "spans")
    return join_texts(word_spans, docs, text_col).mapInArrow(
        _map_span_offsets, code_spans.schema
    )

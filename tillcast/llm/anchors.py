"""Prune text that cannot contain a duplicate substring, using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a substring of the minimum duplicate length. Its anchor is the minimum hash of its quarter-length n-grams,
so equal windows have equal anchors. Consecutive windows with the same anchor form a span. If an anchor appears in only
one span in the corpus, and does not recur within that span, none of the span's windows has a duplicate.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, sort_array, struct

from tillcast.llm.arrays import (
    chunk_batches,
    offsets_from_flags,
    change_mask,
    list_offsets,
    to_list_array,
    group_ids_from_offsets,
    concat_ranges,
    mix64,
)
from tillcast.llm.frames import join_texts, get_column_type, utf8_bytes
from tillcast.llm.texts import CHUNK_BYTES, RollingHash, Texts
from tillcast.operators.lookups import salted_join
from tillcast.operators.staging import pin

# Spans and passages are split at every multiple of this offset within a text, so that any passage fits in a shard.
MAX_PASSAGE_WINDOWS = 1 << 15

_HASH_BATCH_SIZE = 1 << 15
# Content-defined chunking: about 1 in N anchors starts a passage, so duplicates split the same way at any offset.
_SPANS_PER_PASSAGE = 32


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and a mask of where an anchor recurs."""
    ngram_size = max(window_size // 4, 1)
    positions = []
    anchors = []
    recurs = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        offset = max(start - 1, 0)
        hashes = (
            RollingHash(data[offset : start + _HASH_BATCH_SIZE + window_size - 1])
            .of_grams(ngram_size)
            .view(np.int64)
        )
        min_hashes = _sliding_minimum(hashes, window_size - ngram_size + 1)
        change_indices = np.flatnonzero(change_mask(min_hashes))[start - offset :]
        positions.append(offset + change_indices)
        anchors.append(min_hashes[change_indices])
        recurs[offset + 1 : offset + len(min_hashes)] = (
            hashes[window_size - ngram_size + 1 :] == min_hashes[:-1]
        )
    return np.concatenate(positions), np.concatenate(anchors), recurs


def _extract_anchor_spans(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    positions, anchors, recurs = _find_anchor_changes(texts.data, window_size)
    text_starts = texts.bounds[:-1]
    window_counts = np.diff(texts.bounds) - window_size + 1
    block_counts = -(-window_counts // MAX_PASSAGE_WINDOWS)
    block_starts = (
        np.repeat(text_starts, block_counts)
        + concat_ranges(0 * block_counts, block_counts) * MAX_PASSAGE_WINDOWS
    )
    boundaries = np.unique(
        np.concatenate([positions, block_starts, text_starts + window_counts])
    )
    recurs[boundaries] = False
    text_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
    starts = boundaries[:-1] - text_starts[text_indices]
    columns = {
        "row": batch["row"].take(text_indices),
        "anchor": anchors[np.searchsorted(positions, boundaries[:-1], "right") - 1],
        "start": starts.astype(np.int32),
        "windows": np.diff(boundaries).astype(np.int32),
        "recurs": np.logical_or.reduceat(recurs, boundaries)[:-1],
    }
    return pa.record_batch(columns).filter(starts < window_counts[text_indices])


def _extract_passages(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    spans = batch["stretches"].flatten()
    text_indices = group_ids_from_offsets(list_offsets(batch["stretches"]))
    starts, window_counts, anchors = (
        spans.field(name).to_numpy() for name in ("start", "windows", "anchor")
    )
    is_start = change_mask(text_indices, starts // MAX_PASSAGE_WINDOWS) | (
        mix64(anchors) % _SPANS_PER_PASSAGE == 0
    )
    is_start[1:] |= starts[1:] != (starts + window_counts)[:-1]
    offsets = offsets_from_flags(is_start)
    base = texts.bounds[text_indices[is_start]]
    last = offsets[1:] - 1
    columns = {
        "row": batch["row"].take(text_indices[is_start]),
        "start": starts[is_start],
        "text": texts.excerpts(
            base + starts[is_start],
            base + starts[last] + window_counts[last] + window_size - 1,
        ).to_arrow(),
        "stretches": to_list_array(offsets, spans),
    }
    return pa.record_batch(columns)


def find_candidate_passages(
    docs: DataFrame,
    text: str,
    window_size: int,
    encode: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    """Return passages that together cover every duplicated window exactly once.

    ``docs`` must come from ``pack_input`` and have a ``row`` key. Each passage has the columns ``row``, ``start``,
    ``text`` and ``stretches`` (its anchor spans). Each span has a ``start``, a ``windows`` count and an ``anchor``,
    plus that anchor's corpus-wide totals, ``all_stretches`` and ``all_windows``.
    ``encode`` converts texts to the bytes to search; all offsets and lengths refer to those bytes.
    """

    def prepare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", 4 * CHUNK_BYTES):
            batch = batch.drop_columns("text").append_column(
                "text", encode(batch["text"])
            )
            if (
                has_window := pc.binary_length(batch["text"]).to_numpy() >= window_size
            ).any():
                yield batch.filter(has_window)

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_anchor_spans(batch, window_size)
            for batch in prepare_batches(batches)
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_passages(batch, window_size) for batch in prepare_batches(batches)
        )

    row_field = f"row {get_column_type(docs, 'row')}"
    texts = docs.select("row", utf8_bytes(col("input")[text]).alias("text"))
    spans = pin(
        texts.mapInArrow(
            extract_spans,
            f"{row_field}, anchor long, start int, windows int, recurs boolean",
        )
    )
    totals = count("*").alias("all_stretches"), F.sum("windows").alias("all_windows")
    repeated_anchors = pin(
        spans.groupBy("anchor")
        .agg(*totals, F.max("recurs").alias("recurs"))
        .filter("all_stretches > 1 OR recurs")
        .drop("recurs")
    )
    span = struct("start", "windows", "anchor", "all_stretches", "all_windows")
    candidates = (
        salted_join(spans, repeated_anchors, ["anchor"], key_count="all_stretches")
        .groupBy("row")
        .agg(sort_array(collect_set(span)).alias("stretches"))
    )
    schema = f"{row_field}, start int, text binary, stretches {get_column_type(candidates, 'stretches')}"
    return join_texts(candidates, docs, text).mapInArrow(extract_passages, schema)

"""Exact substring deduplication with suffix arrays (Lee et al., 2022): remove every long passage that repeats in a corpus.

1. Filter out text that provably contains no duplicates. Partition the remaining passages into shards of bounded size,
   so that similar passages tend to be co-located, with very frequent ones salted across many shards.
2. Build each shard's suffix array and longest common prefix (LCP) array. These give the duplicates within the shard,
   and its distinct windows in sorted order.
3. A window can have a duplicate in another shard only if its anchor occurs there. For each such anchor, the shard emits
   that part of its suffix array (a sorted run) together with the bytes it references.
4. Merge each anchor's runs by binary search to find cross-shard duplicates. The windows of a frequent anchor are
   hash-partitioned into enough buckets (the ``way`` column) to keep each merge small.

Hashes are used only for routing. Every duplicate is verified by comparing bytes: those of the text, or those of its
``word_codes`` when the length is given in words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.anchors import MAX_PASSAGE_WINDOWS, find_candidate_passages
from tillcast.llm.arrays import (
    chunk_batches,
    offsets_from_flags,
    offsets_from_sizes,
    change_mask,
    list_offsets,
    to_list_array,
    group_ids_from_offsets,
    concat_ranges,
    mix64,
    to_struct_array,
)
from tillcast.llm.frames import (
    merge_spans,
    pack_input,
    row_key,
    get_column_type,
    unpack_input,
    utf8_bytes,
)
from tillcast.llm.suffix_arrays import MAX_SHARD_BYTES, Suffixes
from tillcast.llm.texts import RollingHash, Texts
from tillcast.llm.word_codes import CODE_BYTES, to_text_spans, word_codes

# Frequent passages are salted into buckets of roughly this many copies.
_COPIES_PER_BUCKET = 128
# Each merge handles roughly one window per this many bytes of shard size.
_SHARD_BYTES_PER_MERGED_WINDOW = 4
# Sentinel ``way`` for rows that pass within-shard duplicates through the merge stage.
_FOUND = -1
# The longest window for which a full passage still fits in a shard.
_MAX_WINDOW_LENGTH = MAX_SHARD_BYTES - MAX_PASSAGE_WINDOWS


@dataclass(frozen=True)
class Excerpts:
    """Document excerpts with their row keys and start offsets. Windows are offsets into the excerpts' byte buffer."""

    texts: Texts
    rows: pa.Array
    starts: np.ndarray
    length: int

    def _cover(
        self, windows: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Merge overlapping windows, sorted within each group. Return offsets into ``windows`` and the document spans."""
        excerpt_ids = np.searchsorted(self.texts.bounds, windows, "right") - 1
        offsets = offsets_from_flags(
            change_mask(group_ids, excerpt_ids)
            | (np.diff(windows, prepend=0) > self.length)
        )
        span_excerpt_ids = excerpt_ids[offsets[:-1]]
        shift = self.starts[span_excerpt_ids] - self.texts.bounds[span_excerpt_ids]
        starts = windows[offsets[:-1]] + shift
        ends = windows[offsets[1:] - 1] + shift + self.length
        return offsets, to_struct_array(
            row=self.rows.take(span_excerpt_ids), start=starts, end=ends
        )

    def spans(self, windows: np.ndarray) -> pa.StructArray:
        """Return the document spans covered by the given windows."""
        return self._cover(np.sort(windows), np.zeros(len(windows), bool))[1]

    def runs(
        self, windows: np.ndarray, anchors: np.ndarray, buckets: np.ndarray
    ) -> pa.RecordBatch:
        """Build one row per anchor and bucket. Windows must be sorted by anchor, bucket and then suffix order."""
        run_offsets = offsets_from_flags(change_mask(anchors, buckets))
        run_ids = group_ids_from_offsets(run_offsets)
        by_position = np.argsort(run_ids << 32 | windows)
        positions = windows[by_position]
        offsets, spans = self._cover(positions, run_ids)
        span_texts = self.texts.excerpts(
            positions[offsets[:-1]], positions[offsets[1:] - 1] + self.length
        )
        span_offsets = np.searchsorted(offsets, run_offsets)
        text_offsets = span_texts.bounds[span_offsets]
        order = np.empty(len(windows), np.int32)
        order[by_position] = (
            positions
            + (span_texts.bounds[:-1] - positions[offsets[:-1]])[
                group_ids_from_offsets(offsets)
            ]
            - text_offsets[run_ids]
        )
        columns = {
            "anchor": anchors[run_offsets[:-1]],
            "way": buckets[run_offsets[:-1]],
            "text": Texts(span_texts.data, text_offsets).to_arrow(),
            "order": to_list_array(run_offsets, order),
            "spans": to_list_array(span_offsets, spans),
        }
        return pa.record_batch(columns)


def _scan_shard(
    shard: pa.RecordBatch, length: int, windows_per_merge: int
) -> Iterator[pa.RecordBatch]:
    texts = Texts.of(shard["text"])
    segments = shard["stretches"].flatten()
    excerpts = Excerpts(texts, shard["row"], shard["start"].to_numpy(), length)
    sizes, anchors, total_segments, total_windows = (
        segments.field(name).to_numpy()
        for name in ("windows", "anchor", "all_stretches", "all_windows")
    )
    # A suffix with fewer than ``length`` bytes left in its passage is not a window and belongs to no segment.
    segment_ids = np.full(len(texts.data), -1, np.int32)
    segment_ids[
        concat_ranges(texts.bounds[:-1], np.diff(texts.bounds) - length + 1)
    ] = np.repeat(np.arange(len(sizes)), sizes)

    suffixes = Suffixes(texts.data, length)
    order = suffixes.suffix_array()
    is_window = segment_ids[order] >= 0
    is_first = change_mask(
        np.cumsum(suffixes.common_prefixes(order) < length)[is_window]
    )
    windows = order[is_window]
    local_spans = excerpts.spans(windows[~(is_first & np.append(is_first[1:], True))])
    empty_run = {"text": [b""], "order": to_list_array([0, 0], np.empty(0, np.int32))}
    yield pa.record_batch(
        {
            "anchor": anchors[:1],
            "way": [_FOUND],
            **empty_run,
            "spans": to_list_array([0, len(local_spans)], local_spans),
        }
    )

    _, anchor_ids, local_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    distinct_windows = windows[is_first]
    candidates = distinct_windows[
        (local_counts[anchor_ids] < total_segments)[segment_ids[distinct_windows]]
    ]
    candidate_segments = segment_ids[candidates]
    hashes = mix64(
        RollingHash(texts.data).of_spans(candidates, candidates + length)
    ).view(np.int64)
    buckets = hashes % (total_windows[candidate_segments] // windows_per_merge + 1)
    by_run = np.lexsort([buckets, anchor_ids[candidate_segments]])
    yield excerpts.runs(
        candidates[by_run], anchors[candidate_segments][by_run], buckets[by_run]
    )


def _merge_runs(
    runs: pa.RecordBatch, length: int
) -> tuple[pa.StructArray, pa.RecordBatch]:
    """Merge runs by anchor and bucket. Return the duplicate spans and the last merged run, which may be incomplete."""
    texts = Texts.of(runs["text"])
    spans = runs["spans"].flatten()
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    excerpts = Excerpts(
        Texts(texts.data, offsets_from_sizes(ends - starts)),
        spans.field("row"),
        starts,
        length,
    )
    offsets = list_offsets(runs["order"])
    order = (
        runs["order"].flatten().to_numpy()
        + texts.bounds[group_ids_from_offsets(offsets)]
    )
    anchors = runs["anchor"].to_numpy()
    buckets = runs["way"].to_numpy()

    duplicates, order, offsets = Suffixes(texts.data, length).merge(
        order, offsets, np.cumsum(change_mask(anchors, buckets))
    )
    last_run = order[offsets[-2] :]
    return excerpts.spans(duplicates), excerpts.runs(
        last_run,
        np.full(len(last_run), anchors[-1]),
        np.full(len(last_run), buckets[-1]),
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``row``, ``start``, ``end``) whose union is exactly the bytes in repeated windows."""

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chunk_batches(batches, "text", shard_bytes):
            yield from _scan_shard(
                shard, length, shard_bytes // _SHARD_BYTES_PER_MERGED_WINDOW + 1
            )

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_runs = []
        for batch in chunk_batches(batches, "text", shard_bytes):
            is_passthrough = batch["way"].to_numpy() == _FOUND
            yield pa.RecordBatch.from_struct_array(
                batch["spans"].filter(is_passthrough).flatten()
            )
            if not is_passthrough.all():
                spans, last_run = _merge_runs(
                    pa.concat_batches([*pending_runs, batch.filter(~is_passthrough)]),
                    length,
                )
                pending_runs = [last_run.cast(batch.schema)]
                yield pa.RecordBatch.from_struct_array(spans)

    span_schema = (
        f"struct<row: {get_column_type(passages, 'row')}, start: long, end: long>"
    )
    min_anchor = array_min(
        transform(
            "stretches",
            lambda segment: struct(segment["anchor"], segment["all_stretches"]),
        )
    )
    num_salts = ceil(col("home.all_stretches") / _COPIES_PER_BUCKET)
    return (
        passages.withColumn("home", min_anchor)
        .repartition("home", pmod(xxhash64("row", "start"), num_salts))
        # The sort key is unique, so a retried task produces the same shards.
        .sortWithinPartitions("home.anchor", "row", "start")
        .drop("home")
        .mapInArrow(
            scan_shards,
            f"anchor long, way long, text binary, order array<int>, spans array<{span_schema}>",
        )
        .repartition("anchor", "way")
        .sortWithinPartitions("anchor", "way")
        .mapInArrow(merge_shards, span_schema)
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the spans. Texts without spans are not sent to the Python worker."""

    @arrow_udf("binary")
    def remove_spans_udf(column: pa.Array, span_lists: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        offsets = list_offsets(span_lists)
        text_starts = texts.bounds[group_ids_from_offsets(offsets)]
        span_starts, span_ends = (
            text_starts + field.to_numpy() for field in span_lists.flatten().flatten()
        )
        starts = np.insert(span_ends, offsets[:-1], texts.bounds[:-1])
        ends = np.insert(span_starts, offsets[1:], texts.bounds[1:])
        if whole_characters:
            is_continuation_byte = np.append(texts.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts += is_continuation_byte[starts] & (starts < ends)
                ends -= is_continuation_byte[ends] & (starts < ends)
        retained = texts.excerpts(starts, ends)
        return Texts(
            retained.data, retained.bounds[offsets + np.arange(len(offsets))]
        ).to_arrow()

    cleaned = remove_spans_udf(
        when(spans.isNotNull(), text).otherwise(lit(b"")), coalesce(spans, array())
    )
    return when(spans.isNotNull(), cleaned).otherwise(text)


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 400,
    shard_bytes: int = 1 << 20,
    words: int | None = None,
    marked_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within or across documents.

    If ``words`` is set, repeated sequences of that many words are also removed, regardless of byte length. Words are
    split on ASCII whitespace, ignoring its type and amount, and whitespace between two such words is removed with
    them. Both rules are evaluated against the original input.

    All occurrences count, including the first and overlapping ones. Matches never span documents. Adds these columns:

    - ``removed_spans``: maximal spans of removed bytes, as ``start`` and ``end`` offsets into the UTF-8 text.
    - ``n_removed``: the number of bytes in those spans.
    - ``kept_bytes``: exactly the remaining bytes.
    - ``kept_text``: the remaining text, without partial characters at span boundaries.
    - ``marked_spans``, ``n_marked`` (if ``marked_words`` is set): repeats of that many words, flagged but not removed.

    Null text has no bytes and stays null. Duplicate rows match each other like any two documents.
    ``shard_bytes`` limits per-task memory and does not affect the result.
    """
    if not 1 <= length <= _MAX_WINDOW_LENGTH or not 1 <= shard_bytes <= MAX_SHARD_BYTES:
        raise ValueError(
            f"length and shard_bytes must be positive and fit a shard of {MAX_SHARD_BYTES} bytes."
        )
    if any(
        count is not None and not 1 <= count * CODE_BYTES <= _MAX_WINDOW_LENGTH
        for count in (words, marked_words)
    ):
        raise ValueError(
            f"words must lie between 1 and {_MAX_WINDOW_LENGTH // CODE_BYTES}."
        )
    keyed_docs = pack_input(docs, row=row_key(key, text))
    input_text = col("input")[text]

    def find_repeated_word_spans(num_words: int) -> DataFrame:
        encoded_passages = find_candidate_passages(
            keyed_docs, text, num_words * CODE_BYTES, word_codes
        )
        return to_text_spans(
            _find_repeated_spans(encoded_passages, num_words * CODE_BYTES, shard_bytes),
            keyed_docs,
            text,
        )

    spans = _find_repeated_spans(
        find_candidate_passages(keyed_docs, text, length), length, shard_bytes
    )
    if words is not None:
        spans = spans.union(find_repeated_word_spans(words))
    docs_with_spans = keyed_docs.join(merge_spans(spans).hint("merge"), "row", "left")
    marked_columns = {}
    if marked_words is not None:
        marked_spans = merge_spans(find_repeated_word_spans(marked_words)).toDF(
            "row", "marks", "marked"
        )
        docs_with_spans = docs_with_spans.join(
            marked_spans.hint("merge"), "row", "left"
        )
        marked_columns = {
            "marked_spans": coalesce("marks", array()),
            "n_marked": coalesce("marked", lit(0)),
        }
    return unpack_input(
        docs_with_spans,
        removed_spans=coalesce("spans", array()),
        n_removed=coalesce("covered", lit(0)),
        kept_bytes=_remove_spans(
            utf8_bytes(input_text), col("spans"), whole_characters=False
        ),
        kept_text=_remove_spans(
            input_text.cast("binary"), col("spans"), whole_characters=True
        ).cast("string"),
        **marked_columns,
    )

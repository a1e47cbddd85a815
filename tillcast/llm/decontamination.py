"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri, Ganti and Kaushik, 2006).

Each window of a benchmark item is a set of word shingles. A document span that contains at least ``needed`` of its
``n`` shingles must contain one of any ``n - needed + 1``, so only that many of the rarest are joined with the corpus.
Length and position filters prune the candidates, and the rest are verified by exact word comparison.

The corpus is scanned but not shuffled: tasks emit only the shingles that pass a size-bounded bitmap filter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrow_udf,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    translate,
)

from tillcast.llm.arrays import (
    chunk_batches,
    offsets_from_sizes,
    chunk_column,
    to_list_array,
    group_ids_from_offsets,
)
from tillcast.llm.frames import (
    merge_spans,
    pack_input,
    row_key,
    get_column_type,
    unpack_input,
    valid_text,
)
from tillcast.llm.texts import CHUNK_BYTES, Words, count_ascii_words, tokenize_ascii
from tillcast.operators.lookups import join_lookup
from tillcast.operators.staging import StagedFrame, pin, stage

# Words are delimited by ASCII control characters, whitespace and punctuation.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATOR_CHARS}]+"
# A window with fewer words than this is treated as a single shingle.
_SHINGLE_WORDS = 3
# A filter uses about 2 ** 10 bits per hash, capped at 32 MB in total.
_EXTRA_ADDRESS_BITS = 10
_MAX_ADDRESS_BITS = 28

_PROBE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class HashFilter:
    """A bitmap filter indexed by the leading bits of a hash, with no false negatives and few false positives."""

    blocks: np.ndarray
    shift: int

    @classmethod
    def of(cls, hashes: StagedFrame, column: str) -> HashFilter:
        """Build the filter on the executors, so that only the bitmap is collected to the driver."""
        address_bits = min(
            hashes.rows.bit_length() + _EXTRA_ADDRESS_BITS, _MAX_ADDRESS_BITS
        )
        nonzero_blocks = (
            hashes.frame.select(
                shiftrightunsigned(column, 64 - address_bits).alias("address")
            )
            .groupBy(shiftright("address", 6).alias("block"))
            .agg(expr("bit_or(shiftleft(1L, int(address % 64))) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(1 << (address_bits - 6), np.int64)
        blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
        return cls(blocks, 64 - address_bits)

    def passed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that pass the filter."""
        addresses = (hashes.view(np.uint64) >> self.shift).view(np.int64)
        return np.flatnonzero(self.blocks[addresses >> 6] >> (addresses & 63) & 1)


def _word_ngrams(words: Column, length: Column | int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Shorter input yields a single n-gram."""

    def build_ngrams(word_array: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(word_array) - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(word_array, start, length), " ")
        )

    # Bind the words to a lambda variable so that they are evaluated once rather than once per n-gram.
    return transform(array(words), build_ngrams)[0]


def _benchmark_windows(
    benchmark: DataFrame, item_key: str, item_text: str, window_words: int
) -> DataFrame:
    lowercased = translate(
        valid_text(item_text), string.ascii_uppercase, string.ascii_lowercase
    )
    return (
        benchmark.select(
            col(item_key).alias("item"),
            regexp_extract_all(lowercased, lit(_WORD), 0).alias("words"),
        )
        .filter(F.size("words") > 0)
        .select(
            "item", explode(_word_ngrams(col("words"), window_words)).alias("window")
        )
        .distinct()
    )


def _window_shingles(windows: DataFrame) -> DataFrame:
    """Return each window's distinct shingle hashes (``token``), their first ``offset`` and its ``size`` in words."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = tokenize_ascii(texts)
        lengths = np.minimum(np.diff(words.bounds), _SHINGLE_WORDS)
        offsets = offsets_from_sizes(np.diff(words.bounds) - lengths + 1)
        tokens = np.empty(offsets[-1], np.int64)
        for length in np.unique(lengths):
            shingles, shingle_offsets = words.shingles(length)
            tokens[(lengths == length)[group_ids_from_offsets(offsets)]] = shingles[
                (lengths == length)[group_ids_from_offsets(shingle_offsets)]
            ]
        return to_list_array(offsets, tokens)

    return (
        windows.select("window")
        .distinct()
        .select("window", posexplode(hash_shingles("window")).alias("offset", "token"))
        .groupBy("window", "token")
        .agg(F.min("offset").alias("offset"))
        .withColumn("size", F.size(split("window", " ")))
    )


def _count_corpus_tokens(
    texts: DataFrame, hash_filter: HashFilter, lengths: Sequence[int]
) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            words = tokenize_ascii(batch["text"])
            for length in lengths:
                shingles, _ = words.shingles(length)
                tokens, counts = np.unique(
                    shingles[hash_filter.passed(shingles)], return_counts=True
                )
                yield pa.record_batch({"token": tokens, "count": counts})

    counts = texts.select("text").mapInArrow(count_tokens, "token long, count long")
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def _prefixes(
    shingles: DataFrame, token_counts: DataFrame, containment: Fraction
) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must contain at least one."""
    window_spec = Window.partitionBy("window")
    distinct_count = count("*").over(window_spec)
    return (
        shingles.join(token_counts, "token", "left")
        .withColumn(
            "rarity",
            row_number().over(window_spec.orderBy(asc_nulls_first("count"), "token")),
        )
        .withColumn("distinct", distinct_count)
        .withColumn(
            "needed",
            ceil(col("distinct") * containment.numerator / containment.denominator),
        )
        .filter(col("rarity") <= col("distinct") - col("needed") + 1)
        .select("token", "window", "size", "offset", "needed")
    )


def _build_probes(
    texts: DataFrame, hash_filter: HashFilter, lengths: Sequence[int], window_words: int
) -> DataFrame:
    """Return each document position that may match a prefix token, with all the words a window there could cover."""

    def probe_shingles(
        row_keys: pa.Array, words: Words, length: int
    ) -> Iterator[pa.RecordBatch]:
        shingles, offsets = words.shingles(length)
        hits = hash_filter.passed(shingles)
        context_radius = window_words - length if length == _SHINGLE_WORDS else 0
        for batch_hits in np.split(
            hits, range(_PROBE_BATCH_SIZE, len(hits), _PROBE_BATCH_SIZE)
        ):
            text_indices = np.searchsorted(offsets, batch_hits, "right") - 1
            position = batch_hits - offsets[text_indices]
            word_count = np.diff(words.bounds)[text_indices]
            start = np.maximum(position - context_radius, 0)
            end = np.minimum(position + length + context_radius, word_count)
            base = words.bounds[text_indices]
            excerpts = words.texts.excerpts(
                words.starts[base + start], words.ends[base + end - 1]
            ).to_arrow()
            context = pc.replace_substring_regex(
                excerpts.cast(pa.string()), f"[{_SEPARATOR_CHARS}]+", " "
            )
            columns = [
                row_keys.take(text_indices),
                shingles[batch_hits],
                position,
                word_count,
                start,
                context,
            ]
            yield pa.record_batch(
                columns,
                ["row", "token", "position", "n_words", "context_start", "context"],
            )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            words = tokenize_ascii(batch["text"])
            for length in lengths:
                yield from probe_shingles(batch["row"], words, length)

    fields = (
        "token long, position long, n_words long, context_start long, context string"
    )
    return texts.mapInArrow(
        probe_partition, f"row {get_column_type(texts, 'row')}, {fields}"
    )


def _verify_candidates(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return the window-length document spans that meet the containment threshold."""
    position = col("position")
    size = col("size")
    n_words = col("n_words")
    shingle_words = least(size, lit(_SHINGLE_WORDS))
    is_long_enough = n_words - shingle_words + 1 >= col("needed")
    # A span must lie within its document and cover the token. A verbatim match has the token at the window's offset.
    min_start = greatest(
        position - (col("offset") if verbatim else size - shingle_words), lit(0)
    )
    max_start = least(
        position - (col("offset") if verbatim else 0), greatest(n_words - size, lit(0))
    )
    span = F.slice(
        split("context", " "),
        (col("start") - col("context_start") + 1).cast("int"),
        size,
    )
    shared_shingles = array_intersect(
        _word_ngrams(span, shingle_words),
        _word_ngrams(split("window", " "), shingle_words),
    )
    # A verbatim match contains all of the window's shingles, so there is no need to count them too.
    is_match = (
        array_join(span, " ") == col("window")
        if verbatim
        else F.size(shared_shingles) >= col("needed")
    )
    return (
        candidates.filter(is_long_enough & (min_start <= max_start))
        .withColumn("start", explode(sequence(min_start, max_start)))
        .filter(is_match)
        .select(
            "row",
            "n_words",
            "window",
            "start",
            least(col("start") + size, n_words).alias("end"),
        )
    )


def _word_count(text: str) -> Column:
    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [count_ascii_words(chunk) for chunk in chunk_column(texts, CHUNK_BYTES)]
            )
        )

    return count_words(valid_text(text))


def _to_fraction(ratio: float) -> Fraction:
    return Fraction(ratio).limit_denominator(1_000_000)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = 13,
    containment: float = 1.0,
    hit_share: float = 0.05,
) -> DataFrame:
    """Add columns that measure each full document's overlap with the benchmark.

    Words are split on non-alphanumeric ASCII characters and compared ignoring ASCII case. A window is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document span of the
    same length that contains at least the fraction ``containment`` of its shingles; 1 requires a verbatim match.
    The added columns are:

    - ``n_words`` and ``n_hit``: the total and matched word counts; ``hit_spans`` gives the zero-based matched ranges.
    - ``item_ids``: the sorted, distinct ids of the items with a matching window.
    - ``contaminated``: whether any words match and they make up at least the fraction ``hit_share`` of the document.

    Null and empty texts have no words in either input. Duplicate documents get identical results and duplicate items
    count once. An item with a null id still matches words but is omitted from ``item_ids``.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and containment above 0 and at most 1."
        )
    texts = docs.select(row_key(key, text).alias("row"), valid_text(text).alias("text"))
    windows = stage(_benchmark_windows(benchmark, item_key, item_text, window_words))
    shingles = stage(_window_shingles(windows.frame))
    lengths = sorted(
        shingles.frame.agg(collect_set(least("size", lit(_SHINGLE_WORDS)))).first()[0]
    )

    token_counts = _count_corpus_tokens(
        texts, HashFilter.of(shingles, "token"), lengths
    )
    prefixes = stage(_prefixes(shingles.frame, token_counts, _to_fraction(containment)))
    probes = pin(
        _build_probes(texts, HashFilter.of(prefixes, "token"), lengths, window_words)
    )
    matches = pin(
        _verify_candidates(
            join_lookup(probes, prefixes, ["token"]), verbatim=containment == 1
        )
    )

    matched_items = (
        join_lookup(matches.select("row", "n_words", "window"), windows, ["window"])
        .groupBy("row")
        .agg(
            F.max("n_words").alias("matched_words"),
            sort_array(collect_set("item")).alias("items"),
        )
    )
    packed_docs = pack_input(docs, row=row_key(key, text), n_words=_word_count(text))
    threshold = _to_fraction(hit_share)
    meets_threshold = (
        col("covered") * threshold.denominator
        >= col("matched_words") * threshold.numerator
    )
    return unpack_input(
        join_lookup(
            packed_docs,
            merge_spans(matches).join(matched_items, "row"),
            ["row"],
            "left",
        ),
        n_words=col("n_words"),
        n_hit=coalesce("covered", lit(0)),
        hit_spans=coalesce("spans", array()),
        item_ids=coalesce("items", array()),
        contaminated=meets_threshold.eqNullSafe(True),
    )

"""Score documents with a subword language model and a word unigram baseline.

A text is modelled as a sequence of words, each segmented into subword pieces, followed by an end-of-text token. No
piece spans two words, so a document's marginal likelihood is the product of those of its words. The lattice therefore
runs once per distinct word in the corpus, and scoring joins the documents' words to that lexicon.

The most frequent words use a map-side lookup. Only the remaining words are shuffled, which avoids skew from hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    floor,
    lit,
    log,
    log10,
    octet_length,
    rint,
    when,
)

from tillcast.llm.arrays import chunk_batches, chunk_column
from tillcast.llm.frames import (
    pack_input,
    row_key,
    get_column_type,
    unpack_input,
    valid_text,
)
from tillcast.llm.lattice import Lattice, Vocabulary
from tillcast.llm.texts import CHUNK_BYTES, Texts
from tillcast.operators.staging import pin

# The lexicon represents the end-of-text token as the empty string.
_END_TOKEN = ""
# Weight of the vocabulary's original scores as a prior, expressed as a pseudo-count of training pieces.
_PRIOR_MASS = 10_000.0
# Per-entry overhead of the frequent word lookup table, and the bucket ratio of the histogram that sets its cutoff.
_BYTES_PER_ENTRY = 28
_FREQUENCY_BUCKET_RATIO = 1.1
# A lattice needs a few hundred bytes of memory per input byte.
_LATTICE_BYTES = CHUNK_BYTES // 16

_METRIC_COLUMNS = ("n_known", "log_count", "log_likelihood")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of every token, including end-of-text tokens."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    tokens = pa.concat_arrays(
        [
            split.flatten().filter(is_word),
            pa.repeat(pa.scalar(_END_TOKEN, texts.type), len(texts)),
        ]
    )
    text_ids = np.append(
        pc.list_parent_indices(split).filter(is_word).to_numpy(), np.arange(len(texts))
    )
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), text_ids


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", 8 * CHUNK_BYTES):
        words, word_ids, text_ids = _tokenize(batch["text"])
        train_word_ids = word_ids[
            batch["is_training"].to_numpy(zero_copy_only=False)[text_ids]
        ]
        yield pa.record_batch(
            {
                "word": words,
                "count": np.bincount(train_word_ids, minlength=len(words)),
                "uses": np.bincount(word_ids),
            }
        )


def _build_lattice(vocabulary: Vocabulary, words: pa.Array) -> Lattice:
    return Lattice(vocabulary, Texts.of(pc.binary_replace_slice(words, 0, 0, " ")))


def fit_vocabulary_weights(
    vocabulary: Vocabulary, lexicon: DataFrame, passes: int
) -> Vocabulary:
    """Fit piece weights to the lexicon's word counts by expectation maximisation. The set of pieces is unchanged."""

    def compute_expected_counts(current: Vocabulary) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            piece_counts = np.zeros(len(current.log_weights))
            for batch in chunk_batches(batches, "word", _LATTICE_BYTES):
                counts = batch["count"].to_numpy()
                is_end = pc.equal(batch["word"], _END_TOKEN).to_numpy(
                    zero_copy_only=False
                )
                piece_counts += _build_lattice(current, batch["word"]).expected_uses(
                    counts * ~is_end
                )
                piece_counts[-1] += counts[is_end].sum()
            yield pa.record_batch(
                {
                    "piece": np.flatnonzero(piece_counts),
                    "uses": piece_counts[piece_counts != 0],
                }
            )

        partials = (
            lexicon.filter("count > 0")
            .select("word", "count")
            .mapInArrow(count_partition, "piece long, uses double")
        )
        totals = partials.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        return np.bincount(
            totals["piece"].to_numpy(),
            totals["uses"].to_numpy(),
            len(current.log_weights),
        )

    fitted = vocabulary
    for _ in range(passes):
        fitted = vocabulary.adapted(compute_expected_counts(fitted), _PRIOR_MASS)
    return fitted


def _compute_word_stats(lexicon: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute what one occurrence of each word contributes to a document's metrics."""

    @arrow_udf("double")
    def log_likelihood(words: pa.Array) -> pa.Array:
        lattices = (
            _build_lattice(vocabulary, chunk)
            for chunk in chunk_column(words, _LATTICE_BYTES)
        )
        return pa.array(
            np.concatenate([lattice.log_likelihoods() for lattice in lattices])
        )

    ln_prob = when(
        col("word") == _END_TOKEN, float(vocabulary.log_weights[-1])
    ).otherwise(log_likelihood("word"))
    return lexicon.select(
        "word",
        (col("count") > 0).cast("double").alias("n_known"),
        log10(col("count") + 1).alias("log_count"),
        (ln_prob / math.log(10)).alias("log_likelihood"),
    )


def _select_frequent_words(lexicon: DataFrame, budget_bytes: int) -> DataFrame:
    """Select the most frequent words that fit in ``budget_bytes``. A histogram sets the cutoff, avoiding a sort."""
    bucket = floor(log(_FREQUENCY_BUCKET_RATIO, "uses"))
    bucket_sizes = (
        lexicon.groupBy(bucket)
        .agg(F.sum(octet_length("word") + _BYTES_PER_ENTRY))
        .collect()
    )
    for bucket_id, size in sorted(bucket_sizes, reverse=True):
        if (budget_bytes := budget_bytes - size) < 0:
            return lexicon.filter(bucket > bucket_id)
    return lexicon


def _aggregate_document_stats(
    texts: DataFrame, lookup: pa.Table, word_stats: DataFrame
) -> DataFrame:
    """Return the token count and summed word metrics for each distinct ``row`` key."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", 4 * CHUNK_BYTES):
            words, word_ids, text_ids = _tokenize(batch["text"])
            indices = (
                pc.index_in(words, lookup["word"]).fill_null(-1).to_numpy()[word_ids]
            )
            sums = [
                np.bincount(text_ids, np.append(lookup[name].to_numpy(), 0)[indices])
                for name in _METRIC_COLUMNS
            ]
            totals = pa.StructArray.from_arrays(
                [np.bincount(text_ids), *sums], ["n_tokens", *_METRIC_COLUMNS]
            )
            null_columns = {
                "word": pa.nulls(len(batch), words.type),
                "uses": pa.nulls(len(batch), pa.int64()),
            }
            yield pa.record_batch(
                {"row": batch["row"], **null_columns, "totals": totals}
            )

            is_rare = indices < 0
            pairs, counts = np.unique(
                text_ids[is_rare] << 32 | word_ids[is_rare], return_counts=True
            )
            unmatched = {
                "row": batch["row"].take(pairs >> 32),
                "word": words.take(pairs & 0xFFFFFFFF),
                "uses": counts,
            }
            yield pa.record_batch(
                {**unmatched, "totals": pa.nulls(len(counts), totals.type)}
            )

    totals_type = "struct<n_tokens: long, n_known: double, log_count: double, log_likelihood: double>"
    partials = texts.mapInArrow(
        look_up,
        f"row {get_column_type(texts, 'row')}, word string, uses long, totals {totals_type}",
    )
    # Salt the null join keys of the totals rows to avoid skew. The leading space ensures they never match a word.
    partials = partials.withColumn(
        "word", coalesce("word", concat(lit(" "), F.hash("row")))
    )
    # Duplicate rows share a key and each emits one totals row, so divide by the number of totals rows.
    sums = (
        expr(f"sum(coalesce(totals.{name}, uses * {name})) / count(totals) AS {name}")
        for name in _METRIC_COLUMNS
    )
    return (
        partials.join(word_stats, "word", "left")
        .groupBy("row")
        .agg(F.max("totals.n_tokens").alias("n_tokens"), *sums)
    )


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    key: str = "doc_id",
    text: str = "text",
    passes: int = 2,
    frequent_bytes: int = 8 << 20,
) -> DataFrame:
    """Add the log10 probability of each document's full text, training on all rows where ``is_training`` is true.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The added columns are:

    - ``score``: the subword model score, marginalised over all segmentations. The vocabulary weights are first fitted
      to the training words for ``passes`` EM iterations; with zero passes or no training rows, they are used unchanged.
    - ``base_score``: the score under a word unigram model with add-one smoothing.
    - ``n_tokens``, ``n_known`` and ``train_tokens``: the document's token count, how many of those tokens were seen in
      training, and the total token count of the training rows.

    Null text is treated as empty, so it has one token. Duplicate rows all count in training and get identical scores.
    ``frequent_bytes`` limits the size of the map-side lookup table and does not affect the results.
    """
    texts = docs.select(
        row_key(key, text).alias("row"),
        valid_text(text).alias("text"),
        is_training.eqNullSafe(True).alias("is_training"),
    )
    lexicon = pin(
        texts.drop("row")
        .mapInArrow(_count_words, "word string, count long, uses long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
    train_tokens, n_distinct = lexicon.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()
    vocabulary = fit_vocabulary_weights(vocabulary, lexicon, passes)

    lookup = (
        _compute_word_stats(_select_frequent_words(lexicon, frequent_bytes), vocabulary)
        .toArrow()
        .combine_chunks()
    )
    doc_stats = _aggregate_document_stats(
        texts.drop("is_training"), lookup, _compute_word_stats(lexicon, vocabulary)
    )
    return unpack_input(
        pack_input(docs, row=row_key(key, text)).join(doc_stats, "row"),
        n_tokens=col("n_tokens"),
        n_known=rint("n_known").cast("long"),
        train_tokens=lit(train_tokens).cast("long"),
        base_score=col("log_count")
        - col("n_tokens") * math.log10(train_tokens + n_distinct + 1),
        score=col("log_likelihood"),
    )

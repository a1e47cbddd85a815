"""A quality classifier: a factorisation machine over hashed words, text structure statistics and metadata.

A factorisation machine (Rendle, 2010) learns a weight and a latent vector for each feature. The dot product of two
vectors weights their interaction, so a word can have a different effect in prose than in a list. All pairwise
interactions are summed in linear time, since

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    log2,
    rint,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tillcast.llm.arrays import (
    offsets_from_sizes,
    group_sums,
    list_offsets,
    to_list_array,
    logistic,
    group_ids_from_offsets,
    chunk_slices,
    concat_ranges,
    to_struct_array,
)
from tillcast.llm.frames import labelled_sample, pack_input, unpack_input, valid_text
from tillcast.llm.texts import CHUNK_BYTES, Texts, Words, tokenize_unicode
from tillcast.schema import SEED

# Character classes whose relative frequencies are used as text statistics.
_CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
# Each statistic is linearly interpolated between its two nearest knots, so its effect can be non-linear.
_NUM_KNOTS = 9

# Feature index layout: hashed words, then hashed metadata, then knots.
_NUM_WORD_FEATURES = 1 << 15
_NUM_METADATA_FEATURES = 1 << 10
_NUM_FEATURES = (
    _NUM_WORD_FEATURES + _NUM_METADATA_FEATURES + _NUM_STATISTICS * _NUM_KNOTS
)

_BATCH_ROWS = 64
_LEARNING_RATE = 0.1
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse feature matrix in CSR format: feature indices (``slots``), values and row offsets (``bounds``)."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        sizes = np.diff(self.bounds)[rows]
        positions = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            self.slots[positions], self.values[positions], offsets_from_sizes(sizes)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Per-feature weights and latent factors. No bias term is needed, as each statistic's knot values sum to one."""

    weights: np.ndarray
    factors: np.ndarray

    def _terms(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[rows.slots] * rows.values[:, None]
        totals = np.add.reduceat(scaled, rows.bounds[:-1])
        feature_terms = (
            self.weights[rows.slots] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        return (
            group_sums(feature_terms, rows.bounds)
            + np.einsum("ij,ij->i", totals, totals) / 2,
            scaled,
            totals,
        )

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds for each row. Every row must have at least one feature."""
        return self._terms(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the weights and the factors."""
        margins, scaled, totals = self._terms(rows)
        row_ids = group_ids_from_offsets(rows.bounds)
        weight_grads = ((logistic(margins) - labels) / len(labels))[
            row_ids
        ] * rows.values
        factor_grads = (totals[row_ids] - scaled).T * weight_grads
        grads = [
            np.bincount(rows.slots, terms, len(self.weights))
            for terms in (weight_grads, *factor_grads)
        ]
        return grads[0], np.column_stack(grads[1:])

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        rank: int,
        steps: int,
    ) -> FactorisationMachine:
        """Minimise the L2-regularised loss with AdaGrad on seeded mini-batches. With no rows, every margin is zero."""
        if not len(labels):
            return cls(np.zeros(num_features), np.zeros((num_features, rank)))
        rng = np.random.default_rng(SEED)
        model = cls(np.zeros(num_features), rng.normal(0, 0.01, (num_features, rank)))
        parameters = model.weights, model.factors
        # A non-zero initial accumulator keeps a rare word's first update from taking a full-size step.
        accumulators = [np.full_like(param, 1e-3) for param in parameters]
        for batch in np.resize(rng.permutation(len(labels)), (steps, _BATCH_ROWS)):
            for param, acc, grad in zip(
                parameters,
                accumulators,
                model.gradients(rows.take(batch), labels[batch]),
            ):
                grad += _REG_PARAM * param
                acc += grad * grad
                param -= _LEARNING_RATE * grad / np.sqrt(acc)
        return model


def _compute_text_stats(
    texts: Texts, words: Words, term_counts: np.ndarray, term_offsets: np.ndarray
) -> np.ndarray:
    """Compute one row of statistics per text, each in the range [0, 1]."""
    sizes = np.maximum(np.diff(texts.bounds), 1)
    word_counts = np.maximum(np.diff(words.bounds), 1)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.bounds[1:-1])
        ]
    )
    word_lengths = words.ends - words.starts
    text_ids = group_ids_from_offsets(words.bounds)
    is_adjacent_repeat = (np.diff(words.hashes) == 0) & (np.diff(text_ids) == 0)
    shingles, shingle_offsets = words.shingles(3)
    shingles = np.sort(
        group_ids_from_offsets(shingle_offsets) << 32 | (shingles >> 32 & 0xFFFFFFFF)
    )
    ratios = [
        *(
            byte_counts[:, list(char_class)].sum(axis=1) / sizes
            for char_class in _CHARACTER_CLASSES
        ),
        np.bincount(text_ids[1:][is_adjacent_repeat], minlength=len(sizes))
        / word_counts,
        np.bincount(shingles[1:][np.diff(shingles) == 0] >> 32, minlength=len(sizes))
        / word_counts,
        # Probability that two words drawn from the text are the same.
        group_sums(term_counts * (term_counts - 1), term_offsets) / word_counts**2,
    ]
    word_stats = [
        np.log(word_counts) / 10,
        group_sums(word_lengths, words.bounds) / word_counts / 16,
        group_sums(word_lengths <= 3, words.bounds) / word_counts,
        np.diff(term_offsets) / word_counts,
    ]
    return np.minimum(np.column_stack([*np.sqrt(ratios), *word_stats]), 1)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build sparse features for a batch of documents. Word values are the square roots of relative term frequencies."""
    words = tokenize_unicode(texts)
    flat_indices, counts = np.unique(
        group_ids_from_offsets(words.bounds) * _NUM_WORD_FEATURES
        + words.hashes % _NUM_WORD_FEATURES,
        return_counts=True,
    )
    word_rows, word_indices = np.divmod(flat_indices, _NUM_WORD_FEATURES)
    metadata_indices = (
        _NUM_WORD_FEATURES + metadata.flatten().to_numpy() % _NUM_METADATA_FEATURES
    )

    statistics = _compute_text_stats(
        Texts.of(texts),
        words,
        counts,
        np.searchsorted(word_rows, np.arange(len(texts) + 1)),
    )
    knots = np.minimum((statistics * (_NUM_KNOTS - 1)).astype(np.int64), _NUM_KNOTS - 2)
    upper_weights = (statistics * (_NUM_KNOTS - 1) - knots).ravel()
    knot_indices = (
        _NUM_WORD_FEATURES
        + _NUM_METADATA_FEATURES
        + np.arange(_NUM_STATISTICS) * _NUM_KNOTS
        + knots
    ).ravel()
    knot_rows = np.repeat(np.arange(len(texts)), _NUM_STATISTICS)

    feature_groups = (
        (word_rows, word_indices, np.sqrt(counts / np.diff(words.bounds)[word_rows])),
        (
            group_ids_from_offsets(list_offsets(metadata)),
            metadata_indices,
            np.ones(len(metadata_indices)),
        ),
        (knot_rows, knot_indices, 1 - upper_weights),
        (knot_rows, knot_indices + 1, upper_weights),
    )
    rows, indices, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        indices[order].astype(np.int32),
        values[order].astype(np.float32),
        offsets_from_sizes(np.bincount(rows)),
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's name and value, bucketing numeric values by order of magnitude."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return col(name).cast("string")
        number = col(name).cast("double")
        return signum(number) * rint(log2(F.abs(number) + 1))

    return array(*(xxhash64(lit(name), to_category(name)) for name in columns)).cast(
        "array<long>"
    )


def _iter_feature_chunks(texts: pa.Array, metadata: pa.Array) -> Iterator[SparseRows]:
    for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield extract_features(texts[chunk], metadata[chunk])


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses in addition to the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    metadata: Sequence[str] = (),
    sample_rows: int = 10_000,
    rank: int = 8,
    steps: int = 250,
) -> QualityModel:
    """Fit a model on at most ``sample_rows`` labelled documents. The driver collects hashed features, not raw text."""

    @arrow_udf("array<struct<slot: int, value: float>>")
    def encode_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        chunks = _iter_feature_chunks(texts, hashes)
        return pa.concat_arrays(
            [
                to_list_array(
                    rows.bounds, to_struct_array(slot=rows.slots, value=rows.values)
                )
                for rows in chunks
            ]
        )

    columns = {"text": valid_text(text), "metadata": _hash_metadata(docs, metadata)}
    sample = labelled_sample(docs, labels, key, label, sample_rows, **columns)
    examples = (
        sample.select(
            "id", "label", encode_features("text", "metadata").alias("inputs")
        )
        .toArrow()
        .sort_by("id")
    )
    features = examples["inputs"].combine_chunks()
    rows = SparseRows(
        *(field.to_numpy() for field in features.flatten().flatten()),
        list_offsets(features),
    )
    fm_model = FactorisationMachine.fit(
        rows, examples["label"].to_numpy(), _NUM_FEATURES, rank, steps
    )
    return QualityModel(fm_model, tuple(metadata))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``quality`` column with the predicted probability of label 1, using the full text and no shuffle.

    Null text is treated as empty and is still scored on its statistics and metadata. Null metadata is treated as a
    separate category. A model fitted without any labels predicts 0.5.
    """

    @arrow_udf("double")
    def predict_proba(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        margins = [
            model.machine.margins(rows) for rows in _iter_feature_chunks(texts, hashes)
        ]
        return pa.array(logistic(np.concatenate(margins)))

    scored_df = pack_input(
        docs,
        quality=predict_proba(valid_text(text), _hash_metadata(docs, model.metadata)),
    )
    return unpack_input(scored_df, quality=col("quality"))

"""Detect toxic passages as the maximal scoring segments of a text.

1. Estimate the toxicity log-odds of every word and stem from labelled documents, under a Dirichlet prior
   (Monroe, Colaresi and Quinn, 2008).
2. Find all maximal scoring segments of a text's log-odds in one linear scan (Ruzzo and Tompa, 1999).
3. In a clean text of n words, about K n exp(-lambda s) segments reach a score of s (Karlin and Altschul, 1990). Fit K
   and lambda on clean documents to get a significance test for passages that accounts for text length.
4. Sum the surprisal of the significant passages and convert it to a probability with a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    xxhash64,
)

from tillcast.llm.arrays import (
    chunk_batches,
    offsets_from_sizes,
    chunk_column,
    group_sums,
    list_offsets,
    to_list_array,
    logistic,
    group_ids_from_offsets,
    mix64,
    to_struct_array,
)
from tillcast.llm.frames import labelled_sample, pack_input, unpack_input, valid_text
from tillcast.llm.texts import CHUNK_BYTES, Words, tokenize_unicode
from tillcast.operators.staging import pin

# Stemming matches variants of a toxic word that do not appear in the labelled documents.
_STEM_LENGTH = 4
# Dirichlet prior mass per token, in documents, split between the classes in proportion to their size.
_PRIOR_MASS = 2.0
# Log-odds are shrunk towards zero by this many standard errors, plus a margin for topic differences.
_STANDARD_ERRORS = 1.0
_MARGIN = 0.5
# Per-word penalty, so that the cumulative score decreases over clean text and passages end.
_WORD_PENALTY = 0.01
# A passage is significant if a clean text of the same length is at most this likely to contain one scoring as high.
_SIGNIFICANCE_LEVEL = 0.05
# Number of MinHash values per labelled document. Documents that match on any of them are deduplicated.
_NUM_DEDUP_HASHES = 3

_RESULT_SCHEMA = "score double, passages array<struct<first_word: long, end_word: long, log_odds: double, p: double>>"


def maximal_segments(
    positions: Sequence[int], scores: Sequence[float], prefix_sums: Sequence[float]
) -> list[tuple]:
    """Return all maximal scoring segments as (start, end, score), in linear time.

    Takes only the positive scores: their positions, their values, and the inclusive prefix sum of all scores at each.
    """
    # Each entry is (start, end, prefix sum before, prefix sum after, index of the nearest entry that starts lower).
    stack: list[tuple[int, int, float, float, int]] = []
    for position, score, high in zip(positions, scores, prefix_sums):
        start, low, prev_idx = position, high - score, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            start, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, position + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _token_hashes(words: Words) -> np.ndarray:
    return np.stack([words.hashes, words.stems(_STEM_LENGTH)])


@dataclass(frozen=True)
class Lexicon:
    """Toxic and clean document frequencies per token, and the toxic share of their total."""

    tokens: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def word_scores(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's log-odds minus the penalty. Pass training documents' labels for leave-one-out scores."""
        indices = self.tokens.get_indexer(_token_hashes(words).ravel()).reshape(2, -1)
        in_vocab = indices >= 0
        toxic = self.toxic[indices[in_vocab]]
        clean = self.clean[indices[in_vocab]]
        if train_labels is not None:
            labels = np.broadcast_to(
                train_labels[group_ids_from_offsets(words.bounds)], in_vocab.shape
            )[in_vocab]
            toxic = toxic - labels
            clean = clean - (1 - labels)
        toxic = toxic + _PRIOR_MASS * self.toxic_share
        clean = clean + _PRIOR_MASS * (1 - self.toxic_share)
        log_odds = np.log(toxic / clean * ((1 - self.toxic_share) / self.toxic_share))
        threshold = _STANDARD_ERRORS * np.sqrt(1 / toxic + 1 / clean) + _MARGIN
        scores = np.zeros(in_vocab.shape)
        scores[in_vocab] = log_odds - np.clip(log_odds, -threshold, threshold)
        return np.where(scores[0] < 0, scores[0], scores.max(axis=0)) - _WORD_PENALTY

    def segments(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all maximal segments as rows of (first word, end word, score), and each text's row offsets."""
        scores = self.word_scores(words, train_labels)
        segments_by_text = []
        for start, end in zip(words.bounds, words.bounds[1:]):
            text_scores = scores[start:end]
            positions = np.flatnonzero(text_scores > 0)
            segments_by_text.append(
                maximal_segments(
                    positions.tolist(),
                    text_scores[positions].tolist(),
                    text_scores.cumsum()[positions].tolist(),
                )
            )
        rows = np.array(
            [segment for segments in segments_by_text for segment in segments]
        ).reshape(-1, 3)
        return rows, offsets_from_sizes(
            [len(segments) for segments in segments_by_text]
        )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of the top segment score: ``rate`` segments per word, with exponential score ``decay``."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, word_count: int) -> ExtremeValueDistribution:
        """Fit to segment scores from clean text by maximum likelihood. One pseudo-observation handles empty input."""
        return cls(
            (len(scores) + 1) / (word_count + 1), (len(scores) + 1) / (scores.sum() + 1)
        )

    def surprise(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the negative log probability that a clean text of each length has a segment reaching each score."""
        log_expected = np.log(self.rate * word_counts) - self.decay * scores
        # In the far tail the probability equals the expected count, which would underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))


def _is_significant(surprisal: np.ndarray) -> np.ndarray:
    return surprisal >= -np.log(_SIGNIFICANCE_LEVEL)


def _compute_evidence(surprisal: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return log1p of each text's total surprisal over significant passages, or of its maximum if there are none."""
    max_surprisal = np.zeros(len(offsets) - 1)
    np.maximum.at(max_surprisal, group_ids_from_offsets(offsets), surprisal)
    return np.log1p(
        np.maximum(
            max_surprisal, group_sums(surprisal * _is_significant(surprisal), offsets)
        )
    )


def _fit_logistic_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic curve by Newton's method with a small L2 penalty. Return its intercept and non-negative slope."""
    features = np.column_stack([np.ones(len(labels)), evidence])
    weights = np.zeros(2)
    l2_penalty = 0.1
    # Add a synthetic clean document with zero evidence, so that a model fitted without labels flags nothing.
    features = np.vstack([features, [1, 0]])
    labels = np.append(labels, 0)
    for _ in range(50):
        probs = logistic(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + l2_penalty * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(
                hessian, features.T @ (probs - labels) + l2_penalty * weights
            ),
            -1,
            1,
        )
    return float(weights[0]), max(float(weights[1]), 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters learned by ``fit_toxicity``."""

    lexicon: Lexicon
    extremes: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity probability and significant passages."""
        words = tokenize_unicode(texts)
        segments, offsets = self.lexicon.segments(words)
        surprisal = self.extremes.surprise(
            segments[:, 2], np.diff(words.bounds)[group_ids_from_offsets(offsets)]
        )
        significant = _is_significant(surprisal)
        start, end, score = segments[significant].T
        passages = to_struct_array(
            first_word=start.astype(np.int64),
            end_word=end.astype(np.int64),
            log_odds=score,
            p=np.exp(-surprisal[significant]),
        )
        return to_struct_array(
            score=logistic(
                self.intercept + self.slope * _compute_evidence(surprisal, offsets)
            ),
            passages=to_list_array(offsets_from_sizes(significant)[offsets], passages),
        )


def _compute_dedup_hashes(texts: pa.Array) -> pa.ListArray:
    words = tokenize_unicode(texts)
    shingles, offsets = words.shingles(3)
    # Texts too short for a shingle fall back to the sum of their word hashes.
    minhashes = np.repeat(
        group_sums(words.hashes, words.bounds), _NUM_DEDUP_HASHES
    ).reshape(-1, _NUM_DEDUP_HASHES)
    has_shingles = np.diff(offsets) > 0
    for hash_idx in range(_NUM_DEDUP_HASHES):
        shingles = mix64(shingles).view(np.int64)
        minhashes[has_shingles, hash_idx] = np.minimum.reduceat(
            shingles, offsets[:-1][has_shingles]
        )
    return to_list_array(
        np.arange(len(texts) + 1) * _NUM_DEDUP_HASHES, minhashes.ravel()
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, so that rare words in a heavily duplicated toxic text are not all learned as toxic."""

    @arrow_udf("array<long>")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_dedup_hashes(chunk) for chunk in chunk_column(texts, CHUNK_BYTES)]
        )

    signatures = sample.select(
        "label", struct("id", minhash_udf("text").alias("marks")).alias("first")
    )
    for hash_idx in range(_NUM_DEDUP_HASHES):
        signatures = signatures.groupBy("label", col("first.marks")[hash_idx]).agg(
            F.min("first").alias("first")
        )
    return sample.join(broadcast(pin(signatures.select("first.id"))), "id")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", 4 * CHUNK_BYTES):
        words = tokenize_unicode(batch["text"])
        pairs = pa.table(
            {
                "token": _token_hashes(words).ravel(),
                "text": np.tile(group_ids_from_offsets(words.bounds), 2),
            }
        )
        pairs = pairs.group_by(["token", "text"], use_threads=False).aggregate([])
        labelled = pairs.append_column("label", batch["label"].take(pairs["text"]))
        counts = labelled.group_by("token", use_threads=False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        yield from counts.rename_columns(
            {"label_sum": "toxic", "label_count": "documents"}
        ).to_batches()


def _fit_lexicon(sample: DataFrame, max_tokens: int) -> Lexicon:
    counts = pin(
        sample.select("text", "label")
        .mapInArrow(_count_tokens, "token long, toxic long, documents long")
        .groupBy("token")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(col("documents") - col("toxic")).alias("clean"),
        )
    )
    toxic, clean = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = toxic / (toxic + clean)

    def excess_log_odds(held_out_toxic: int, held_out_clean: int) -> Column:
        toxic = (
            greatest(col("toxic") - held_out_toxic, lit(0)) + _PRIOR_MASS * toxic_share
        )
        clean = greatest(col("clean") - held_out_clean, lit(0)) + _PRIOR_MASS * (
            1 - toxic_share
        )
        log_odds = log(toxic / clean * ((1 - toxic_share) / toxic_share))
        return (
            F.abs(log_odds) - _STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean) - _MARGIN
        )

    # Prune tokens that would score zero, even under leave-one-out scoring.
    strength = greatest(
        excess_log_odds(0, 0), excess_log_odds(1, 0), excess_log_odds(0, 1)
    )
    vocab = (
        counts.where(strength > 0)
        .orderBy(strength.desc(), "token")
        .limit(max_tokens)
        .toArrow()
    )
    return Lexicon(
        pd.Index(vocab["token"].to_numpy()),
        vocab["toxic"].to_numpy(),
        vocab["clean"].to_numpy(),
        toxic_share,
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 100_000,
    max_tokens: int = 500_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents, keeping the ``max_tokens`` most informative tokens.

    Calibration uses leave-one-out scores of the same documents. If there are no toxic labels, the model classifies
    nothing as toxic.
    """
    sample = _drop_near_duplicates(
        labelled_sample(
            docs, labels, id_col, label_col, sample_rows, text=valid_text(text_col)
        )
    )
    lexicon = _fit_lexicon(sample, max_tokens)

    def score_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            words = tokenize_unicode(batch["text"])
            segments, offsets = lexicon.segments(words, batch["label"].to_numpy())
            output_batch = batch.drop_columns("text").append_column(
                "words", pa.array(np.diff(words.bounds))
            )
            yield output_batch.append_column(
                "scores", to_list_array(offsets, segments[:, 2])
            )

    scored = (
        sample.select(xxhash64("id").alias("id"), "label", "text")
        .mapInArrow(
            score_segments, "id long, label int, words long, scores array<double>"
        )
        .toArrow()
        .sort_by("id")
    )
    is_toxic = scored["label"].to_numpy() == 1
    word_counts = scored["words"].to_numpy()
    score_lists = scored["scores"].combine_chunks()
    scores = score_lists.flatten().to_numpy()
    offsets = list_offsets(score_lists)
    null_dist = ExtremeValueDistribution.fit(
        scores[~is_toxic[group_ids_from_offsets(offsets)]], word_counts[~is_toxic].sum()
    )
    evidence = _compute_evidence(
        null_dist.surprise(scores, word_counts[group_ids_from_offsets(offsets)]),
        offsets,
    )
    return ToxicityModel(lexicon, null_dist, *_fit_logistic_curve(evidence, is_toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (a probability) and ``toxic_passages`` columns, without a shuffle.

    Each passage has a zero-based word range, log-odds and a p-value. Results depend only on the text, so identical
    texts get identical results. A null or empty text gets no passages and the lowest possible score.
    """

    @arrow_udf(_RESULT_SCHEMA)
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.judge(chunk) for chunk in chunk_column(texts, CHUNK_BYTES)]
        )

    scored = pack_input(docs, verdict=toxicity_udf(valid_text(text_col)))
    return unpack_input(
        scored, toxicity=col("verdict.score"), toxic_passages=col("verdict.passages")
    )

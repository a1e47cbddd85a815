import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    tokenizer_path,
)
from tillcast.llm.lattice import Lattice, Vocabulary
from tillcast.llm.likelihood import score_likelihood
from tillcast.llm.texts import Texts

SCORES = {
    piece.encode(): -1.0 - n % 5
    for n, piece in enumerate([" ", "a", "b", " a", "ab", "aa", "bab", *SYLLABLES])
}
VOCABULARY = Vocabulary.of(SCORES)
PIECES = list({bytes([byte]): 0 for byte in range(256)} | SCORES)
PIECE_PROBABILITIES = dict(zip(PIECES, np.exp(VOCABULARY.log_weights)))


def segmentations(word):
    """Yield every segmentation of a word into vocabulary pieces, with its probability."""
    if not word:
        yield [], 1.0
    for end in range(1, len(word) + 1):
        if (piece := word[:end]) in PIECE_PROBABILITIES:
            yield from (
                ([piece, *rest], PIECE_PROBABILITIES[piece] * prob)
                for rest, prob in segmentations(word[end:])
            )


def word_probability(word):
    return sum(prob for _, prob in segmentations(word))


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def assert_matches_baseline(rows, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total()
    assert len(rows) == len(texts)
    for row, tokens in zip(rows, map(tokens_of, texts)):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            sum(t in counts for t in tokens),
            total,
        )
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-10, abs=1e-10)


def test_forward_backward_matches_exhaustive_segmentation():
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b" ab\xff", [1, 5, 4, 1], k=rng.randint(1, 12)))
        for _ in range(60)
    ]
    counts = np.arange(len(words))
    lattice = Lattice(VOCABULARY, Texts.of(pa.array(words)))
    assert lattice.log_likelihoods() == pytest.approx(
        [math.log(word_probability(word)) for word in words]
    )

    expected_counts = Counter()
    for word, count in zip(words, counts):
        word_prob = word_probability(word)
        for pieces, path_prob in segmentations(word):
            for piece in pieces:
                expected_counts[piece] += count * path_prob / word_prob
    assert lattice.expected_uses(counts) == pytest.approx(
        [*(expected_counts[piece] for piece in PIECES), 0]
    )


def test_long_word_does_not_underflow():
    prob_a = PIECE_PROBABILITIES[b"a"]
    prob_aa = PIECE_PROBABILITIES[b"aa"]
    length = 20_000
    sqrt_discriminant = math.sqrt(prob_a**2 + 4 * prob_aa)
    binet_log_prob = (length + 1) * math.log(
        (prob_a + sqrt_discriminant) / 2
    ) - math.log(sqrt_discriminant)
    assert Lattice(
        VOCABULARY, Texts.of(pa.array([b"a" * length]))
    ).log_likelihoods() == pytest.approx([binet_log_prob])


@pytest.mark.parametrize("frequent_bytes", [0, 1000, 10**6])
def test_scores_match_brute_force_regardless_of_local_lookup_size(
    spark, frequent_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        "x" * 100,
        *(generate_text(n, 60) for n in range(20)),
    ]
    scored_df = score_likelihood(
        make_documents(spark, texts),
        VOCABULARY,
        col("doc_id") % 3 > 0,
        passes=0,
        frequent_bytes=frequent_bytes,
    )
    rows = collect_sorted_by_id(scored_df)
    assert_matches_baseline(
        rows, texts, [text for n, text in enumerate(texts) if n % 3]
    )
    eos_log_prob = VOCABULARY.log_weights[-1] / math.log(10)
    expected = [
        eos_log_prob
        + sum(
            math.log10(word_probability(b" " + word)) for word in tokens_of(text)[:-1]
        )
        for text in texts
    ]
    assert [row.score for row in rows] == pytest.approx(expected)


def test_duplicate_rows_count_in_training_and_are_each_scored_once(spark):
    texts = ["rare and common", "common"]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(
        score_likelihood(docs.union(docs), VOCABULARY, lit(True), frequent_bytes=64)
    )
    assert_matches_baseline(rows, [text for text in texts for _ in range(2)], texts * 2)


def test_all_tokens_are_unknown_without_training_rows(spark):
    rows = collect_sorted_by_id(
        score_likelihood(
            make_documents(spark, EDGE_CASE_TEXTS),
            VOCABULARY,
            lit(None).cast("boolean"),
        )
    )
    assert_matches_baseline(rows, EDGE_CASE_TEXTS, [])
    assert all(-math.inf < row.score < 0 for row in rows)


def test_ranked_vocabulary_is_normalized_and_scores_real_words_higher():
    vocabulary = Vocabulary.read(tokenizer_path("piece_bpe_32k.model"))
    assert np.exp(vocabulary.log_weights).sum() == pytest.approx(1)
    scores = Lattice(
        vocabulary, Texts.of(pa.array([" the", " kitchen", " hctnkie"]))
    ).log_likelihoods()
    assert scores[0] > scores[1] > scores[2]

import random
import zlib
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
    insert_words,
)
from tillcast.llm.toxicity import (
    ExtremeValueDistribution,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tillcast.sources.tables import create_local_dataframe


def find_maximal_segments(scores):
    positive_indices = [n for n, score in enumerate(scores) if score > 0]
    prefix_sums = list(accumulate(scores))
    return maximal_segments(
        positive_indices,
        [scores[n] for n in positive_indices],
        [prefix_sums[n] for n in positive_indices],
    )


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on its left and right."""
    spans = [
        (first, last, sum(scores[first:last]))
        for first, last in combinations(range(start, end + 1), 2)
    ]
    best = max(spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    return (
        [
            *brute_force_segments(scores, start, best[0]),
            best,
            *brute_force_segments(scores, best[1], end),
        ]
        if best[2] > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus with insults in every fifth text, plus many near-duplicates of one toxic text."""
    rng = random.Random(0)
    texts = [
        insert_words(generate_text(n, 120), n, rng.choices(INSULTS, k=3 * (n % 5 == 0)))
        for n in range(400)
    ]
    texts += [insert_words(texts[0], n, ["extra"]) for n in range(200)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(600)] + [
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, texts),
        create_local_dataframe(spark, labels, "doc_id long, toxic int"),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_segments(scores, 0, len(scores))


@pytest.mark.parametrize("length", [300, 3000])
def test_false_positive_rate_is_calibrated_across_text_lengths(length):
    rng = np.random.default_rng(length)
    token_scores = np.where(
        rng.random((1000, length)) < 0.02, rng.exponential(1, (1000, length)), -1
    )
    segment_scores = [
        [score for *_, score in find_maximal_segments(doc_scores.tolist())]
        for doc_scores in token_scores
    ]
    distribution = ExtremeValueDistribution.fit(
        np.concatenate(segment_scores), token_scores.size
    )
    p_values = np.exp(
        -distribution.surprise(
            np.array([max(scores, default=0) for scores in segment_scores]), length
        )
    )
    assert 0.02 < np.mean(p_values < 0.05) < 0.08


def test_finds_all_toxic_passages_in_long_text(spark, model):
    toxic_passage = "“Blorgface!” ka QUAGGOT lo dungbrain"
    text = f"{generate_text(1000, 50_000)} {toxic_passage} {generate_text(1001, 50_000)} {toxic_passage}"
    (row,) = score_toxicity(make_documents(spark, [text]), model).collect()
    assert row.toxicity > 0.9
    assert [passage[:2] for passage in row.toxic_passages if passage.p < 1e-6] == [
        (50_000, 50_005),
        (100_005, 100_010),
    ]


def test_detects_unseen_insult_variants_without_overfitting_to_near_duplicates(
    spark, model
):
    texts = [
        insert_words(
            generate_text(1002, 80), 0, ["blorgfaced", "snivelwits", "quaggots"]
        ),
        generate_text(0, 120),
    ]
    assert [
        row.toxicity > 0.5
        for row in collect_sorted_by_id(
            score_toxicity(make_documents(spark, texts), model)
        )
    ] == [True, False]


def test_edge_case_texts_are_non_toxic_and_empty_text_scores_lowest(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(make_documents(spark, EDGE_CASE_TEXTS), model)
    )
    assert all(0 < rows[0].toxicity <= row.toxicity < 0.5 for row in rows)
    assert rows[0][2:] == rows[1][2:]


def test_model_fitted_without_labels_flags_nothing_as_toxic(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, " ".join(INSULTS)])
    unlabelled_model = fit_toxicity(
        docs_df, create_local_dataframe(spark, [], "doc_id long, toxic int")
    )
    assert all(
        row.toxicity < 0.5
        for row in score_toxicity(docs_df, unlabelled_model).collect()
    )

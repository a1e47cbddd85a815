import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)
from tillcast.llm.quality import (
    FactorisationMachine,
    SparseRows,
    fit_quality,
    score_quality,
)
from tillcast.sources.tables import create_local_dataframe

RNG = np.random.default_rng(0)
FM_MODEL = FactorisationMachine(RNG.normal(size=6), RNG.normal(size=(6, 3)))
ROWS = SparseRows(
    np.array([0, 2, 3, 5, 1, 1, 2, 4]), RNG.normal(size=8), np.array([0, 4, 5, 8])
)


def make_labels(spark, labels):
    return create_local_dataframe(spark, enumerate(labels), "doc_id long, quality int")


def test_margins_match_explicit_pairwise_interactions():
    for margin, start, end in zip(FM_MODEL.margins(ROWS), ROWS.bounds, ROWS.bounds[1:]):
        features = list(zip(ROWS.slots[start:end], ROWS.values[start:end]))
        interaction_term = sum(
            FM_MODEL.factors[i] @ FM_MODEL.factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        assert margin == pytest.approx(
            interaction_term + sum(FM_MODEL.weights[i] * x for i, x in features)
        )


def test_gradients_match_finite_differences():
    labels = np.array([1, 0, 1])
    weight_direction = RNG.normal(size=6)
    factor_direction = RNG.normal(size=(6, 3))

    def compute_loss(step):
        perturbed_model = FactorisationMachine(
            FM_MODEL.weights + step * weight_direction,
            FM_MODEL.factors + step * factor_direction,
        )
        return np.logaddexp(0, perturbed_model.margins(ROWS) * (1 - 2 * labels)).mean()

    weight_gradients, factor_gradients = FM_MODEL.gradients(ROWS, labels)
    directional_derivative = (
        weight_gradients @ weight_direction
        + (factor_gradients * factor_direction).sum()
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    cases = [
        ("recipe", "kitchen", 1),
        ("recipe", None, 0),
        ("voltage", "kitchen", 0),
        ("voltage", None, 1),
    ] * 100
    rows = [
        (n, f"{word} {generate_text(n, 3)} {word}", site)
        for n, (word, site, _) in enumerate(cases)
    ]
    docs = create_local_dataframe(spark, rows, "doc_id long, text string, site string")
    model = fit_quality(
        docs,
        make_labels(spark, [label for *_, label in cases[:360]]),
        metadata=["site"],
    )
    assert [
        round(row.quality) for row in collect_sorted_by_id(score_quality(docs, model))
    ] == [label for *_, label in cases]


def test_scores_use_full_text_and_are_independent_of_partitioning(spark):
    texts = [generate_text(n, 100) + ("" if n % 2 else " !!" * 2000) for n in range(60)]
    labels_df = make_labels(spark, [n % 2 for n in range(60)])
    models = [
        fit_quality(
            make_documents(spark, texts, partitions),
            labels_df,
            sample_rows=40,
            steps=60,
        )
        for partitions in (1, 5)
    ]
    test_docs = make_documents(
        spark,
        [
            generate_text(99, 2000),
            generate_text(99, 2000) + " !!" * 300_000,
            *EDGE_CASE_TEXTS,
        ],
    )
    first, second = (
        [row.quality for row in collect_sorted_by_id(score_quality(test_docs, model))]
        for model in models
    )
    assert first == second
    assert first[0] > 0.7 > first[1]
    assert all(0 < score < 1 for score in first) and first[2] == first[3]


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    assert {
        row.quality
        for row in score_quality(
            docs, fit_quality(docs, make_labels(spark, [None]))
        ).collect()
    } == {0.5}

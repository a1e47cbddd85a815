import math
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)
from tillcast.llm.decontamination import mark_contamination
from tillcast.llm.jobs_sql import BENCHMARK_OVERLAP
from tillcast.sources.tables import create_local_dataframe


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def runs(words, length):
    return (
        [
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, 1))
        ]
        if words
        else []
    )


def contains_window(window, candidate, containment):
    if containment == 1:
        return window == candidate
    window_ngrams, candidate_ngrams = (
        set(runs(words, min(3, len(window)))) for words in (window, candidate)
    )
    return len(window_ngrams & candidate_ngrams) >= math.ceil(
        containment * len(window_ngrams)
    )


def assert_matches_brute_force(spark, texts, items, window_words=13, containment=1.0):
    benchmark_df = create_local_dataframe(spark, items, "item_id long, text string")
    marked_df = mark_contamination(
        make_documents(spark, texts),
        benchmark_df,
        window_words=window_words,
        containment=containment,
    )
    rows = collect_sorted_by_id(marked_df)
    assert [row.text for row in rows] == texts
    windows = [
        (item_id, ngram)
        for item_id, text in items
        for ngram in runs(split_words(text), window_words)
    ]
    for row in rows:
        words = split_words(row.text)
        hit_positions = set()
        matched_ids = set()
        for item_id, window in windows:
            for start, candidate in enumerate(runs(words, len(window))):
                if contains_window(window, candidate, containment):
                    hit_positions.update(range(start, start + len(candidate)))
                    matched_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(matched_ids - {None}),
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        )
    return rows


def test_matches_brute_force_on_windows_short_items_and_edge_cases(either_spark):
    question = [f"q{n}" for n in range(30)]
    items = [
        (10, " ".join(question)),
        (9, "-".join(question[5:25]).upper()),
        (9, "one"),
        (9, "one"),
        (3, "two words"),
    ]
    items += [
        (None, "nameless item here"),
        (4, None),
        (5, "?!"),
        (6, "école İstanbul"),
        (7, "x y x y x"),
    ]
    texts = [" ".join(question[:13] + ["pad"] * padding) for padding in (247, 248)] + [
        " ".join(question[:12])
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A nameless item here.",
        "y x y x y",
        "x y x y x y x",
        "_".join(question * 2),
    ]
    texts += [
        f"{generate_text(0, 20_000)} {' '.join(question[17:])}",
        *["One for all"] * 40,
    ]
    rows = assert_matches_brute_force(either_spark, texts, items)
    assert [(row.n_hit, row.contaminated) for row in rows[:3]] == [
        (13, True),
        (13, False),
        (0, False),
    ]


@pytest.mark.parametrize("containment", [1.0, 0.75])
def test_matches_brute_force_on_small_vocabulary(spark, containment):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(4, 10)))) for n in range(8)]
    texts = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(150)]
    rows = assert_matches_brute_force(
        spark, texts, items, window_words=6, containment=containment
    )
    assert 20 < sum(row.contaminated for row in rows) < 140


def test_empty_benchmark_flags_no_documents(spark):
    assert_matches_brute_force(spark, EDGE_CASE_TEXTS, [])

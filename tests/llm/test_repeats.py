import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    generate_text,
)
from tillcast.llm.arrays import offsets_from_sizes
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.suffix_arrays import Suffixes

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abc" * 12]), max_size=60
).map(b"".join)


def prefix_at(data, position, depth):
    return data[position : position + depth].ljust(depth, b"\0")


def word_ngrams(text, num_words):
    """Yield each n-gram of ``num_words`` words with its start and end byte offsets."""
    matches = list(re.finditer(rb"\S+", text))
    for first, last in zip(matches, matches[num_words - 1 :] if num_words else []):
        yield b" ".join(
            text[first.start() : last.end()].split()
        ), first.start(), last.end()


def brute_force_dedup(texts, min_bytes, min_words=None):
    """Yield the removed spans and remaining segments of each text."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    ngram_counts = Counter(
        ngram for text in texts for ngram, _, _ in word_ngrams(text, min_words)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for ngram, start, end in word_ngrams(text, min_words):
            if ngram_counts[ngram] > 1:
                removal_mask[start:end] = b"\1" * (end - start)
        for gap in re.finditer(rb"(?<=\S)\s+(?=\S)", text):
            if removal_mask[gap.start() - 1] and removal_mask[gap.end()]:
                removal_mask[gap.start() : gap.end()] = b"\1" * len(gap[0])
        for start in range(len(text) - min_bytes + 1):
            if substring_counts[text[start : start + min_bytes]] > 1:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        kept_segments = [
            text[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        ]
        yield [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], kept_segments


def assert_matches_brute_force(spark, texts, length, **options):
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts), length=length, **options)
    )
    assert len(rows) == len(texts)
    for row, (spans, kept_segments) in zip(
        rows, brute_force_dedup(texts, length, options.get("words"))
    ):
        assert row.removed_spans == spans
        assert row.n_removed == sum(end - start for start, end in spans)
        assert row.kept_bytes == b"".join(kept_segments)
        assert row.kept_text == (
            row.text
            and "".join(segment.decode(errors="ignore") for segment in kept_segments)
        )


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 70))
def test_suffix_and_lcp_arrays_match_naive_sort(data, depth):
    suffixes = Suffixes(np.frombuffer(data + b"$", np.uint8), depth)
    prefixes = [
        prefix_at(data + b"$", position, depth) for position in range(len(data) + 1)
    ]
    order = suffixes.suffix_array()
    assert order.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    lcp_lengths = [
        len(os.path.commonprefix([prefixes[left], prefixes[right]]))
        for left, right in zip(order, order[1:])
    ]
    assert suffixes.common_prefixes(order).tolist() == [0, *lcp_lengths]


@pytest.mark.parametrize("depth", [3, 8, 11])
def test_merge_sorts_each_group_and_finds_duplicate_suffixes(depth):
    rng = random.Random(depth)
    data = bytes(rng.choices(b"ab", k=3000))
    groups = sorted(rng.choices(range(6), k=30))
    runs = [
        {
            prefix_at(data, pos, depth): pos
            for pos in range(100 * n, 100 * n + 1 + 3 * n)
        }
        for n in range(30)
    ]
    order = np.array([run[prefix] for run in runs for prefix in sorted(run)])
    suffixes = Suffixes(np.frombuffer(data, np.uint8), depth)
    matched, merged, _ = suffixes.merge(
        order, offsets_from_sizes(list(map(len, runs))), np.array(groups)
    )

    counts = Counter(
        (group, prefix) for group, run in zip(groups, runs) for prefix in run
    )
    assert [
        (groups[pos // 100], prefix_at(data, pos, depth)) for pos in merged
    ] == sorted(counts)
    assert set(matched) == {
        pos
        for pos in order
        if counts[groups[pos // 100], prefix_at(data, pos, depth)] > 1
    }


def test_byte_threshold_is_exact_and_matches_do_not_span_documents(spark):
    passage = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=1300))
    at_threshold = passage[:400]
    below_threshold = passage[400:799]
    split_passage = passage[800:]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_passage[:250],
        split_passage[250:],
        split_passage,
    ]
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts, partitions=1))
    )
    assert [row.kept_text for row in rows] == ["12", "34", *texts[2:]]


def test_matches_brute_force_on_duplicate_periodic_and_long_texts(spark):
    long_text = generate_text(1, 30_000)
    shared_passage = generate_text(2, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 400,
        "b" * 401,
        "xy" * 60_000,
        long_text,
        f"{shared_passage} and {shared_passage}",
    ]
    texts += [
        long_text[:70_000] + "!" + long_text[70_000:100_000],
        f"é{generate_text(3, 80)}é",
        f"©{generate_text(3, 80)}è",
    ]
    assert_matches_brute_force(spark, texts, 400)


@pytest.mark.parametrize("length, shard_bytes", [(40, 3000), (400, 4000)])
def test_finds_repeats_across_shards_with_skewed_passage_frequency(
    cramped_spark, length, shard_bytes
):
    rng = random.Random(length)
    frequent_passage = generate_text(0, length // 5)
    duplicate_text = generate_text(1, 100)
    source_text = generate_text(2, 1500)
    texts = [duplicate_text] * 50 + [
        f"{generate_text(n % 40 + 100, 70)} {frequent_passage} {generate_text(n % 45 + 200, 70)}"
        for n in range(50)
    ]
    texts += [
        source_text[start : start + rng.randrange(900)]
        for start in rng.choices(range(len(source_text)), k=40)
    ]
    assert_matches_brute_force(cramped_spark, texts, length, shard_bytes=shard_bytes)


@pytest.mark.parametrize("length", [1, 11])
def test_merge_finds_all_repeats_with_one_shard_per_passage(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randrange(60))) for _ in range(60)] + [
        "z"
    ]
    assert_matches_brute_force(spark, texts, length, shard_bytes=1)


def test_word_threshold_is_exact_and_ignores_whitespace_differences(spark):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("é", 51), ("b", 50))
    )
    rewrapped = at_threshold.replace(" ", "\r\n", 9)
    texts = [
        f"one {at_threshold} two",
        f"\t{rewrapped}",
        f"three {below_threshold} four",
        f"five {below_threshold} six",
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts, partitions=1), words=51)
    )
    assert [row.kept_text for row in rows] == ["one  two", "\t", *texts[2:]]


@pytest.mark.parametrize("words, shard_bytes", [(51, 4000), (2, 1 << 20)])
def test_applies_both_word_and_byte_thresholds(spark, words, shard_bytes):
    rng = random.Random(words)
    source_text = generate_text(0, 1000)
    frequent_passage = generate_text(1, 55)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 51,
        "b " * 52,
        "x y " * 20_000,
        "z" * 401,
        generate_text(2, 20_000) + " " + frequent_passage,
    ]
    texts += [
        f"{generate_text(n + 100, 30)} {frequent_passage} {generate_text(n + 300, 30)}"
        for n in range(150)
    ]
    texts += [
        source_text[start : start + rng.randrange(600)]
        for start in rng.choices(range(len(source_text)), k=40)
    ]
    assert_matches_brute_force(spark, texts, 400, words=words, shard_bytes=shard_bytes)


def test_word_repeat_below_byte_threshold_is_marked_but_not_removed(spark):
    passage = " ".join(f"w{number}" for number in range(51))
    texts = [f"a {passage}", f"{passage} b", passage.rpartition(" ")[0], None]
    rows = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts), marked_words=51)
    )
    assert [row.marked_spans for row in rows] == [
        [(2, 2 + len(passage))],
        [(0, len(passage))],
        [],
        [],
    ]
    assert [row.n_marked for row in rows] == [len(passage), len(passage), 0, 0]
    assert [row.kept_text for row in rows] == texts

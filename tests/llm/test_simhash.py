import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    min_reachable_nodes,
    generate_text,
    insert_words,
)
from tests.support import collect_tuples
from tillcast.llm.simhash import find_similar_fingerprints, group_by_simhash
from tillcast.sources.tables import create_local_dataframe


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def brute_force_simhash(texts):
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, min_reachable_nodes(len(texts), edges)


def test_groups_match_brute_force_when_a_third_of_rows_are_duplicates(either_spark):
    base_text = generate_text(0, 700)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "x y " * 40_000,
        *(generate_text(n, 50) for n in range(1, 20)),
    ]
    texts += [insert_words(base_text, n, ["extra"] * (n % 4)) for n in range(30)] + [
        generate_text(99, 40)
    ] * 30
    random.Random(0).shuffle(texts)
    rows = collect_sorted_by_id(group_by_simhash(make_documents(either_spark, texts)))
    fingerprints, components = brute_force_simhash(texts)
    assert len(set(fingerprints)) > len(set(components))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == components
    assert [row.doc_id for row in rows if row.kept] == sorted(set(components))


@pytest.mark.parametrize(
    "max_bits, segment_bits", [(0, 2), (1, 32), (2, 2), (3, 4), (4, 8)]
)
def test_similarity_join_returns_exactly_the_pairs_within_hamming_distance(
    spark, max_bits, segment_bits
):
    rng, fingerprints = random.Random(max_bits), set()
    for centre in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))]:
        flippable_bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 6)]
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(5)))
            for _ in range(30)
        }
    signed_fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63 for value in fingerprints
    )
    expected = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    ]
    pairs_df = find_similar_fingerprints(
        create_local_dataframe(spark, zip(signed_fingerprints), "value long"),
        max_bits,
        segment_bits,
    )
    assert sorted(collect_tuples(pairs_df)) == expected


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (1, "another text"),
        (None, "no id"),
        (None, "no id"),
    ]
    grouped_rows = group_by_simhash(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    ).collect()
    assert len(grouped_rows) == len(rows)
    deduplicated_rows = sorted(
        (row.text, row.doc_id, row.component_id) for row in grouped_rows if row.kept
    )
    assert deduplicated_rows == [
        ("a b c", 1, 1),
        ("another text", 1, 1),
        ("no id", None, None),
    ]

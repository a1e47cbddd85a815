import base64
import hashlib
import random
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import settings

from tests.llm.corpora import tokenizer_path
from tillcast.llm.bpe import GPT2_PATTERN, BytePairCodec

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks, pattern=GPT2_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(tokenizer_path("byte_bpe_multi_50k.tiktoken")).read_bytes().splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # A letter, a digit and a punctuation mark each merge with any following byte, so the IDs reveal piece boundaries.
    pairs = (bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256))
    ranks = SINGLE_BYTES | {pair: 256 + n for n, pair in enumerate(pairs)}
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    codec = BytePairCodec.of(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    for start in range(0, len(chars), 1 << 14):
        texts = [
            "".join(f"{prefix}{char}\n" for char in chars[start : start + (1 << 14)])
            for prefix in "a1!"
        ]
        assert codec.encode(pa.array(texts)).equals(
            pa.array(map(reference_encoder, texts), pa.list_(pa.int32()))
        ), hex(start)


@pytest.mark.parametrize("pieces", [1, 400])
def test_single_and_batched_merges_break_ties_by_leftmost_pair(pieces):
    rng = random.Random(pieces)
    for _ in range(30):
        tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(20)}
        ranks = SINGLE_BYTES | {
            token: 256 + n
            for n, token in enumerate(rng.sample(sorted(tokens), len(tokens)))
        }
        texts = [
            "".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(pieces)
        ]
        assert BytePairCodec.of(ranks).encode(pa.array(texts)).to_pylist() == list(
            map(make_tiktoken_encoder(ranks), texts)
        )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec.of({b"a": 0})

"""Byte-level BPE encoding and decoding as shuffle-free column expressions.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent pair whose concatenated bytes have the lowest
rank is merged, leftmost first, until no pair forms a token. A segment tree over the piece's byte positions keeps that
pair at its root. Each merge updates three leaves, so an n-byte piece takes O(n log n) steps even on repetitive input.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from tillcast.llm.arrays import (
    offsets_from_sizes,
    chunk_column,
    list_offsets,
    to_list_array,
    chunk_slices,
)
from tillcast.llm.frames import valid_text
from tillcast.llm.texts import CHUNK_BYTES, Texts

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A leaf packs rank into the high bits and position into the low bits, so the minimum is the leftmost lowest-rank pair.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = 1 << 30
_NO_PAIR = _NO_RANK << _POSITION_BITS
_NO_TOKEN = -1
# Below this many pieces, a vectorized NumPy step costs more than merging each piece in plain Python.
_MIN_VECTORIZED_BATCH = 16
# Not a letter, digit or whitespace in any Unicode version.
_NONCHARACTER = "\uffff"


@cache
def _newer_unicode_char_class() -> str:
    """Build a character class of letters and digits that ``regex`` knows but are too new for Arrow and tiktoken."""
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    newer_chars = alnum_chars.filter(
        pc.invert(pc.utf8_is_alnum(alnum_chars))
    ).to_pylist()
    return f"[{_NONCHARACTER}{''.join(newer_chars)}]"


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE vocabulary whose token ids are merge ranks, with a lookup table of all mergeable id pairs."""

    pattern: str
    late_letters: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN) -> BytePairCodec:
        """Build a codec from a token-to-rank mapping, which must include all 256 single-byte tokens."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, but {len(missing)} have none."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return cls(
            pattern,
            _newer_unicode_char_class(),
            pa.array(
                [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
                pa.binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pd.Index(list(pairs), dtype=np.int64),
            np.array([*pairs.values(), _NO_RANK]),
        )

    @classmethod
    def read(cls, path: str, pattern: str = GPT2_PATTERN) -> BytePairCodec:
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_RANK`` if the pair cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        return self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a non-empty array of texts as token ids. Each distinct piece is encoded only once."""
        pieces_per_text = self._split(texts)
        pieces = pa.concat_arrays(pieces_per_text).cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return to_list_array(
            list_offsets(ids)[
                offsets_from_sizes(
                    [len(text_pieces) for text_pieces in pieces_per_text]
                )
            ],
            ids.flatten(),
        )

    def _split(self, texts: pa.Array) -> list[pa.Array]:
        """Pre-tokenize each text. Newer Unicode letters and digits are treated as symbols to match tiktoken."""
        pattern = regex.compile(self.pattern)
        masked = pc.replace_substring_regex(texts, self.late_letters, _NONCHARACTER)
        pieces_per_text = [
            pa.array(pattern.findall(text), pa.string()) for text in masked.to_pylist()
        ]
        for row in pc.indices_nonzero(pc.not_equal(masked, texts)).to_pylist():
            text, matches = texts[row].as_py(), pattern.finditer(masked[row].as_py())
            pieces_per_text[row] = pa.array(
                [text[match.start() : match.end()] for match in matches], pa.string()
            )
        return pieces_per_text

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_TOKEN).to_numpy()
        heights = np.where(
            vocab_ids == _NO_TOKEN,
            np.frexp(pc.binary_length(pieces).to_numpy() - 1)[1],
            0,
        )
        parts = [
            to_list_array(
                np.arange(np.count_nonzero(heights == 0) + 1), vocab_ids[heights == 0]
            )
        ]
        for height in np.unique(heights[heights > 0]):
            parts.append(
                PairSegmentTrees(
                    self, Texts.of(pieces.filter(heights == height)), int(height)
                ).merged()
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(heights, kind="stable"))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids to bytes. Raise an error if an id is null or out of vocabulary."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise IndexError(
                f"{tokens.null_count} ids are null or not in the vocabulary."
            )
        token_bytes = Texts.of(tokens)
        return Texts(token_bytes.data, token_bytes.bounds[list_offsets(ids)]).to_arrow()


class PairSegmentTrees:
    """A batch of segment trees, one per piece of at most ``2 ** height`` bytes.

    Tokens form a doubly linked list, each stored at the position of its first byte. Node 1 of a tree is the root,
    node n has children 2n and 2n + 1, and each leaf represents the pair that starts at its position.
    """

    def __init__(self, codec: BytePairCodec, pieces: Texts, height: int):
        self.codec = codec
        self.height = height
        self.width = 1 << height
        sizes = np.diff(pieces.bounds)
        positions = np.arange(self.width + 1, dtype=np.int32)
        self.ids = np.full((len(sizes), self.width + 1), _NO_TOKEN, np.int32)
        self.ids[positions < sizes[:, None]] = codec.byte_ids[pieces.data]
        self.following = np.tile(positions + 1, (len(sizes), 1))
        self.preceding = np.tile(positions - 1, (len(sizes), 1))

        self.trees = np.empty((len(sizes), 2 * self.width), np.int64)
        level = (
            codec.ranks_of(self.ids[:, :-1], self.ids[:, 1:]) << _POSITION_BITS
            | positions[:-1]
        )
        for depth in range(height, -1, -1):
            self.trees[:, 1 << depth : 2 << depth] = level
            level = np.minimum(level[:, :-1:2], level[:, 1::2])

    def merged(self) -> pa.ListArray:
        """Apply all possible merges and return the token ids of each piece."""
        rows = np.arange(len(self.ids))
        while (
            len(rows := rows[self.trees[rows, 1] < _NO_PAIR]) >= _MIN_VECTORIZED_BATCH
        ):
            self._merge_once_in_each(rows)
        get_rank = cache(
            lambda left, right: int(
                self.codec.ranks_of(np.array(left), np.array(right))
            )
        )
        for row in rows:
            self._merge_to_the_end(row, get_rank)
        has_token = self.ids != _NO_TOKEN
        return to_list_array(
            offsets_from_sizes(has_token.sum(axis=1)), self.ids[has_token]
        )

    def _merge_once_in_each(self, rows: np.ndarray) -> None:
        best_pair = self.trees[rows, 1]
        merged_id = best_pair >> _POSITION_BITS
        left_pos = best_pair & _POSITION_MASK
        right_pos = self.following[rows, left_pos]
        prev_pos = self.preceding[rows, left_pos]
        next_pos = self.following[rows, right_pos]
        self.ids[rows, left_pos], self.ids[rows, right_pos] = merged_id, _NO_TOKEN
        self.following[rows, left_pos], self.preceding[rows, next_pos] = (
            next_pos,
            left_pos,
        )
        self._update(rows, right_pos, np.int64(_NO_RANK))
        self._update(
            rows, left_pos, self.codec.ranks_of(merged_id, self.ids[rows, next_pos])
        )
        rows = rows[prev_pos >= 0]
        merged_id = merged_id[prev_pos >= 0]
        prev_pos = prev_pos[prev_pos >= 0]
        self._update(
            rows, prev_pos, self.codec.ranks_of(self.ids[rows, prev_pos], merged_id)
        )

    def _update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        flat_trees = self.trees.reshape(-1)
        tree_offsets = rows * 2 * self.width
        nodes = positions + self.width
        min_values = ranks << _POSITION_BITS | positions
        for _ in range(self.height):
            indices = tree_offsets + nodes
            flat_trees[indices] = min_values
            nodes = nodes >> 1
            min_values = np.minimum(min_values, flat_trees[indices ^ 1])
        flat_trees[tree_offsets + 1] = min_values

    def _merge_to_the_end(self, row: int, get_rank: Callable[[int, int], int]) -> None:
        arrays = self.ids, self.following, self.preceding, self.trees
        ids, following, preceding, tree = (memoryview(array[row]) for array in arrays)

        def update(position: int, rank: int) -> None:
            node = position + self.width
            min_value = rank << _POSITION_BITS | position
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])

        while (best_pair := tree[1]) < _NO_PAIR:
            merged_id = best_pair >> _POSITION_BITS
            left_pos = best_pair & _POSITION_MASK
            right_pos = following[left_pos]
            prev_pos = preceding[left_pos]
            next_pos = following[right_pos]
            ids[left_pos], ids[right_pos] = merged_id, _NO_TOKEN
            following[left_pos], preceding[next_pos] = next_pos, left_pos
            update(right_pos, _NO_RANK)
            update(left_pos, get_rank(merged_id, ids[next_pos]))
            if prev_pos >= 0:
                update(prev_pos, get_rank(ids[prev_pos], merged_id))


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize lists of token ids as little-endian uint32, the format that training jobs read."""
    return Texts(
        ids.flatten().to_numpy().astype("<u4").view(np.uint8), 4 * list_offsets(ids)
    ).to_arrow()


def encode_token_ids(text: str, codec: BytePairCodec) -> Column:
    """Encode each full text as token ids, without special tokens. Null and empty texts yield an empty array."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(codec.encode, chunk_column(texts, 2 * CHUNK_BYTES))

    return encode(valid_text(text))


def decode_token_ids(ids: str, codec: BytePairCodec) -> Column:
    """Decode arrays of token ids to bytes; null yields empty bytes. Cast the result to string to get the text."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in chunk_slices(id_lists.value_lengths().to_numpy(), CHUNK_BYTES):
                yield codec.decode(id_lists[rows])

    return decode(coalesce(ids, F.array().cast("array<int>")))

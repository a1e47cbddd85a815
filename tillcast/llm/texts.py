"""Batches of texts stored in one byte buffer, with 64-bit hashes of their words and shingles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import offsets_from_sizes, chunk_slices, concat_ranges, mix64

# Bytes of text a task processes at a time: large enough to amortize NumPy overhead, small enough for cache locality.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)

ByteClass = Callable[[np.ndarray], np.ndarray]


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are a-z, digits or non-ASCII."""
    return (
        ((data - np.uint8(ord("a"))) < 26)
        | ((data - np.uint8(ord("0"))) < 10)
        | (data > 127)
    )


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


class RollingHash:
    """A polynomial rolling hash that hashes any slice of a byte buffer in constant time."""

    def __init__(self, data: np.ndarray):
        terms = np.cumprod(np.full(len(data), _BASE, np.uint64))
        terms *= data + np.uint8(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = np.cumprod(
            np.full(len(data), _INVERSE_BASE, np.uint64)
        ) * np.uint64(_BASE)

    def of_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given slices, which must be non-empty."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def of_grams(self, length: int) -> np.ndarray:
        """Hash every byte n-gram of the given length."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._shifts[: len(differences)]


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's byte span and hash, and the offsets delimiting each text's words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def stems(self, num_chars: int) -> np.ndarray:
        """Hash the first ``num_chars`` characters of each word. Prefix hashes differ from whole-word hashes."""
        ends = self.starts
        for _ in range(num_chars):
            lead_bytes = self.texts.data[np.minimum(ends, self.ends - 1)]
            ends = np.minimum(
                ends
                + 1
                + (lead_bytes >= 0xC0)
                + (lead_bytes >= 0xE0)
                + (lead_bytes >= 0xF0),
                self.ends,
            )
        return ~self.texts.hashes(self.starts, ends)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``length``-word shingle within a text, and the offsets of each text's shingles."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        shingle_hashes = np.zeros(max(len(self.hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            shingle_hashes = shingle_hashes * np.uint64(_BASE) + self.hashes[
                offset : offset + len(shingle_hashes)
            ].view(np.uint64)
        return shingle_hashes[concat_ranges(self.bounds[:-1], counts)].view(
            np.int64
        ), offsets_from_sizes(counts)


@dataclass(frozen=True)
class Texts:
    """A contiguous byte buffer of texts, with the offsets delimiting each text."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Copy the given byte slices into a new ``Texts``, one text per slice."""
        view = memoryview(self.data)
        joined = b"".join(
            [view[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        return Texts(np.frombuffer(joined, np.uint8), offsets_from_sizes(ends - starts))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given slices, which must be non-empty and in ascending order."""
        hashes = np.empty(len(starts), np.uint64)
        for chunk in chunk_slices(np.diff(ends, prepend=0), CHUNK_BYTES // 8):
            chunk_start = starts[chunk.start]
            rolling_hash = RollingHash(self.data[chunk_start : ends[chunk.stop - 1]])
            hashes[chunk] = mix64(
                rolling_hash.of_spans(
                    starts[chunk] - chunk_start, ends[chunk] - chunk_start
                )
            )
        return hashes.view(np.int64)

    def word_spans(
        self, is_word_byte: ByteClass = alphanumeric
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each run of bytes matching ``is_word_byte``."""
        in_word = is_word_byte(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def words(self, is_word_byte: ByteClass = alphanumeric) -> Words:
        """Tokenize the texts with ``word_spans`` and hash each word."""
        starts, ends = self.word_spans(is_word_byte)
        return Words(
            self,
            starts,
            ends,
            self.hashes(starts, ends),
            np.searchsorted(starts, self.bounds),
        )


def tokenize_ascii(column: pa.Array) -> Words:
    """ASCII-lowercase a text column and split it on non-alphanumeric ASCII characters."""
    return Texts.of(pc.ascii_lower(column)).words()


def count_ascii_words(column: pa.Array) -> np.ndarray:
    """Count the words in each text, as defined by ``tokenize_ascii``."""
    texts = Texts.of(pc.ascii_lower(column))
    return np.diff(np.searchsorted(texts.word_spans()[0], texts.bounds))


def tokenize_unicode(column: pa.Array) -> Words:
    """Lowercase a text column and tokenize it into runs of Unicode letters and digits."""
    lowered = pc.utf8_lower(column)
    return Texts.of(
        pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pN\pM]", " ")
    ).words()

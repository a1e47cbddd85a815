"""Task-local routines to build, scan and merge the suffix arrays of shards."""

import numpy as np

from tillcast.llm.arrays import (
    offsets_from_flags,
    offsets_from_sizes,
    change_mask,
    group_ids_from_offsets,
)

# A sort key packs three integers, each at most the shard size, into 63 bits.
MAX_SHARD_BYTES = (1 << 21) - 1

_LANE_LENGTH = 127
_COMPARED_BYTES = 1 << 20


def _common_prefix_bytes(xor_words: np.ndarray) -> np.ndarray:
    """Count the matching leading bytes of two little-endian words, given their XOR."""
    return np.bitwise_count(~xor_words & (xor_words - np.uint64(1))) >> 3


class Suffixes:
    """The suffixes of a byte buffer, compared by their first ``depth`` bytes and zero-padded past the end."""

    def __init__(self, data: np.ndarray, depth: int):
        self.size, self.depth = len(data), depth
        width = -(-depth // 8) * 8
        self._bytes = np.concatenate([data, np.zeros(width + 8, np.uint8)])
        self._words = np.ndarray(self.size + width, "<u8", self._bytes, strides=1)
        self._prefixes = np.ndarray(self.size, f"V{width}", self._bytes, strides=1)

    def common_length(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of suffix pairs already known to share ``min_lcp`` bytes."""
        xor_words = self._words[left + min_lcp] ^ self._words[right + min_lcp]
        lcp = min_lcp + _common_prefix_bytes(xor_words)
        unresolved = np.flatnonzero((xor_words == 0) & (lcp < self.depth))
        batch_size = _COMPARED_BYTES // self.depth + 1
        for batch in (
            unresolved[start : start + batch_size]
            for start in range(0, len(unresolved), batch_size)
        ):
            prefix_xor = self._prefixes[left[batch]].view("<u8") ^ self._prefixes[
                right[batch]
            ].view("<u8")
            prefix_xor = prefix_xor.reshape(len(batch), -1)
            mismatch_index = (prefix_xor != 0).argmax(axis=1)
            mismatch_xor = prefix_xor[np.arange(len(batch)), mismatch_index]
            lcp[batch] = np.where(
                mismatch_xor == 0,
                self.depth,
                8 * mismatch_index + _common_prefix_bytes(mismatch_xor),
            )
        return np.minimum(lcp, self.depth)

    def suffix_array(self) -> np.ndarray:
        """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007), breaking ties by position.

        Suffixes that share their first h bytes form a group, ranked by its position in the array. Sorting a group by
        the ranks of the suffixes h bytes later doubles h. Singleton groups are final and skipped in later passes.
        """
        bits = self.size.bit_length()
        sorted_depth = min((63 - bits) // 8, self.depth)
        order = np.empty(self.size, np.int64)
        rank = np.zeros(self.size + 1, np.int32)
        slots = suffixes = np.arange(self.size)
        keys = (self._words[: self.size].byteswap() >> (64 - 8 * sorted_depth)).view(
            np.int64
        )
        while len(slots):
            keys = keys << bits | suffixes
            keys.sort()
            order[slots] = suffixes = keys & ((1 << bits) - 1)
            if sorted_depth == self.depth:
                break
            is_group_start = change_mask(keys >> bits)
            rank[suffixes] = group_ranks = np.maximum.accumulate(
                (slots + 1) * is_group_start
            )
            unsorted = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots[unsorted]
            suffixes = suffixes[unsorted]
            step = min(sorted_depth, self.depth - sorted_depth)
            keys = group_ranks[unsorted] << bits | rank.take(
                suffixes + step, mode="clip"
            )
            sorted_depth += step
        return order

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Build the LCP array (Kasai et al., 2001): the prefix length each sorted suffix shares with its predecessor.

        In text order, the LCP drops by at most one per position, so each comparison resumes where the previous one
        ended. The text is split into lanes that are processed in lockstep.
        """
        rank = np.full(self.size + 1, self.size)
        rank[order] = np.arange(self.size)
        predecessor = order[rank[:-1] - 1]
        # Where ties were broken by position, dropping a byte can reverse a pair's order, so its LCP cannot be reused.
        can_reuse_lcp = (rank[:-1] > 0) & (rank[predecessor + 1] < rank[1:])
        lcp = np.empty(self.size, np.int64)
        min_lcp = np.zeros(self.size // _LANE_LENGTH + 1, np.int64)
        for step in range(min(_LANE_LENGTH, self.size)):
            positions = np.arange(step, self.size, _LANE_LENGTH)
            lcp[positions] = step_lcp = self.common_length(
                positions, predecessor[positions], min_lcp[: len(positions)]
            )
            min_lcp = np.maximum(step_lcp - 1, 0) * can_reuse_lcp[positions]
        lcp[order[:1]] = 0
        return lcp[order]

    def search(
        self, order: np.ndarray, low: np.ndarray, high: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search each query's own range of distinct sorted suffixes. Return insertion points and a match mask."""
        low = low.copy()
        high = high.copy()
        found = np.zeros(len(queries), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            query, pivot = queries[active], order[middle]
            lcp = self.common_length(query, pivot, np.zeros(len(active), np.int64))
            found[active] = is_equal = lcp == self.depth
            is_greater = (
                self._bytes[query + lcp] > self._bytes[pivot + lcp]
            ) & ~is_equal
            low[active] = np.where(
                is_greater | is_equal, middle + is_greater, low[active]
            )
            high[active] = np.where(is_greater, high[active], middle)
            active = active[low[active] < high[active]]
        return low, found

    def merge(
        self, order: np.ndarray, offsets: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge runs of distinct sorted suffixes pairwise until each group of consecutive runs is a single such run.

        Return the suffixes that had a duplicate, the merged runs and their offsets.
        """
        duplicates = [order[:0]]
        while len(group_offsets := offsets_from_flags(change_mask(group_ids))) <= len(
            group_ids
        ):
            is_right_run = (
                np.arange(len(group_ids))
                - group_offsets[group_ids_from_offsets(group_offsets)]
            ) % 2 == 1
            run_ids = group_ids_from_offsets(offsets)
            right_indices = np.flatnonzero(is_right_run[run_ids])
            slots, found = self.search(
                order,
                offsets[run_ids[right_indices] - 1],
                offsets[run_ids[right_indices]],
                order[right_indices],
            )
            duplicates += [order[right_indices[found]], order[slots[found]]]

            sort_keys = 2 * np.arange(len(order)) + 1
            keep_mask = np.ones(len(order), bool)
            sort_keys[right_indices], keep_mask[right_indices[found]] = 2 * slots, False
            order = order[keep_mask][np.argsort(sort_keys[keep_mask], kind="stable")]
            offsets = offsets_from_sizes(keep_mask)[
                offsets[np.append(~is_right_run, True)]
            ]
            group_ids = group_ids[~is_right_run]
        return np.concatenate(duplicates), order, offsets

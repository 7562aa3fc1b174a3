"""Suffix array construction for one shard's bytes by two-stage sorting (Itoh and Tanaka, 1999).

Only *S-type* suffixes, which are smaller than their successors, are sorted directly. The remaining
*L-type* suffixes are larger than their successors, so their order can be induced: a left-to-right
scan of the buckets reaches the successor first and inserts the suffix at its own bucket's head.
"""

import numpy as np

from shelfmargin.llm.base.tasks import find_run_starts
from shelfmargin.llm.base.texts import (
    concat_ranges,
    read_uint64_windows,
    sizes_to_offsets,
)

_COMPARISON_BATCH_BYTES = 2**19


class SuffixArray:
    """The suffixes of ``data``, sorted by at least their first ``depth`` bytes."""

    def __init__(self, data: bytes, depth: int):
        self._codes = np.frombuffer(data, np.uint8)
        self._depth = depth
        prefix_bytes = 8 * (depth // 8 + 1)
        padded = data + bytes(prefix_bytes)
        self._padded = np.frombuffer(padded, np.uint8)
        self._loads = read_uint64_windows(padded).copy()
        self._prefixes = np.ndarray(len(data), f"V{prefix_bytes}", padded, strides=1)
        run_starts = find_run_starts(self._codes)
        run_lengths = np.diff(run_starts, append=len(data))
        is_s_type_run = np.diff(self._codes[run_starts].astype(np.int16), append=-1) > 0
        s_suffixes = np.flatnonzero(np.repeat(is_s_type_run, run_lengths))
        self.order = self._induce(
            self._sort_directly(s_suffixes), np.repeat(run_starts, run_lengths)
        )

    def adjacent_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of adjacent suffixes, up to ``depth``."""
        return self._common_prefixes(self.order[:-1], self.order[1:])

    def _sort_directly(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first eight bytes, then partition each tied group around a middle pivot."""
        prefixes = self._loads[suffixes].byteswap()
        prefix_order = np.argsort(prefixes)
        order = suffixes[prefix_order]
        keys = prefixes[prefix_order]
        positions = np.arange(len(order))
        is_unresolved = np.ones(len(order), bool)
        while True:
            starts = find_run_starts(keys)
            sizes = np.diff(starts, append=len(keys))
            is_tie = (sizes > 1) & is_unresolved[starts]
            if not is_tie.any():
                return order
            starts, sizes = starts[is_tie], sizes[is_tie]
            pivots = np.repeat(order[positions[starts + sizes // 2]], sizes)
            positions = positions[concat_ranges(starts, sizes)]
            tied_suffixes = order[positions]
            ranks = self._ranks_around(tied_suffixes, pivots)
            group_ids = np.repeat(np.arange(len(sizes)), sizes)
            keys = group_ids * (2 * 257 * (self._depth + 1)) + ranks
            key_order = np.argsort(keys)
            order[positions], keys, is_unresolved = (
                tied_suffixes[key_order],
                keys[key_order],
                ranks[key_order] != 0,
            )

    def _ranks_around(self, suffixes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Rank suffixes by the offset and byte of their first mismatch with a pivot; 0 if none."""
        non_pivots = np.flatnonzero(suffixes != pivots)
        suffixes, pivots, ranks = (
            suffixes[non_pivots],
            pivots[non_pivots],
            np.zeros(len(suffixes), np.int64),
        )
        lcp = self._common_prefixes(suffixes, pivots)
        symbols = self._symbols(suffixes + lcp)
        sign = np.sign(symbols - self._symbols(pivots + lcp))
        ranks[non_pivots] = np.where(
            lcp < self._depth, sign * (self._depth - lcp) * 257 + symbols, 0
        )
        return ranks

    def _symbols(self, positions: np.ndarray) -> np.ndarray:
        """Return the byte at each position plus one, or the sentinel 0 past the end of the data."""
        return (self._padded[positions].astype(np.int64) + 1) * (
            positions < len(self._codes)
        )

    def _induce(
        self, s_suffixes: np.ndarray, run_start_by_position: np.ndarray
    ) -> np.ndarray:
        """Fill each bucket in order with its induced L-type suffixes, then its S-type suffixes."""
        codes = self._codes
        bucket_offsets = sizes_to_offsets(np.bincount(codes, minlength=256))
        s_offsets = sizes_to_offsets(np.bincount(codes[s_suffixes], minlength=256))
        order = np.empty(len(codes), np.int64)
        bucket_heads = bucket_offsets[:-1].copy()

        def append_to_buckets(suffixes: np.ndarray) -> None:
            sizes = np.bincount(codes[suffixes], minlength=256)
            order[concat_ranges(bucket_heads, sizes)] = suffixes[
                np.argsort(codes[suffixes], kind="stable")
            ]
            bucket_heads[:] += sizes

        append_to_buckets(np.arange(len(codes))[-1:])
        for code in np.flatnonzero(np.diff(bucket_offsets)):
            bucket = order[bucket_offsets[code] : bucket_offsets[code + 1]]
            # Runs of a repeated byte are induced backwards from their ends, all runs in lockstep.
            run_ends = bucket[: bucket_heads[code] - bucket_offsets[code]]
            run_lengths = run_ends - run_start_by_position[run_ends] + 1
            steps_back = concat_ranges(0, run_lengths)
            l_suffixes = np.repeat(run_ends, run_lengths) - steps_back
            bucket[: len(l_suffixes)] = l_suffixes[
                np.argsort(steps_back, kind="stable")
            ]
            bucket[len(l_suffixes) :] = s_suffixes[
                s_offsets[code] : s_offsets[code + 1]
            ]
            predecessors = bucket[bucket > 0] - 1
            append_to_buckets(predecessors[codes[predecessors] > code])
        return order

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, up to ``depth``.

        Up to two 64-bit words are compared first. Only the few pairs that still match are
        compared in full.
        """
        lcp = _count_matching_prefix_bytes(self._loads[left] ^ self._loads[right])
        matching = np.flatnonzero(lcp == 8)
        differences = self._loads[left[matching] + 8] ^ self._loads[right[matching] + 8]
        lcp[matching] += _count_matching_prefix_bytes(differences)
        matching = matching[differences == 0]
        prefix_bytes = self._prefixes.itemsize
        batch_size = max(_COMPARISON_BATCH_BYTES // prefix_bytes, 1)
        for offset in range(0, len(matching), batch_size):
            pairs = matching[offset : offset + batch_size]
            left_words, right_words = (
                self._prefixes[side[pairs]].view("<u8") for side in (left, right)
            )
            differences = (left_words ^ right_words).reshape(len(pairs), -1)
            first_mismatch = (differences != 0).argmax(axis=1)
            difference = differences[np.arange(len(pairs)), first_mismatch]
            lcp[pairs] = np.where(
                difference != 0,
                8 * first_mismatch + _count_matching_prefix_bytes(difference),
                prefix_bytes,
            )
        remaining_bytes = len(self._codes) - np.maximum(left, right)
        return np.minimum(np.minimum(lcp, remaining_bytes), self._depth)


def _count_matching_prefix_bytes(differences: np.ndarray) -> np.ndarray:
    """Count the low-order zero bytes of each 64-bit XOR difference."""
    return (np.bitwise_count(~differences & (differences - 1)) >> 3).astype(np.int64)

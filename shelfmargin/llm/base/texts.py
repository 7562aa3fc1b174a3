"""Vectorized tokenization, hashing and minimizers for a batch of texts in one byte buffer."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

ASCII_SPACES = b" \t\n\x0b\x0c\r"
# The odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class WordRanges(NamedTuple):
    """Byte ranges of the words in a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of concatenated texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def is_any_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def words(self, separators: bytes = ASCII_SPACES) -> WordRanges:
        """Split each text into words, which are maximal runs of non-separator bytes."""
        in_word = np.pad(~self.is_any_of(separators), 1)
        before, after = in_word[:-1], in_word[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return WordRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def xxh64(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return the XXH64 hash of each byte range."""
        chunks = map(self.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        return np.fromiter(
            map(xxhash.xxh64_intdigest, chunks, repeat(seed)), np.uint64, len(ends)
        )

    def word_hashes(self, words: WordRanges) -> np.ndarray:
        """Return a 64-bit hash of each word. Words up to 16 bytes need two loads and no loop."""
        starts, ends, _ = words
        lengths = ends - starts
        windows = read_uint64_windows(self.data)
        unused_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = windows[starts] << unused_bits
        tail = head.copy()
        long_indices = np.flatnonzero(lengths > 8)
        tail[long_indices] = windows[ends[long_indices] - 8]
        tail += mix64(head)
        tail += lengths.astype(np.uint64) * GOLDEN_RATIO_64
        hashes = mix64(tail)
        long_indices = long_indices[lengths[long_indices] > 16]
        hashes[long_indices] = self.xxh64(starts[long_indices], ends[long_indices])
        return hashes


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively so that every output bit depends on every input bit."""
    values = values ^ (values >> 32)
    for _ in range(2):
        values *= GOLDEN_RATIO_64
        values ^= values >> 32
    return values


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return an order-sensitive int64 hash of each row of well-mixed unsigned integers."""
    return mix64(matrix @ _hash_weights(matrix.shape[-1])).view(np.int64)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the :func:`hash_rows` hash of every sliding window of ``width`` values."""
    sums = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift, weight in enumerate(_hash_weights(width)):
        sums += values[shift : shift + len(sums)] * weight
    return mix64(sums).view(np.int64)


def _hash_weights(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row of ``width`` consecutive values per start index."""
    if not len(starts):
        return np.empty((0, width), values.dtype)
    return sliding_window_view(values, width)[starts]


def window_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum rank in each sliding window, taking the first on ties.

    Only the upper 32 bits of each rank are compared. Identical windows select the same relative
    position, which guarantees that minimizers find every repeat (Schleimer et al., 2003).
    """
    if len(ranks) < width:
        return np.empty(0, np.int64)
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (ranks & ~index_mask) | np.arange(len(ranks), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).view(np.int64)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the ``offsets`` range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert range sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])

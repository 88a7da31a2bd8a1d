"""NumPy views over Arrow text columns for vectorized processing within a task."""

from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa

# Bytes of text processed per slice. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - lengths_to_offsets(counts)[group_idx]


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices by size. A slice may exceed `limit` by less than its last row's size."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values as Python objects, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary.to_numpy(zero_copy_only=False), encoded.indices.to_numpy()


class BoundedCache(dict):
    """Memoization cache that is cleared when full and does not store keys longer than `longest_key`."""

    def __init__(
        self,
        function: Callable[[Any], Any],
        capacity: int = 400_000,
        longest_key: int = 64,
    ):
        super().__init__()
        self.function = function
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key: Hashable) -> Any:
        result = self.function(key)
        if len(self) >= self.capacity:
            self.clear()
        if len(key) <= self.longest_key:
            self[key] = result
        return result


@dataclass(frozen=True)
class TextBuffer:
    """Contiguous buffer of UTF-8 texts, where text `n` is `data[offsets[n]:offsets[n + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self) -> pa.Array:
        return self.cut(self.offsets)

    def cut(self, boundaries: np.ndarray) -> pa.Array:
        """Return the bytes between consecutive boundaries as a binary array, without copying them."""
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their byte offsets. The last offset is the total byte length."""
        characters = np.frombuffer(
            str(self.data.data, "utf-8").encode("utf-32-le"), np.uint32
        )
        return characters, np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))

    def character_offsets(
        self, text_idx: np.ndarray, byte_pos: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the buffer to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_idx]
        return (
            byte_pos
            - starts
            - (
                np.searchsorted(continuations, byte_pos)
                - np.searchsorted(continuations, starts)
            )
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        block_counts = np.maximum((ends - starts + 7) >> 3, 1)
        range_idx, block_idx = expand_counts(block_counts)
        block_starts = starts[range_idx] + 8 * block_idx
        remaining = (ends[range_idx] - block_starts).astype(np.uint64)
        blocks = windows[block_starts] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining * GOLDEN_GAMMA),
            lengths_to_offsets(block_counts)[:-1],
        )

    def words(self) -> "Words":
        """Split on ASCII whitespace (space and tab through carriage return)."""
        is_word_byte = (self.data != 32) & (self.data - np.uint8(9) > 4)
        prev_is_word = np.append(False, is_word_byte)
        next_is_word = np.append(is_word_byte, False)
        is_boundary = prev_is_word != next_is_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_is_word)
        ends = np.flatnonzero(is_boundary & prev_is_word)
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Start and end byte offsets of words. Text `n` contains words `offsets[n]:offsets[n + 1]`."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def column(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.texts.data)
        )
        return (
            self.texts.cut(boundaries)
            .take(np.arange(0, 2 * len(self.starts), 2))
            .view(pa.string())
        )

    def line_starts(self) -> np.ndarray:
        """Return a boolean mask marking the first word of each line."""
        is_line_start = np.zeros(len(self.starts) + 1, bool)
        is_line_start[self.offsets] = True
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(self.texts.data == ord("\n")))
        ] = True
        return is_line_start[:-1]

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of `ngram_size` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + count]
    return mix64(ngram_hashes)

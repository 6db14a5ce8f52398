"""Shared executor-side NumPy helpers for ragged arrays, hashing and word tokenization."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables for tokenization: lowercase A-Z and map every separator to a space.
WHITESPACE_TRANSLATION = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Words(NamedTuple):
    """Tokenized text as parallel arrays of each word's hash, byte length and source row index, in order."""

    hashes: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and row indices for the word `offsets`: (0, 1) is a bigram, (0, 2) a skip-gram."""
        count = max(len(self.hashes) - offsets[-1], 0)
        hashes = np.full(
            count, sum(1 << offset for offset in offsets) % 2**64, np.uint64
        )
        for offset in offsets:
            hashes *= _GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + count]
        is_same_row = self.rows[:count] == self.rows[offsets[-1] :]
        return splitmix64(hashes[is_same_row]), self.rows[:count][is_same_row]


def split_words(texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION) -> Words:
    """Tokenize a text column into words. Null values produce no words."""
    raw_bytes, offsets = flatten_bytes(texts)
    data = np.frombuffer(raw_bytes.tobytes().translate(translation), np.uint8)
    starts, ends = find_true_runs(data != 32, offsets)
    row_indices = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    return Words(hash_ranges(data, starts, ends - starts), ends - starts, row_indices)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        filled.buffers()[1], np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(filled.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and row offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with lengths given by `counts`."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths, treating null lists as empty. Inverse of `to_list_array`."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of maximal runs of True, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with pseudorandom output."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    windows = sliding_uint64(data)
    hashes = splitmix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        counts = (lengths[long_idx] - 1) // 8
        offsets = 8 * expand_ranges(1, counts)
        chunk_lengths = np.minimum(np.repeat(lengths[long_idx], counts) - offsets, 8)
        chunks = splitmix64(
            windows[np.repeat(starts[long_idx], counts) + offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        hashes[long_idx] += np.add.reduceat(
            splitmix64(chunks + offsets.view(np.uint64)), counts_to_offsets(counts)[:-1]
        )
    return splitmix64(hashes)


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

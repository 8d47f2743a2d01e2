"""Vectorised 64-bit hashing of byte spans."""

import numpy as np

from clipwise.llm.text.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

PADDING = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def read_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to 8 bytes at each start as a uint64. ``data`` needs ``PADDING`` trailing bytes."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in full by summing position-dependent hashes of its 8-byte chunks."""
    lengths = ends - starts
    sums = (
        mix64(read_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
    chunks = read_bytes(
        data, starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
    )
    chunk_hashes = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    sums[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(num_extra_chunks)[:-1]
    )
    return mix64(sums)

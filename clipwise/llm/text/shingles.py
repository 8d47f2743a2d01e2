"""Word shingle sets, with each shingle represented by a 64-bit hash."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clipwise.llm.text.arrays import lengths_to_offsets, concat_ranges
from clipwise.llm.text.hashing import GOLDEN_GAMMA, mix64
from clipwise.llm.text.words import Words

SHINGLE_WORDS = 5


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a block, sorted ascending within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def of(self, text_id: int) -> np.ndarray:
        """Return the shingle hashes of the text at the given index in the block."""
        return self.hashes[self.offsets[text_id] : self.offsets[text_id + 1]]


def build_shingle_sets(words: Words, width: int = SHINGLE_WORDS) -> ShingleSets:
    """Build ``width``-word shingles. A shorter text yields one, or none if it has no words."""
    word_counts = np.diff(words.offsets)
    pad_width = width - 1
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - pad_width, 1), 0
    )
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_width), 0)
    window_hashes = padded[: len(padded) - pad_width].copy()
    for shift in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[shift : shift + len(window_hashes)]
    hashes = mix64(
        window_hashes[
            concat_ranges(
                words.offsets[:-1] + pad_width * np.arange(len(word_counts)),
                shingle_counts,
            )
        ]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return ShingleSets(hashes[distinct_indices], distinct_indices.searchsorted(offsets))

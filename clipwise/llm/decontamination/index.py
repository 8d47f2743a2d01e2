"""MinHash index for finding the benchmark items contained in a document.

The MinHash collision probability of two sets equals their Jaccard similarity, which is tiny for a
short item fully contained in a long document. As in LSH Ensemble (Zhu et al. 2016), sets are
therefore partitioned by size, and the signature length is chosen per pair of partitions.
Signatures use one-permutation hashing (Li et al. 2012), so every length is derived from the same
sorted hashes. Each candidate is verified against the full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from clipwise.llm.documents import KEY, KEY_TYPE
from clipwise.llm.text.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from clipwise.llm.text.shingles import ShingleSets, build_shingle_sets
from clipwise.llm.text.words import tokenize_alphanumeric

# False negative rate: the probability that a pair meeting the threshold shares no MinHash value.
MISS_RATE = 1e-9
MATCHES_SCHEMA = (
    f"{KEY} {KEY_TYPE}, item_id long, item_shingles long, common_shingles long"
)

_NUM_SIZE_PARTITIONS = 32


@dataclass(frozen=True)
class ContainmentConfig:
    """Containment settings: a match needs at least a ``threshold`` fraction of the item's shingles."""

    threshold: float
    shingle_words: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle set of each text."""
        return build_shingle_sets(tokenize_alphanumeric(texts), self.shingle_words)


def assign_size_partitions(sizes: np.ndarray) -> np.ndarray:
    """Assign sets to partitions, where partition ``p`` covers sizes ``[2 ** p, 2 ** (p + 1))``."""
    return np.frexp(np.maximum(sizes, 1))[1] - 1


def compute_bin_widths(threshold: float, miss_rate: float = MISS_RATE) -> np.ndarray:
    """Compute the MinHash bin width for each (document partition, item partition) pair.

    The probability that a shared shingle is not its bin's minimum is less than half the union's
    shingle count per bin. A pair is missed only if none of its shared shingles is a bin minimum.
    """
    min_sizes = 2.0 ** np.arange(_NUM_SIZE_PARTITIONS)
    max_union = 2 * (min_sizes[:, None] + min_sizes)
    min_overlap = np.ceil(threshold * min_sizes)
    bin_bits = np.ceil(
        np.log2(max_union / 2) - math.log2(miss_rate) / min_overlap
    ).clip(1, 64)
    return np.uint64(1) << (64 - bin_bits).astype(np.uint64)


def compute_min_bin_widths(threshold: float, item_partitions: np.ndarray) -> np.ndarray:
    """Compute the smallest bin width that ``item_partitions`` require per document partition."""
    widths = compute_bin_widths(threshold)[:, np.unique(item_partitions)]
    return widths.min(axis=1, initial=np.iinfo(np.uint64).max)


def compute_max_bin_widths(shingle_sets: ShingleSets) -> np.ndarray:
    """Compute the bin width up to which each hash is its bin's minimum, and so in the signature."""
    max_widths = shingle_sets.hashes ^ np.roll(shingle_sets.hashes, 1)
    max_widths[shingle_sets.offsets[:-1][shingle_sets.sizes > 0]] = np.iinfo(
        np.uint64
    ).max
    return max_widths


def get_signature_indices(
    shingle_sets: ShingleSets, max_widths: np.ndarray, min_widths: np.ndarray
) -> np.ndarray:
    """Return the hash indices of each set's longest signature, which includes all shorter ones."""
    widths = min_widths[assign_size_partitions(shingle_sets.sizes)]
    return np.flatnonzero(max_widths >= np.repeat(widths, shingle_sets.sizes))


class ItemIndex:
    """Inverted index of item MinHash values at every signature length, plus their shingle sets."""

    def __init__(self, items: pa.Table, config: ContainmentConfig) -> None:
        self._rule = config
        self._ids = items["item_id"].combine_chunks()
        self._sets = config.sets(items["text"].combine_chunks())
        self._sizes = self._sets.sizes
        order = self._sets.hashes.argsort()
        unique_hashes, counts = np.unique(self._sets.hashes, return_counts=True)
        self._values = pd.Index(unique_hashes)
        self._postings = lengths_to_offsets(counts)
        self._items, self._leads = (
            offsets_to_parent_indices(self._sets.offsets)[order],
            compute_max_bin_widths(self._sets)[order],
        )
        self._partitions = assign_size_partitions(self._sizes)
        self._widths = compute_bin_widths(config.threshold)
        self._narrowest = compute_min_bin_widths(
            config.threshold, self._partitions[self._sizes > 0]
        )

    def matches(self, batch: pa.RecordBatch) -> dict:
        """Return the ``MATCHES_SCHEMA`` columns for each (document, item) match in a keyed batch."""
        shingle_sets = self._rule.sets(batch["text"])
        results = [np.empty((3, 0), int)]
        for doc_idx, item_indices in self._candidates(shingle_sets):
            overlaps = self._common_shingles(shingle_sets.of(doc_idx), item_indices)
            is_contained = overlaps / self._sizes[item_indices] >= self._rule.threshold
            results.append(
                np.stack([np.full(len(item_indices), doc_idx), item_indices, overlaps])[
                    :, is_contained
                ]
            )
        doc_indices, item_indices, overlaps = np.concatenate(results, axis=1)
        return {
            KEY: batch[KEY].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "item_shingles": self._sizes[item_indices],
            "common_shingles": overlaps,
        }

    def _candidates(
        self, shingle_sets: ShingleSets
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for signatures that collide in at least one bin."""
        partitions = assign_size_partitions(shingle_sets.sizes)
        max_widths = compute_max_bin_widths(shingle_sets)
        signature_indices = get_signature_indices(
            shingle_sets, max_widths, self._narrowest
        )
        hash_ids = self._values.get_indexer(shingle_sets.hashes[signature_indices])
        hits = signature_indices[hash_ids >= 0]
        hash_ids = hash_ids[hash_ids >= 0]
        hit_offsets = hits.searchsorted(shingle_sets.offsets)
        for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
            doc_slice = slice(hit_offsets[doc_idx], hit_offsets[doc_idx + 1])
            counts = (
                self._postings[hash_ids[doc_slice] + 1]
                - self._postings[hash_ids[doc_slice]]
            )
            postings = concat_ranges(self._postings[hash_ids[doc_slice]], counts)
            item_indices = self._items[postings]
            pair_max_widths = np.minimum(
                np.repeat(max_widths[hits[doc_slice]], counts), self._leads[postings]
            )
            bin_widths = self._widths[
                partitions[doc_idx], self._partitions[item_indices]
            ]
            yield doc_idx, np.unique(item_indices[pair_max_widths >= bin_widths])

    def _common_shingles(
        self, doc_hashes: np.ndarray, item_indices: np.ndarray
    ) -> np.ndarray:
        item_hashes = self._sets.hashes[
            concat_ranges(self._sets.offsets[item_indices], self._sizes[item_indices])
        ]
        is_present = (
            doc_hashes.take(doc_hashes.searchsorted(item_hashes), mode="clip")
            == item_hashes
        )
        return np.add.reduceat(
            is_present, lengths_to_offsets(self._sizes[item_indices])[:-1], dtype=int
        )

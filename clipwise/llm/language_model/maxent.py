"""A hashed maximum-entropy model (Mikolov et al. 2011) with a class-factored softmax.

Words are grouped into a hierarchy of classes (Goodman 2001). A word's probability is the product
of a few softmaxes over ``CLASS_SIZE`` members each. Base logits come from the unigram counts, and
each context feature adds a row of weights indexed by a hash of the feature and the class.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from clipwise.llm.text.arrays import concat_ranges
from clipwise.llm.text.hashing import GOLDEN_GAMMA, mix64
from clipwise.llm.text.words import tokenize_whitespace

CLASS_SIZE = 16
# Lookback distances for each feature template: bigram, trigram and skip bigram.
TEMPLATES = ((1,), (1, 2), (2,))
END_TOKEN = 0

_BATCH_TOKENS = 1 << 16


class Tokens(NamedTuple):
    """Hashed token ids for a block of texts, with each text terminated by ``END_TOKEN``."""

    ids: np.ndarray
    offsets: np.ndarray


class ClassPredictions(NamedTuple):
    """Softmax outputs for a batch of tokens, at one class per token.

    ``places`` holds the token positions, ``chosen`` the target member indices, ``rows`` the weight
    row indices, and ``chances`` the probabilities of all class members.
    """

    places: np.ndarray
    chosen: np.ndarray
    rows: np.ndarray
    chances: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Split on ASCII whitespace, lowercase A-Z, and append ``END_TOKEN`` to each text."""
    words = tokenize_whitespace(texts)
    ids = np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN)
    return Tokens(ids, words.offsets + np.arange(len(texts) + 1))


class WordClasses:
    """A Huffman tree of classes over the frequent words and one symbol for all rare words.

    Leaf symbols are numbered first, followed by the classes; the last class is the root.
    """

    def __init__(self, words: np.ndarray, unigram_probs: np.ndarray) -> None:
        """Build the tree. ``unigram_probs`` has one entry per word, then one for all rare words."""
        self._words = pd.Index(words)
        self.rare = len(words)
        self.shares = unigram_probs
        heap = sorted(
            zip(unigram_probs.tolist(), range(len(unigram_probs)), strict=True)
        )
        size, members = (len(unigram_probs) - 2) % (CLASS_SIZE - 1) + 2, []
        while len(heap) > 1:
            members.append([heapq.heappop(heap) for _ in range(size)])
            total = sum(prob for prob, _ in members[-1])
            heapq.heappush(heap, (total, len(words) + len(members)))
            size = CLASS_SIZE
        self.top = len(words) + len(members)
        self.class_of, self.slot_of = np.zeros((2, self.top), np.int64)
        self.priors = np.zeros((len(members), CLASS_SIZE), np.float32)
        for class_id, group in enumerate(members):
            probs, nodes = map(np.array, zip(*group, strict=True))
            self.class_of[nodes], self.slot_of[nodes] = class_id, np.arange(len(nodes))
            self.priors[class_id, : len(nodes)] = probs / probs.sum()

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Map token ids to leaf symbols, using the rare symbol for out-of-vocabulary tokens."""
        indices = self._words.get_indexer(ids)
        return np.where(indices < 0, self.rare, indices)


class MaxEntModel:
    """A hierarchical softmax model with weights per template, hashed row and class member."""

    def __init__(self, classes: WordClasses, weights: np.ndarray) -> None:
        self.classes = classes
        self._factors = np.exp(weights).astype(np.float32)
        self.table_rows = weights.shape[1]

    def choices(self, tokens: Tokens) -> Iterator[ClassPredictions]:
        """Yield batched softmax outputs along each token's path from leaf to root."""
        classes = self.classes
        symbols = self.classes.symbols(tokens.ids)
        contexts = _hash_contexts(symbols, tokens.offsets)
        shift = 65 - self.table_rows.bit_length()
        for start in range(0, len(symbols), _BATCH_TOKENS):
            nodes = symbols[start : start + _BATCH_TOKENS]
            positions = start + np.arange(len(nodes))
            while (below_root := nodes < classes.top).any():
                positions = positions[below_root]
                nodes = nodes[below_root]
                class_ids = classes.class_of[nodes]
                keys = (
                    contexts.take(positions, axis=1) + class_ids.view(np.uint64)
                ) * GOLDEN_GAMMA
                rows = (keys >> shift).view(np.int64)
                scores = classes.priors.take(class_ids, axis=0)
                for factors, template_rows in zip(self._factors, rows, strict=True):
                    scores *= factors.take(template_rows, axis=0)
                probs = scores.T.copy()
                probs /= sum(probs)
                yield ClassPredictions(positions, classes.slot_of[nodes], rows, probs)
                nodes = class_ids + classes.rare + 1

    def context_gains(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 ratio of each token's conditional to its unigram probability."""
        probs = np.ones(len(tokens.ids))
        for positions, targets, _, member_probs in self.choices(tokens):
            probs[positions] *= member_probs[targets, np.arange(len(targets))]
        return np.log10(probs / self.classes.shares[self.classes.symbols(tokens.ids)])


def _hash_contexts(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the context symbols for each template and token, left-padding each text with 0."""
    positions = concat_ranges(0, np.diff(offsets))
    one_based = symbols.view(np.uint64) + 1
    contexts = np.zeros((len(TEMPLATES), len(symbols)), np.uint64)
    for context, template in zip(contexts, TEMPLATES, strict=True):
        for distance in template:
            context[:] = mix64(
                context + np.roll(one_based, distance) * (positions >= distance)
            )
    return contexts

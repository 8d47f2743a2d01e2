"""Word feature extraction and a linear-chain CRF for word-level language identification."""

from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from clipwise.llm.language_id.chain import ChainPosterior
from clipwise.llm.text.arrays import factorize, concat_ranges, to_list_array
from clipwise.llm.text.hashing import GOLDEN_GAMMA, mix64, read_bytes
from clipwise.llm.text.words import MARK, Words, tokenize_alphanumeric

UNDETERMINED = "und"
FEATURE_BITS = 18

_AFFIX_BYTES = (2, 4, 6)
_GRAM_BYTES = 3
_MIN_LEXICON_COUNT = 3
_STEPS = 100
_BATCH_PASSAGES = 192
_SPLICED_PASSAGES = 3
_FEATURE_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.3


class Features(NamedTuple):
    """Sparse hashed features, stored once per distinct word.

    ``numbers`` maps each word to its distinct-word index. ``holders`` and ``ids`` are parallel
    arrays of distinct-word indices and feature ids.
    """

    numbers: np.ndarray
    holders: np.ndarray
    ids: np.ndarray


def tokenize_letters(texts: pa.Array) -> Words:
    """Split texts into lowercase alphabetic tokens."""
    return tokenize_alphanumeric(texts, MARK).with_letters()


class Tagger:
    """A CRF language tagger with per-language feature weights and a transition matrix."""

    def __init__(self, passages: pa.Array, languages: Sequence[str]) -> None:
        """Train with AdaGrad on monolingual passages, which must already be shuffled.

        Adjacent passages are concatenated into code-switched sequences to learn the transitions.
        """
        language_names, labels = np.unique(
            np.array(languages, object), return_inverse=True
        )
        self.languages = list(language_names) or [UNDETERMINED]
        self.weights = np.zeros((len(self.languages), 1 << FEATURE_BITS), np.float32)
        self.transitions = np.zeros((len(self.languages),) * 2, np.float32)
        self._lexicon, self._memberships = _lexicon(tokenize_letters(passages), labels)

        batches = []
        for start in range(0, len(passages), _BATCH_PASSAGES):
            words = tokenize_letters(passages[start : start + _BATCH_PASSAGES])
            is_seq_start = np.diff(words.owners // _SPLICED_PASSAGES, prepend=-1) > 0
            batches.append(
                (self._features(words), is_seq_start, labels[start + words.owners])
            )
        accumulators = np.full_like(self.weights, 0.1), np.full_like(
            self.transitions, 0.1
        )
        for batch in islice(cycle(batches), max(_STEPS, len(batches))):
            self._learn(*batch, *accumulators)

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's main ``lang``, its expected word ``share``, and language ``spans``."""
        words = tokenize_letters(texts)
        is_seq_start = np.diff(words.owners, prepend=-1) > 0
        marginals = self._chains(self._features(words), is_seq_start).marginals()
        expected = np.stack(
            [np.bincount(words.owners, probs, len(texts)) for probs in marginals]
        )
        languages = np.array(self.languages, object)
        lang = np.where(
            expected.any(axis=0), languages[expected.argmax(axis=0)], UNDETERMINED
        )
        share = expected.max(axis=0) / np.maximum(expected.sum(axis=0), 0.5)

        labels = marginals.argmax(axis=0)
        is_span_start = is_seq_start | (labels != np.roll(labels, 1))
        first = np.flatnonzero(is_span_start)
        last = np.flatnonzero(np.roll(is_span_start, -1))
        byte_bounds = np.stack([words.starts[first], words.ends[last]])
        bounds = words.texts.character_positions(
            byte_bounds, words.owners[first]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(languages[labels[first]], pa.string()), *bounds],
            ["lang", "start", "end"],
        )
        columns = [
            pa.array(lang, pa.string()),
            np.where(lang == UNDETERMINED, 0.0, share),
            to_list_array(spans, first.searchsorted(words.offsets)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "share", "spans"])

    def _features(self, words: Words) -> Features:
        """Extract hashed word, lexicon membership, prefix, suffix and byte n-gram features."""
        codes, first_idx = factorize(words.hashes)
        data = words.texts.data
        starts = words.starts[first_idx]
        ends = words.ends[first_idx]
        hashes = words.hashes[first_idx]
        lengths = ends - starts
        values = [hashes, self._memberships[self._lexicon.get_indexer(hashes)]]
        for size in _AFFIX_BYTES:
            n_bytes = np.minimum(lengths, size)
            values += [
                read_bytes(data, starts, n_bytes),
                read_bytes(data, ends - n_bytes, n_bytes),
            ]
        distinct = np.arange(len(first_idx))
        n_grams = np.maximum(lengths - _GRAM_BYTES + 1, 0)
        word_idx = np.concatenate(
            [np.tile(distinct, len(values)), np.repeat(distinct, n_grams)]
        )
        values.append(read_bytes(data, concat_ranges(starts, n_grams), _GRAM_BYTES))
        keys = np.concatenate([value << 8 | kind for kind, value in enumerate(values)])
        return Features(
            codes, word_idx, (keys * GOLDEN_GAMMA >> 64 - FEATURE_BITS).view(np.int64)
        )

    def _chains(self, features: Features, is_seq_start: np.ndarray) -> ChainPosterior:
        scores = [
            np.bincount(features.holders, row.take(features.ids))
            for row in self.weights
        ]
        emissions = np.array(scores, np.float32).take(features.numbers, axis=1)
        return ChainPosterior(emissions, self.transitions, is_seq_start)

    def _learn(
        self,
        features: Features,
        is_seq_start: np.ndarray,
        labels: np.ndarray,
        weight_sq_grads: np.ndarray,
        transition_sq_grads: np.ndarray,
    ) -> None:
        """Apply one AdaGrad update. The gradient is expected minus observed feature counts."""
        posterior = self._chains(features, is_seq_start)
        errors = posterior.marginals()
        errors[labels, np.arange(len(labels))] -= 1
        codes, first_idx = factorize(features.ids)
        active_ids = features.ids[first_idx]
        for weights, sq_grads, error in zip(
            self.weights, weight_sq_grads, errors, strict=True
        ):
            gradient = np.bincount(
                codes, np.bincount(features.numbers, error)[features.holders]
            )
            sq_grads[active_ids] += gradient**2
            weights[active_ids] -= (
                _FEATURE_LEARNING_RATE * gradient / np.sqrt(sq_grads[active_ids])
            )
        gradient = posterior.expected_transitions()
        next_idx = np.flatnonzero(~is_seq_start)
        np.subtract.at(gradient, (labels[next_idx - 1], labels[next_idx]), 1)
        # Clip the very large initial gradients, which would otherwise shrink all later steps.
        gradient = gradient.clip(-1, 1)
        transition_sq_grads += gradient**2
        self.transitions -= (
            _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
        )


def _lexicon(words: Words, labels: np.ndarray) -> tuple[pd.Index, np.ndarray]:
    """Build an index of frequent words and a hash of each word's set of languages.

    A trailing 0 is appended to the hashes for out-of-vocabulary words.
    """
    language_hashes = mix64(labels[words.owners].astype(np.uint64) + GOLDEN_GAMMA)
    counts = pd.DataFrame(
        {"word": words.hashes, "language": language_hashes}
    ).value_counts()
    lexicon = (
        counts[counts >= _MIN_LEXICON_COUNT]
        .reset_index()
        .groupby("word")
        .language.sum()
    )
    return lexicon.index, np.append(lexicon.to_numpy(np.uint64), np.uint64(0))

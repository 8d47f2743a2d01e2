"""Language-agnostic document statistics that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa

from clipwise.llm.text.arrays import factorize, offsets_to_parent_indices, to_list_array
from clipwise.llm.text.hashing import GOLDEN_GAMMA, PADDING, mix64
from clipwise.llm.text.words import (
    CAPITAL,
    KINDS,
    PUNCTUATION,
    Words,
    tokenize_whitespace,
)

STATISTICS = (
    "letter_share",
    "capital_share",
    "mark_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "control_share",
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "short_word_share",
    "capitalised_word_share",
    "punctuated_word_share",
    "punctuated_line_share",
    "top_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "distinct_line_share",
)
_SHORT_WORD_BYTES = 3


def text_statistics(texts: pa.Array) -> pa.Array:
    """Compute the ``STATISTICS`` of each text as a list of floats."""
    words = tokenize_whitespace(texts, fold_case=False)
    buffer = words.texts
    num_texts = len(texts)
    word_lengths = words.ends - words.starts
    kind_bins = (
        offsets_to_parent_indices(buffer.offsets) * len(KINDS) + buffer.kinds[:-PADDING]
    )
    kind_counts = (
        np.bincount(kind_bins, minlength=num_texts * len(KINDS))
        .reshape(num_texts, -1)
        .T
    )

    line_starts = _line_starts(words)
    line_ends = np.append(line_starts, len(words))[1:] - 1
    line_text_ids = words.owners[line_starts]
    hashes = words.hashes
    ends_with_punct = buffer.kinds[words.ends - 1] == PUNCTUATION
    trigram_starts = np.flatnonzero(words.owners[2:] == words.owners[:-2])
    trigrams = (
        hashes[trigram_starts] * GOLDEN_GAMMA + hashes[trigram_starts + 1]
    ) * GOLDEN_GAMMA + hashes[trigram_starts + 2]
    distinct_word_share, top_word_share = _compute_diversity(
        hashes, words.owners, num_texts
    )
    columns = [
        *(kind_counts / np.diff(buffer.offsets)),
        np.log1p(np.diff(words.offsets)),
        _grouped_mean(word_lengths, words.owners, num_texts),
        _grouped_mean(line_ends - line_starts + 1, line_text_ids, num_texts),
        _grouped_mean(word_lengths <= _SHORT_WORD_BYTES, words.owners, num_texts),
        _grouped_mean(buffer.kinds[words.starts] == CAPITAL, words.owners, num_texts),
        _grouped_mean(ends_with_punct, words.owners, num_texts),
        _grouped_mean(ends_with_punct[line_ends], line_text_ids, num_texts),
        top_word_share,
        distinct_word_share,
        _compute_diversity(trigrams, words.owners[trigram_starts], num_texts)[0],
        _compute_diversity(
            np.add.reduceat(hashes, line_starts), line_text_ids, num_texts
        )[0],
    ]
    values = np.column_stack(columns).astype(np.float32)
    return to_list_array(values.ravel(), np.arange(num_texts + 1) * len(STATISTICS))


def _line_starts(words: Words) -> np.ndarray:
    """Return the indices of the words that begin a line."""
    after_newlines = words.starts.searchsorted(
        np.flatnonzero(words.texts.data == ord("\n"))
    )
    starts = np.union1d([0], after_newlines)
    return starts[starts < len(words)]


def _grouped_mean(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups) / np.maximum(
        np.bincount(group_ids, minlength=num_groups), 1
    )


def _compute_diversity(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-value ratio and the share of its most frequent value."""
    codes, first_indices = factorize(
        hashes + mix64(np.arange(num_texts, dtype=np.uint64))[text_ids]
    )
    max_counts = np.zeros(num_texts, int)
    np.maximum.at(max_counts, text_ids[first_indices], np.bincount(codes))
    totals = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    return (
        np.bincount(text_ids[first_indices], minlength=num_texts) / totals,
        max_counts / totals,
    )

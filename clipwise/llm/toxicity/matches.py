"""Lexicon matching over a block of texts, with context weights from the surrounding words."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipwise.llm.text.arrays import factorize, concat_ranges
from clipwise.llm.text.words import DIGIT, TextBuffer, Words, find_runs
from clipwise.llm.toxicity.automaton import NO_TERM, FuzzyLexicon
from clipwise.llm.toxicity.word_lists import (
    SECOND_PERSON_WORDS,
    FUZZY_MATCH_ALLOWLIST,
    REPORTING_WORDS,
)

WINDOW_WORDS = 4
QUOTE_BYTES = 120
# Weights for a match inside quotation marks, after a reporting word and near a second-person word.
QUOTED, REPORTED, AIMED = 0.1, 0.3, 1.5

_MASK_CHARS = b"*@$"
# Matches text in straight, curly, low and angle quotation marks, and quoted reply lines.
_QUOTATION = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]*"|(?<!\w)'(?=\S)(?:[^'\n]|'(?=\w))*'(?!\w)"""
    r"|“[^”\n]*”|‘[^\n]*?’(?!\w)|„[^“\n]*“|«[^»\n]*»|\n>[^\n]*"
)


class Matches(NamedTuple):
    """The word index, term index, edit distance and context weight of each match."""

    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    contexts: np.ndarray


def tokenize_masked_words(texts: pa.Array) -> Words:
    """Extract lowercase alphanumeric words with a letter, keeping interior masking characters."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    in_word = buffer.kinds <= DIGIT
    starts, ends = find_runs(
        np.logical_or.reduce([buffer.data == char for char in _MASK_CHARS])
    )
    is_interior = in_word[starts - 1] & in_word[ends]
    in_word[concat_ranges(starts[is_interior], (ends - starts)[is_interior])] = True
    return Words(buffer, *find_runs(in_word)).with_letters()


def find_matches(lexicon: FuzzyLexicon, words: Words) -> Matches:
    """Run each distinct word through the automaton, and score the window around each match."""
    codes, first_indices = factorize(words.hashes)
    distinct_words = words.strings(first_indices)

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(distinct_words, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )

    term_ids, edits = lexicon.match(distinct_words)
    is_match = (term_ids != NO_TERM) & ~((edits > 0) & is_in(FUZZY_MATCH_ALLOWLIST))
    match_indices = np.flatnonzero(is_match[codes])

    text_ids = words.owners[match_indices][:, None]
    window = match_indices[:, None] + np.arange(-WINDOW_WORDS, WINDOW_WORDS + 1)
    window = codes[
        window.clip(words.offsets[text_ids], words.offsets[text_ids + 1] - 1)
    ]
    is_quoted = np.array(
        [_is_quoted(words, word_index) for word_index in match_indices], bool
    )
    is_reported = is_in(REPORTING_WORDS)[window[:, :WINDOW_WORDS]].any(axis=1)
    is_targeted = is_in(SECOND_PERSON_WORDS)[window].any(axis=1) & ~is_quoted
    context_weights = QUOTED**is_quoted * REPORTED**is_reported * AIMED**is_targeted
    return Matches(
        match_indices,
        term_ids[codes[match_indices]],
        edits[codes[match_indices]],
        context_weights,
    )


def _is_quoted(words: Words, word_index: int) -> bool:
    """Check whether a nearby quotation encloses the word. Unmatched quote marks are ignored."""
    data = words.texts.data
    start = words.starts[word_index]
    text_start, text_end = words.texts.offsets[words.owners[word_index] :][:2]
    before = (
        data[max(text_start, start - QUOTE_BYTES) : start]
        .tobytes()
        .decode(errors="ignore")
    )
    after = (
        data[start : min(text_end, start + QUOTE_BYTES)]
        .tobytes()
        .decode(errors="ignore")
    )
    if start - text_start <= QUOTE_BYTES:
        before = "\n" + before
    quotations = _QUOTATION.finditer(before + after)
    return any(
        quotation.start() < len(before) < quotation.end() for quotation in quotations
    )

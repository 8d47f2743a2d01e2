"""Tokenization of text blocks stored in one byte buffer, with words represented as spans."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipwise.llm.text.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from clipwise.llm.text.hashing import PADDING, hash_spans

KINDS = LETTER, CAPITAL, MARK, DIGIT, SPACE, PUNCTUATION, SYMBOL, CONTROL = range(8)


class TextBuffer:
    """Concatenated UTF-8 texts, each terminated by a newline. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.zeros(self.offsets[-1] + PADDING, np.uint8)
        self.data[:-PADDING] = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.offsets[-1]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def kinds(self) -> np.ndarray:
        """The category of the character that each byte belongs to. Requires valid UTF-8."""
        kinds = _build_char_kind_table().take(self.data)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = to_code_points(self.data[non_ascii].tobytes().decode())
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        kinds[non_ascii] = np.repeat(
            _build_char_kind_table()[code_points], byte_lengths
        )
        return kinds

    def character_positions(
        self, byte_offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to character offsets within their texts."""
        continuations = np.flatnonzero(is_continuation_byte(self.data))
        starts = self.offsets[text_ids]
        return (
            byte_offsets
            - starts
            - (
                continuations.searchsorted(byte_offsets)
                - continuations.searchsorted(starts)
            )
        )

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte spans as an Arrow string array."""
        lengths = ends - starts
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        content = self.data[concat_ranges(starts, lengths)]
        return pa.StringArray.from_buffers(
            len(starts), *map(pa.py_buffer, (offsets, content))
        )


@dataclass(frozen=True, eq=False)
class Words:
    """The byte spans of the words in a block of texts, in order."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.starts.searchsorted(self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_parent_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.texts.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        return self.texts.strings(self.starts[indices], self.ends[indices])

    def with_letters(self) -> "Words":
        """Keep only words that contain a letter. Assumes no letters occur between words."""
        has_letter = np.minimum.reduceat(self.texts.kinds, self.starts) <= CAPITAL
        return Words(self.texts, self.starts[has_letter], self.ends[has_letter])


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def tokenize_whitespace(texts: pa.Array, fold_case: bool = True) -> Words:
    """Split texts on ASCII whitespace, lowercasing A to Z if ``fold_case`` is set."""
    buffer = TextBuffer(pc.ascii_lower(texts) if fold_case else texts)
    data = buffer.data[:-PADDING]
    return Words(buffer, *find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D))))


def tokenize_alphanumeric(texts: pa.Array, max_kind: int = DIGIT) -> Words:
    """Extract lowercase runs of Unicode letters, marks and digits, or kinds up to ``max_kind``."""
    buffer = TextBuffer(pc.utf8_lower(texts))
    return Words(buffer, *find_runs(buffer.kinds <= max_kind))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


@cache
def _build_char_kind_table() -> np.ndarray:
    categories = "".join(map(unicodedata.category, map(chr, range(sys.maxunicode + 1))))
    major, minor = np.frombuffer(categories.encode(), "S1").reshape(-1, 2).T
    kind_by_major = {
        b"L": LETTER,
        b"M": MARK,
        b"N": DIGIT,
        b"Z": SPACE,
        b"P": PUNCTUATION,
        b"S": SYMBOL,
    }
    kinds = np.full(len(major), CONTROL, np.uint8)
    for category, kind in kind_by_major.items():
        kinds[major == category] = kind
    kinds[minor == b"u"] = CAPITAL
    kinds[0x09:0x0E] = SPACE
    return kinds

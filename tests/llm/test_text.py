"""Tests for tokenizing, hashing and shingling text blocks, checked against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwise.llm.text.blocks import BLOCK_BYTES, block_slices
from clipwise.llm.text.shingles import build_shingle_sets
from clipwise.llm.text.words import tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpora import shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x0b\x00\x1c\xa0É字🙂", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_are_equal_iff_hashes_are_equal(texts):
    tokens = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokens.strings(np.arange(len(tokens))).to_pylist() == expected
    assert np.diff(tokens.offsets).tolist() == [
        len(split_words(text)) for text in texts
    ]
    pairs = set(zip(expected, tokens.hashes, strict=True))
    assert len(pairs) == len(set(expected)) == len(set(tokens.hashes))


def test_long_token_hashes_depend_on_every_byte_and_chunk_order():
    byte_variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    swapped_chunks = ["x" * 8 + "y" * 8 + "z" * 8, "x" * 8 + "z" * 8 + "y" * 8]
    thue_morse = [
        "".join(pair[i.bit_count() % 2] for i in range(4096)) for pair in ("ab", "ba")
    ]
    texts = byte_variants + swapped_chunks + thue_morse
    assert len(set(tokenize_whitespace(pa.array(texts)).hashes)) == len(texts)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_set_sizes_and_overlaps_match_python_reference(texts, width):
    actual = build_shingle_sets(
        tokenize_whitespace(pa.array(texts, pa.string())), width
    )
    expected = [shingles(split_words(text), width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    for i, j in np.ndindex(len(texts), len(texts)):
        assert len(np.intersect1d(actual.of(i), actual.of(j))) == len(
            expected[i] & expected[j]
        )


def test_alphanumeric_tokenizer_handles_unicode_letters_and_character_offsets():
    tokens = tokenize_alphanumeric(pa.array(["é", "«Ünï»—ЖУК,字🙂 4x"]))
    assert tokens.strings(np.arange(len(tokens))).to_pylist() == [
        "é",
        "ünï",
        "жук",
        "字",
        "4x",
    ]
    assert tokens.texts.character_positions(tokens.starts, tokens.owners).tolist() == [
        0,
        1,
        6,
        10,
        13,
    ]


def test_blocks_cover_all_texts_and_have_bounded_size():
    texts = pa.array(["a" * 50_000] * 200 + [None, "b" * 3 * BLOCK_BYTES, ""])
    blocks = [texts[block_slice].to_pylist() for block_slice in block_slices(texts)]
    assert [text for block in blocks for text in block] == texts.to_pylist()
    assert all(
        sum(len(text or "") for text in block[1:]) < 1.5 * BLOCK_BYTES
        for block in blocks
    )

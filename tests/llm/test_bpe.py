"""Tests for chunked BPE, using the tokenizers library as the reference implementation."""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipwise.llm import reports
from clipwise.llm.bpe.chunks import (
    CHUNK_BYTES,
    chunk_by_content,
    build_repeated_chunk_filter,
)
from clipwise.llm.bpe.codec import Codec
from clipwise.llm.bpe.encoding import decode_documents, encode_documents
from clipwise.llm.text.sieve import might_contain
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

TEXT_FRAGMENTS = [
    *"a7'!é字🙂 \n\t\xa0\x1c\x85",
    "  ",
    " the",
    "ing",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(
    "".join
) | st.text(max_size=40)


@pytest.fixture(scope="module")
def codec():
    return reports.read_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], reports.VOCABULARY_FILE))
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(text=EDGE_CASE_TEXTS, cuts=st.sets(st.integers(1, 60)))
@settings(deadline=None, max_examples=600)
def test_joining_arbitrary_chunks_matches_full_text_encoding(
    codec, library, text, cuts
):
    bounds = [0, *sorted(cut for cut in cuts if cut < len(text)), len(text)]
    encoded_chunks = [
        np.array(codec.encode(text[start:end]), int) for start, end in pairwise(bounds)
    ]
    assert (
        codec.join(encoded_chunks)
        == codec.encode(text)
        == reference_token_ids(library, text)
    )


@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
@settings(deadline=None)
def test_decode_matches_reference_for_arbitrary_ids(codec, library, ids):
    expected = [library.decode(ids, skip_special_tokens=False), ""]
    assert (
        codec.decode(pa.array([ids, None], pa.list_(pa.int32()))).to_pylist()
        == expected
    )


def test_long_whitespace_run_round_trips(codec):
    text = " " * 2_000_000 + "end"
    assert codec.decode(pa.array([codec.encode(text)])).to_pylist() == [text]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Codec.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_chunk_boundaries_are_shift_resistant():
    passage = generate_text(1, 2000).replace("a", "ä")
    texts = [passage, f"{generate_text(2, 37)} {passage}", ""]
    chunks = chunk_by_content(pa.array(texts))
    doc_chunks = [
        chunks.strings(np.arange(*span)).to_pylist()
        for span in pairwise(chunks.offsets)
    ]
    assert list(map("".join, doc_chunks)) == texts
    assert len(doc_chunks[0]) > 20 and len(set(doc_chunks[0]) - set(doc_chunks[1])) <= 2


@pytest.mark.parametrize("chunk_bytes", [16, CHUNK_BYTES])
def test_chunking_is_independent_of_document_order(chunk_bytes):
    def get_chunk_lengths(texts):
        chunks = chunk_by_content(pa.array(texts), chunk_bytes)
        return [
            lengths.tolist()
            for lengths in np.split(chunks.ends - chunks.starts, chunks.offsets[1:-1])
        ]

    texts = [generate_text(seed, 40) for seed in range(5000)]
    assert get_chunk_lengths(texts) == get_chunk_lengths(texts[::-1])[::-1]


@pytest.mark.parametrize("sieve_cells", [1 << 12, 1])
def test_encoding_with_shared_chunks_matches_reference(
    spark, codec, library, sieve_cells
):
    rng = np.random.default_rng(0)
    passages = ["".join(rng.choice(TEXT_FRAGMENTS, 300)) for _ in range(4)]
    passages += [
        generate_text(1, 200),
        "".join(map(chr, rng.integers(0x4E00, 0x5000, 400))),
    ]
    texts = [
        generate_text(i, i % 9).join(rng.choice(passages, 2)) for i in range(40)
    ] + [generate_text(77, 50)]
    encoded_df = encode_documents(documents(spark, texts), codec, 16, sieve_cells)
    expected = [(i, reference_token_ids(library, text)) for i, text in enumerate(texts)]
    assert collect_sorted_rows(encoded_df, "doc_id", "token_ids") == expected


def test_repeated_chunk_filter_flags_shared_chunks(spark):
    texts = [
        f"{generate_text(seed, 300)} {generate_text(0, 600)}" for seed in range(1, 9)
    ]
    hashes = chunk_by_content(pa.array(texts)).hashes
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    flagged = might_contain(
        build_repeated_chunk_filter(documents(spark, texts), CHUNK_BYTES, 1 << 12),
        hashes,
    )
    assert flagged.tolist() == (counts[inverse] > 1).tolist()
    assert 0.5 < flagged.mean() < 0.75


def test_edge_case_rows_round_trip(odd_docs, codec):
    decoded_df = decode_documents(encode_documents(odd_docs, codec), codec)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == sort_rows(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )


def test_encoding_preserves_duplicate_rows(spark, codec, library):
    text = generate_text(1, 30)
    docs = spark.range(25_000).select(
        F.lit(7).alias("doc_id"), F.lit(text).alias("text")
    )
    counts_df = (
        encode_documents(docs, codec, 16, 1 << 12)
        .groupBy("doc_id", "token_ids")
        .count()
    )
    assert collect_sorted_rows(counts_df, "*") == [
        (7, reference_token_ids(library, text), 25_000)
    ]


def test_empty_table(no_docs, codec):
    assert decode_documents(encode_documents(no_docs, codec), codec).collect() == []


def test_report_matches_reference(spark, medium_dir, library):
    expected = []
    for row in query_duckdb(medium_dir, "FROM documents").to_pylist():
        ids = reference_token_ids(library, row["text"])
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(
        reports.bpe_round_trip(spark, medium_dir), "*"
    ) == sort_rows(expected)

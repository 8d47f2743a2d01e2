"""Tests for benchmark contamination detection, checked against a brute-force reference."""

import re

import numpy as np
import pyarrow as pa
import pytest

from clipwise.llm import reports
from clipwise.llm.decontamination import routing
from clipwise.llm.decontamination.index import (
    compute_bin_widths,
    compute_max_bin_widths,
)
from clipwise.llm.decontamination.search import INDEX_BYTES, find_contamination
from clipwise.llm.text.shingles import build_shingle_sets
from clipwise.llm.text.words import tokenize_alphanumeric
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    shingles,
    table,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "item_id", "item_shingles", "common_shingles")


def brute_force_overlaps(texts, items, threshold=0.8):
    docs, items = (
        [shingles(re.findall(r"[^\W_]+", text.lower())) for text in side]
        for side in (texts, items)
    )
    return sort_rows(
        (i, j, len(item), len(item & doc))
        for i, doc in enumerate(docs)
        for j, item in enumerate(items)
        if item and len(item & doc) / len(item) >= threshold
    )


@pytest.mark.parametrize(("threshold", "index_bytes"), [(0.8, 1 << 20), (0.5, 3_000)])
def test_matches_brute_force_across_item_and_document_sizes(
    spark, threshold, index_bytes
):
    items = [
        words(seed, size) for seed, size in enumerate([5, 6, 14, 14, 30, 60, 200, 600])
    ]
    texts = [
        f"{generate_text(100 + size, size)} {replace_random_words(item, size, edits)} {generate_text(200 + size, size // 3)}"
        for item in items
        for size in (0, 50, 5_000)
        for edits in (0, 1, 3)
    ]
    texts += [
        " ".join(items[2][:12]),
        " ".join(items[2][:11]),
        "!!\n".join(items[4]).upper(),
    ]
    texts += [" ".join(items[3] + items[5]), " ".join(reversed(items[6]))]
    items = [" ".join(item) for item in items]
    benchmark = table(spark, list(enumerate(items)), ITEM_SCHEMA)
    result = find_contamination(
        documents(spark, texts), benchmark, threshold, 5, index_bytes
    )
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_overlaps(
        texts, items, threshold
    )


def test_signatures_are_bin_minima_and_bin_width_depends_on_document_and_item_size():
    widths = compute_bin_widths(0.8)
    shingle_sets = build_shingle_sets(
        tokenize_alphanumeric(pa.array([generate_text(1, 1500)]))
    )
    assert widths[12, 3] < widths[8, 3] < widths[8, 6]
    _, min_indices = np.unique(shingle_sets.hashes // widths[10, 6], return_index=True)
    assert (
        np.flatnonzero(compute_max_bin_widths(shingle_sets) >= widths[10, 6]).tolist()
        == min_indices.tolist()
    )
    assert len(min_indices) < len(shingle_sets.hashes)


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 200])
def test_edge_case_rows(spark, odd_docs, index_bytes):
    long_doc_suffix = " ".join(words(9, LONG_DOC_WORD_COUNT)[-12:])
    items = [
        (1, None),
        (2, "?!"),
        (3, generate_text(4, 20)),
        (3, generate_text(4, 20)),
        (None, long_doc_suffix),
    ]
    items += [(4, generate_text(8, 9)), (5, "123"), (6, generate_text(6, 3))]
    result = find_contamination(
        odd_docs, table(spark, items, ITEM_SCHEMA), index_bytes=index_bytes
    )
    expected = [(-7, 5), (4, 3), (4, 3), (5, 3), (2**62 + 1, None), (None, 4)]
    assert collect_sorted_rows(result, "doc_id", "item_id") == expected


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, table(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert find_contamination(odd_docs, table(spark, [], ITEM_SCHEMA)).collect() == []


def test_large_benchmark_without_tokens_has_no_matches(spark, odd_docs):
    items = table(spark, [(1, None), (2, "?!" * 100)], ITEM_SCHEMA)
    assert find_contamination(odd_docs, items, index_bytes=100).collect() == []


def test_skewed_item_is_searched_in_bounded_slices(spark, no_broadcast, monkeypatch):
    original_search_slice = routing._search_slice

    def search_slice_with_size_check(rule, schema, texts, items):
        assert len(texts) < 100 and len(items) < 30
        return original_search_slice(rule, schema, texts, items)

    monkeypatch.setattr(routing, "_search_slice", search_slice_with_size_check)
    items = [generate_text(seed, 20) for seed in range(40)]
    rows = [(None, items[7])] * 500 + [
        (i, generate_text(100 + i, 30)) for i in range(1_000)
    ]
    docs = table(spark, [*rows, (1_000, f"see {items[9]}")], "doc_id long, text string")
    result = find_contamination(
        docs, table(spark, list(enumerate(items)), ITEM_SCHEMA), index_bytes=2_000
    )
    assert (
        collect_sorted_rows(result, "doc_id", "item_id")
        == [(1_000, 9)] + [(None, 7)] * 500
    )


def test_report_matches_brute_force(spark, medium_dir):
    texts, items = (
        query_duckdb(medium_dir, f"FROM {name} ORDER BY 1")["text"].to_pylist()
        for name in ("documents", "benchmark")
    )
    actual = collect_sorted_rows(
        reports.benchmark_contamination(spark, medium_dir), *COLUMNS
    )
    assert actual and actual == brute_force_overlaps(texts, items)

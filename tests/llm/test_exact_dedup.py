"""Tests for exact deduplication."""

import re
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from clipwise.llm import reports, reports_sql
from clipwise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_same_rows, query_duckdb
from tests.llm.corpora import documents, sort_rows, collect_sorted_rows

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("hash_bits", [128, 4])
def test_duplicate_groups_are_correct_despite_hash_collisions(spark, hash_bits):
    texts = [
        "".join(chars)
        for chars in product(["a", "A", " ", "\n", "\x0b", "\xa0"], repeat=3)
    ]
    normalized = [re.sub(r"[ \t-\r]+", " ", text) for text in texts]
    keep_ids = [normalized.index(text) for text in normalized]
    expected = [
        (
            i,
            keep_ids[i],
            normalized.count(text),
            keep_ids[i] == i,
            sha256(text.encode()).hexdigest(),
        )
        for i, text in enumerate(normalized)
    ]
    result = find_exact_duplicates(documents(spark, texts), hash_bits)
    assert collect_sorted_rows(result, *COLUMNS, "text_sha256") == expected


def test_handles_skewed_duplicate_group(spark, no_broadcast):
    text = F.when(F.col("id") % 3 == 1, "the same").otherwise(
        F.col("id").cast("string")
    )
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    group_stats = (
        find_exact_duplicates(docs)
        .groupBy("group_size", "kept")
        .agg(F.count("*"), F.min("keep_id"))
    )
    expected = [(1, True, 20_000, 0), (10_000, False, 9_999, 1), (10_000, True, 1, 1)]
    assert collect_sorted_rows(group_stats, "*") == expected


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs = spark.range(95_000).selectExpr(
        "bigint(null) AS doc_id", "string(null) AS text"
    )
    result = find_exact_duplicates(docs).withColumn("task", F.spark_partition_id())
    group_stats = result.groupBy("kept", "group_size").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert collect_sorted_rows(group_stats, "*") == [
        (False, 95_000, 94_999, True),
        (True, 95_000, 1, False),
    ]


def test_edge_case_rows(odd_docs):
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 6, None, -7, 2**62 + 1, 8)
    ]
    empty = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicates = [(4, 4, 3, True), (4, 4, 3, False), (5, 4, 3, False)]
    expected = sort_rows(
        [*singletons, *empty, *duplicates, (6, 6, 2, True), (None, 6, 2, False)]
    )
    assert collect_sorted_rows(find_exact_duplicates(odd_docs), *COLUMNS) == expected
    expected_ids = [row[:1] for row in expected if row[-1]]
    assert (
        collect_sorted_rows(drop_exact_duplicates(odd_docs), "doc_id") == expected_ids
    )


def test_empty_table(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_report_matches_reference_sql(spark, small_dir):
    expected = query_duckdb(small_dir, reports_sql.EXACT_DUPLICATES)
    assert_same_rows(reports.exact_dedup(spark, small_dir).toArrow(), expected)

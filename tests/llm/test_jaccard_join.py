"""Tests for the Jaccard join, its R-trees and connected components, checked against brute force."""

import random

import numpy as np
import pytest

from clipwise.llm import reports, reports_sql
from clipwise.llm.jaccard.components import find_connected_components
from clipwise.llm.jaccard.count_tree import (
    CountTree,
    build_count_vectors,
    find_candidate_pairs,
    tree_height,
)
from clipwise.llm.jaccard.join import SimilarityConfig, jaccard_join
from clipwise.llm.text.arrays import lengths_to_offsets
from tests.comparing import assert_same_rows, query_duckdb
from tests.llm.corpora import (
    LONG_DOC_WORD_COUNT,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    shingles,
    split_words,
    table,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(texts, similarity):
    shingle_sets = [
        shingles(split_words(text), similarity.shingle_words) for text in texts
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    labels = list(range(len(texts)))
    while labels != (
        new_labels := [
            min(labels[j] for j in [i, *neighbours])
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        labels = new_labels
    return [
        (i, len(shingle_sets[i]), labels[i], max(len(neighbours) - 1, 0))
        for i, neighbours in enumerate(adjacency)
    ]


def make_similarity_corpus():
    """Build a shuffled corpus for the similarity join.

    It contains near-duplicate clusters around the threshold, a chain of overlapping texts,
    texts that share a passage, exact duplicates and very short texts.
    """
    base_words = words(1, 150)
    chain_words = words(2, 400)
    passage = generate_text(3, 90)
    texts = [replace_random_words(base_words, seed, 1 + seed % 4) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {generate_text(100 + seed, seed)}" for seed in range(30)]
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    texts += [generate_text(6, 30)] * 20 + [
        generate_text(6, 30).upper().replace(" ", "\n\t"),
        texts[0],
        texts[0],
    ]
    texts += [
        "one two",
        "One  Two",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "",
        " ",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(shard_bytes=6_000, slab_texts=12),
        SimilarityConfig(55, shingle_words=2),
    ],
)
def test_edge_counts_and_components_match_brute_force(spark, no_broadcast, similarity):
    texts = make_similarity_corpus()
    result = jaccard_join(documents(spark, texts), similarity)
    assert collect_sorted_rows(result, *COLUMNS) == brute_force_components(
        texts, similarity
    )


def test_candidates_are_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    base_sets = [rng.integers(0, 2**62, size) for size in rng.integers(60, 120, 40)]
    hash_sets = [
        base[rng.random(len(base)) < 0.93] for base in base_sets for _ in range(4)
    ]
    sizes = np.array(list(map(len, hash_sets)))
    vectors = build_count_vectors(np.concatenate(hash_sets), lengths_to_offsets(sizes))
    tree = CountTree(vectors, sizes, tree_height(len(hash_sets)))
    bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    expected = np.argwhere(100 * bounds >= 80 * (sizes[:, None] + sizes - bounds))
    assert (
        sorted(np.transpose(find_candidate_pairs(tree, tree, 80)).tolist())
        == expected.tolist()
    )
    assert all(
        bounds[0, i] >= len(np.intersect1d(hash_sets[0], hashes))
        for i, hashes in enumerate(hash_sets)
    )
    assert len(expected) <= 5 * len(hash_sets)


def test_connected_components_on_long_path_and_star_with_large_hub_id(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9999, i) for i in range(100, 3100)),
        (50, 50),
    ]
    result = find_connected_components(table(spark, edges, "one long, other long"))
    expected = [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 3100), 9999]
    ]
    assert collect_sorted_rows(result, "node", "component") == expected


def test_edge_case_rows(odd_docs):
    no_tokens = [(doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3, None)]
    duplicates = [(4, 56, 4, 2), (4, 56, 4, 2), (5, 56, 4, 2)]
    reused_ids = [(6, 36, 6, 1), (None, 36, 6, 1), (6, 36, 6, 0), (None, 36, None, 0)]
    singletons = [
        (-7, 1, -7, 0),
        (8, 1, 8, 0),
        (2**62 + 1, LONG_DOC_WORD_COUNT - 4, 2**62 + 1, 0),
    ]
    expected = sort_rows([*no_tokens, *duplicates, *reused_ids, *singletons])
    assert collect_sorted_rows(jaccard_join(odd_docs), *COLUMNS) == expected


def test_empty_table(no_docs):
    assert jaccard_join(no_docs).collect() == []


def test_report_matches_reference_sql(spark, medium_dir):
    expected = query_duckdb(medium_dir, reports_sql.NEAR_DUPLICATES)
    assert_same_rows(reports.near_duplicates(spark, medium_dir).toArrow(), expected)

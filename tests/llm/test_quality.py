"""Tests for Bradley-Terry quality scoring. The low-quality texts are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from clipwise.llm import reports
from clipwise.llm.quality.ranking import pairs_from_labels
from clipwise.llm.quality.scoring import score_quality, score_quality_by_labels
from clipwise.llm.quality.statistics import STATISTICS, text_statistics
from clipwise.llm.supervision import fit_logistic_regression
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    table,
    words,
)

LABELS = "doc_id long, label int"
PAIRS = "winner long, loser long"


def test_computes_statistics_for_short_text():
    stats = text_statistics(
        pa.array([None, "Go on now.\nGo on now.\n42 $"])
    ).to_pylist()
    assert np.isfinite(stats).all()
    expected = {
        "digit_share": 2 / 27,
        "symbol_share": 1 / 27,
        "log_words": np.log(9),
        "words_per_line": 8 / 3,
        "capitalised_word_share": 2 / 8,
        "punctuated_line_share": 2 / 3,
        "top_word_share": 2 / 8,
        "distinct_word_share": 5 / 8,
        "distinct_trigram_share": 5 / 6,
        "distinct_line_share": 2 / 3,
    }
    assert {
        name: stats[1][STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)


def test_logistic_regression_recovers_log_odds():
    differences = np.array([[1.0], [1.0], [1.0], [-1.0]])
    (log_odds,) = fit_logistic_regression(
        differences, np.ones(4), np.zeros(1), penalty=1e-9
    )
    assert log_odds == pytest.approx(np.log(3), abs=0.01)


def test_learns_ranking_from_pairs_and_rejects_bottom_quantile(spark):
    rng = np.random.default_rng(0)
    noise_counts = rng.integers(0, 100, 300)
    texts = [
        " ".join(words(i, 100 - count) + ["#%"] * count)
        for i, count in enumerate(noise_counts)
    ]
    sampled_pairs = rng.integers(0, 150, (900, 2)).tolist()
    pairs = [sorted(pair, key=noise_counts.__getitem__) for pair in sampled_pairs]
    result = score_quality(
        documents(spark, texts), table(spark, pairs, PAIRS), reject_share=0.3
    )
    rows = result.toArrow().sort_by("doc_id").to_pandas()
    assert np.corrcoef(rows.utility[150:], noise_counts[150:])[0, 1] < -0.97
    assert 0.29 <= 1 - rows.kept.mean() <= 0.3001
    assert rows.score[rows.kept].min() >= 0.5 > rows.score[~rows.kept].max()


def test_pairs_from_labels_respects_max_pairs_and_uses_every_negative(spark):
    labels = table(spark, [(i, int(i >= 10)) for i in range(500)], LABELS)
    pairs = pairs_from_labels(labels, max_pairs=100).collect()
    assert len(set(pairs)) == 100 and min(pair.winner for pair in pairs) >= 10
    assert {pair.loser for pair in pairs} == set(range(10))


def test_edge_case_rows_and_pairs(spark, odd_docs):
    pairs = table(spark, [(4, 1), (4, 1), (6, 2), (None, 3), (5, 5), (99, 4)], PAIRS)
    actual = collect_sorted_rows(
        score_quality(odd_docs, pairs, 0.3), "doc_id", "kept", "score"
    )
    assert [row[:1] for row in actual] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    assert all(0 <= score <= 1 for _, _, score in actual)
    by_id = {row[0]: row[1:] for row in actual}
    assert by_id[1] == by_id[2] and by_id[4] == by_id[5]
    assert by_id[4][0] and not by_id[1][0]


def test_all_documents_tie_and_are_kept_without_pairs(spark, no_docs):
    labels = table(spark, [(0, 1), (1, None)], LABELS)
    result = score_quality_by_labels(documents(spark, ["a b", None]), labels)
    assert collect_sorted_rows(result, "doc_id", "utility", "kept") == [
        (0, 0.0, True),
        (1, 0.0, True),
    ]
    assert score_quality_by_labels(no_docs, table(spark, [], LABELS)).collect() == []


def test_held_out_accuracy(spark, medium_dir):
    result = reports.quality_scores(spark, medium_dir).toArrow()
    rows = result.join(
        query_duckdb(medium_dir, "FROM labels"), "doc_id", join_type="inner"
    ).to_pandas()
    assert (rows.predicted == (rows.score >= 0.5)).all()
    assert (rows.predicted == rows.quality)[rows.held_out].mean() >= 0.97

"""Tests for the maximum-entropy language model: exact token counts, normalization and training."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from clipwise.llm import reports
from clipwise.llm.language_model.maxent import (
    CLASS_SIZE,
    TEMPLATES,
    MaxEntModel,
    Tokens,
    WordClasses,
    tokenize,
)
from clipwise.llm.language_model.scoring import score_texts
from clipwise.llm.language_model.training import fit_language_model
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    split_words,
    table,
)

COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def assert_counts_match(actual, rows, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), None]
    )
    smoothed_total, expected = counts.total() + 0.1 * (len(counts) + 1), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )
    actual, expected = collect_sorted_rows(actual, *COLUMNS), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    return counts.total()


@pytest.mark.parametrize("size", [0, 1, 15, 16, 300])
def test_next_word_probabilities_sum_to_one_for_any_weights(size):
    rng = np.random.default_rng(size)
    classes = WordClasses(np.arange(1, size + 1), rng.dirichlet(np.ones(size + 1)))
    weights = rng.normal(size=(len(TEMPLATES), 64, CLASS_SIZE))
    texts = np.array([[1, 2, word] for word in range(1, size + 2)])
    tokens = Tokens(texts.ravel(), 3 * np.arange(len(texts) + 1))
    gains = MaxEntModel(classes, weights).context_gains(tokens)[2::3]
    assert classes.shares @ 10**gains == pytest.approx(1, abs=1e-5)
    untrained = MaxEntModel(classes, 0 * weights)
    np.testing.assert_allclose(untrained.context_gains(tokens), 0, atol=1e-6)


def test_learns_bigrams_and_skip_grams_regardless_of_partitioning(spark):
    rng = random.Random(0)

    def generate_clause():
        i, j = rng.randrange(8), rng.randrange(8)
        return f"open{i} any{rng.randrange(40)} close{i} first{j} second{j}"

    docs = documents(
        spark, [" ".join(generate_clause() for _ in range(20)) for _ in range(200)]
    )
    model = fit_language_model(docs, table_bits=12).context
    eval_texts = [
        "first1 second1",
        "first1 second2",
        "open3 unseen close3",
        "open3 unseen close4",
    ]
    tokens = tokenize(pa.array(eval_texts))
    seen_bigram, unseen_bigram, seen_skip_gram, unseen_skip_gram = model.context_gains(
        tokens
    )[tokens.offsets[1:] - 2]
    assert seen_bigram > unseen_bigram + 0.7 and seen_skip_gram > unseen_skip_gram + 0.7
    refitted = fit_language_model(docs.repartition(5), table_bits=12).context
    np.testing.assert_array_equal(
        refitted.context_gains(tokens), model.context_gains(tokens)
    )


def test_edge_case_rows_with_small_broadcast_limit(odd_docs):
    model = fit_language_model(odd_docs, vocabulary=50, table_bits=8, rounds=2)
    result = score_texts(odd_docs, model, broadcast_tokens=20)
    assert_counts_match(result, EDGE_CASE_ROWS, [text for _, text in EDGE_CASE_ROWS])
    assert all(-math.inf < row.score < 0 for row in result.collect())


def test_skewed_input_is_salted_and_scored_correctly(spark, no_broadcast):
    texts = ["a b a rare", "b c"]
    model = fit_language_model(documents(spark, texts), table_bits=8, rounds=1)
    rows = [(0, texts[0])] * 5000 + [(1, texts[1])]
    result = score_texts(
        table(spark, rows, "doc_id long, text string"), model, broadcast_tokens=2
    )
    assert "_salt" in result._jdf.queryExecution().toString()
    assert_counts_match(result, rows, texts)


def test_empty_tables(spark, no_docs):
    model = fit_language_model(no_docs, table_bits=8, rounds=1)
    assert score_texts(no_docs, model).collect() == []
    assert collect_sorted_rows(score_texts(documents(spark, ["a b"]), model), "*") == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    rows = [
        (row["doc_id"], row["text"])
        for row in query_duckdb(medium_dir, "FROM documents").to_pylist()
    ]
    training_texts = [text for doc_id, text in rows if crc32(str(doc_id).encode()) % 10]
    result = reports.language_model_scores(spark, medium_dir)
    total_tokens = assert_counts_match(result, rows, training_texts)
    held_out = result.where("held_out").toArrow().to_pandas()
    assert len(held_out) == len(rows) - len(training_texts) and set(
        held_out.train_tokens
    ) == {total_tokens}
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2

"""Tests for the language ID CRF, using enumeration and held-out text in synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest

from clipwise.llm import reports
from clipwise.llm.language_id.chain import ChainPosterior
from clipwise.llm.language_id.identify import fit_tagger, identify_languages
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    collect_sorted_rows,
    table,
    words,
)

SYLLABLES = {
    "aa": "ba ko ri mu te sa",
    "bb": "sch ü ter ein lich ko",
    "cc": "жи ра но ва ли ко",
}


def generate_language_text(lang, seed, count):
    return " ".join(words(seed, count, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_language_text(lang, seed, 100) + " ok")
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return table(
        spark, [*rows, (None, "unlabelled"), ("dd", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def tagger(labelled):
    return fit_tagger(labelled, sample_passages=120)


def test_posteriors_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 12))
    transitions = 2 * rng.normal(size=(3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise([0, 7, 8, 12]):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = emissions[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(
            paths, np.exp(scores) / np.exp(scores).sum(), strict=True
        ):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = ChainPosterior(
        emissions, transitions, np.isin(np.arange(12), [0, 7, 8])
    )
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.expected_transitions(), transition_counts)


def test_evidence_propagates_along_long_chain_with_strong_self_transitions():
    emissions = np.zeros((2, 900))
    emissions[0, 450] = np.log(3)
    posterior = ChainPosterior(emissions, 40 * np.eye(2), np.arange(900) == 0)
    np.testing.assert_allclose(posterior.marginals()[0], 0.75)


def test_locates_code_switches_and_tags_shared_words_from_context(spark, tagger):
    langs = ["cc", "aa", "bb", "aa"]
    segments = [
        f"{generate_language_text(lang, 90, 8)} ok {generate_language_text(lang, 91, 8)}"
        for lang in langs
    ]
    text = "🙂 " + ", ".join(segments).upper()
    (row,) = identify_languages(documents(spark, [text]), tagger).collect()
    assert [span.lang for span in row.spans] == langs
    assert [text[span.start : span.end].lower() for span in row.spans] == segments
    assert (row.lang, row.share) == ("aa", pytest.approx(0.5, abs=0.02))
    assert (tagger.transitions.argmax(axis=1) == range(3)).all()


def test_prediction_uses_full_text_not_just_prefix(spark, tagger):
    text = f"{generate_language_text('aa', 5, 3000)} {generate_language_text('bb', 6, 9000)}"
    assert identify_languages(documents(spark, [text]), tagger).first().lang == "bb"


def test_fit_is_invariant_to_partitioning_and_duplicates(labelled, tagger):
    refitted = fit_tagger(labelled.union(labelled).repartition(5), sample_passages=120)
    assert refitted.languages == tagger.languages == list(SYLLABLES)
    np.testing.assert_array_equal(refitted.weights, tagger.weights)


def test_edge_case_rows(odd_docs):
    result = identify_languages(odd_docs, fit_tagger(odd_docs, sample_passages=50))
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (i, "xx", 1.0) if has_letters else (i, "und", 0.0)
        for i, has_letters in letter_flags
    ]
    assert collect_sorted_rows(result, "doc_id", "lang", "share") == sort_rows(expected)


def test_texts_without_letters_and_empty_tables(spark, no_docs, tagger):
    non_alpha_docs = documents(spark, [None, "12 \N{COMBINING ACUTE ACCENT}"])
    assert [
        row.lang for row in identify_languages(non_alpha_docs, tagger).collect()
    ] == ["und"] * 2
    assert identify_languages(no_docs, tagger).collect() == []
    untrained_result = identify_languages(
        documents(spark, ["word"]), fit_tagger(no_docs)
    )
    assert collect_sorted_rows(untrained_result, "doc_id", "lang", "share") == [
        (0, "und", 0.0)
    ]


def test_held_out_accuracy(spark, medium_dir):
    result = reports.language_id(spark, medium_dir).drop("spans").toArrow()
    rows = result.join(
        query_duckdb(medium_dir, "SELECT doc_id, lang FROM documents"), "doc_id"
    ).to_pandas()
    assert len(rows) == len(result) and rows.score.between(0, 1).all()
    assert 0.2 < rows.held_out.mean() < 0.3
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.98

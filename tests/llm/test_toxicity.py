"""Tests for toxicity detection: fuzzy matching, context weighting and training.

The insults and misspellings are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwise.llm import reports
from clipwise.llm.toxicity import automaton
from clipwise.llm.toxicity.automaton import NO_TERM, FuzzyLexicon, max_edit_distance
from clipwise.llm.toxicity.model import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from clipwise.llm.toxicity.training import fit_toxicity
from tests.comparing import query_duckdb
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def edit_distance(source, target):
    rows = [list(range(len(target) + 1))]
    for i, source_char in enumerate(source, 1):
        prev_row, row = rows[-1], [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
            if (
                i > 1
                and j
                and (source[i - 2], source_char) == (target_char, target[j - 1])
            ):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=8, unique=True),
    st.lists(
        st.tuples(st.integers(0, 11), st.integers(0, 2), st.text("abéx", max_size=2))
    ),
)
@settings(deadline=None)
def test_automaton_finds_nearest_term(terms, mutations):
    queries = [
        t[:pos] + inserted + t[pos + n_deleted :] or "x"
        for t in terms
        for pos, n_deleted, inserted in mutations
    ]
    queries += [
        t[:pos] + t[pos : pos + 2][::-1] + t[pos + 2 :]
        for t in terms
        for pos in range(len(t))
    ]
    expected = []
    for word in queries:
        candidates = [
            (edit_distance(word, t), i) for i, t in enumerate(terms) if t[0] == word[0]
        ]
        matches = [
            (edits, i)
            for edits, i in candidates
            if edits <= max_edit_distance(terms[i])
        ]
        expected.append(min(matches, default=(0, NO_TERM)))
    term_ids, edits = FuzzyLexicon(terms).match(pa.array(queries, pa.string()))
    assert list(zip(edits, term_ids, strict=True)) == expected


def test_state_cache_eviction_does_not_change_matches(monkeypatch):
    monkeypatch.setattr(automaton, "_MAX_STATES", 3)
    lexicon = FuzzyLexicon(["grumbler", "grouch"])
    queries = pa.array(["groucj", "grumbbler", "green"])
    assert [lexicon.match(queries)[0].tolist() for _ in range(2)] == [
        [1, 0, NO_TERM]
    ] * 2


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("you stuupid, w0rthlss MOR0N!!!", True),
        ("You st*pid l0ser", True),
        ("you stpuid idoit", True),
        ('A stray " mark does not excuse you, pathetic idiot', True),
        ("Don't be an idiot, you moron, it's stupid", True),
        ('The note read "you stupid idiot" and was thrown away.', False),
        ("Le mot « idiot » est ancien.", False),
        ("> you stupid idiot\nPlease keep it civil.", False),
        ("Somebody called the referee an idiot, and was sent off.", False),
        ("A lower price for the whole batch, and an idiom for it.", False),
        ("Order 10107 is on its way to you.", False),
        (f"{generate_text(1, 2000)} a stupid mistake", False),
    ],
)
def test_distinguishes_abuse_from_quotations_and_benign_words(text, toxic):
    score = ToxicityModel.of_terms().assess(pa.array(['they said "', text, '" you']))[
        1
    ]["score"]
    assert (score.as_py() >= TOXICITY_THRESHOLD) == toxic


def test_match_offsets_locate_original_word():
    text = "Ééé 🙂 you 1diott"
    (match,) = ToxicityModel.of_terms().assess(pa.array([text]))[0]["matches"].as_py()
    assert text[match["start"] : match["end"]] == "1diott"
    assert (match["term"], match["edits"], match["context"]) == ("idiot", 1, 1.5)


def test_learns_terms_from_labels_without_overfitting_to_near_duplicates(spark):
    def generate_text_with_term(seed, term="gnarzle"):
        return f" {term} ".join(
            generate_text(10 * seed + part, 25) for part in range(3)
        )

    near_duplicates = [
        replace_random_words([*words(7, 80), "gnarzle"], seed, 1) for seed in range(20)
    ]
    toxic_texts = [
        generate_text_with_term(seed) for seed in range(100, 115)
    ] + near_duplicates
    texts = toxic_texts + [
        generate_text_with_term(seed, term="friend") for seed in range(100, 200)
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    model = fit_toxicity(
        documents(spark, texts), table(spark, labels, LABEL_SCHEMA), known_terms=[]
    )
    assert model.lexicon.terms == ["gnarzle"]
    unseen_texts = [
        generate_text_with_term(500),
        "gnarzzle, gnarzl, gn4rzle, gnarsle",
        generate_text(7, 80),
        generate_text(502, 80),
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, unseen_texts), model), "doc_id"
    ) == [(2,), (3,)]


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (4, 0),
        (4, 0),
        (5, 0),
        (5, 1),
        (6, 0),
        (8, 1),
        (99, 1),
    ]
    model = fit_toxicity(odd_docs, table(spark, labels, LABEL_SCHEMA))
    actual = collect_sorted_rows(
        score_toxicity(odd_docs, model), "doc_id", "matches", "score"
    )
    assert [row[:2] for row in actual] == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    (score,) = {row[2] for row in actual}
    assert 0 < score < 0.1


def test_empty_training_data_falls_back_to_known_terms(spark, no_docs):
    model = fit_toxicity(no_docs, table(spark, [], LABEL_SCHEMA))
    np.testing.assert_allclose(model.trust, ToxicityModel.of_terms().trust)
    np.testing.assert_allclose(model.weights, ToxicityModel.of_terms().weights)
    assert score_toxicity(no_docs, model).collect() == []


def test_held_out_precision_and_recall(spark, medium_dir):
    result = reports.toxicity_scores(spark, medium_dir).drop("terms").toArrow()
    rows = result.join(
        query_duckdb(medium_dir, "FROM labels"), "doc_id", join_type="inner"
    ).to_pandas()
    rows = rows[rows.held_out]
    assert rows.toxic[rows.predicted == 1].mean() >= 0.9
    assert rows.predicted[rows.toxic == 1].mean() >= 0.7

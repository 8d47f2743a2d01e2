"""Train a toxicity lexicon and its match weights from labelled documents.

A word's *support* for a label is the minimum of its document count, its number of distinct
preceding words and its number of distinct following words. This prevents near-duplicates or a
single repetitive document from making a word look toxic.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import doc_id, text_or_empty
from clipwise.llm.supervision import (
    bounded_sample,
    fit_logistic_regression,
    clean_labels,
)
from clipwise.llm.text.arrays import factorize, from_list_array
from clipwise.llm.text.blocks import map_blocks
from clipwise.llm.text.words import Words
from clipwise.llm.toxicity.matches import find_matches, tokenize_masked_words
from clipwise.llm.toxicity.model import ToxicityModel
from clipwise.llm.toxicity.word_lists import INSULTS
from clipwise.sources.scratch import scratch_table

SAMPLE_ROWS = 20_000
MAX_TERMS = 5_000

_MIN_TOXIC_COUNT = 3
_MIN_TOXIC_SHARE = 0.75
_MAX_TERM_LETTERS = 40
_SIDES = ("before", "after")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = INSULTS,
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on a hash-based sample of at most ``sample_rows`` labelled documents.

    A ``label`` of 1 means toxic. The lexicon extends ``known_terms`` with up to ``max_terms`` words
    associated with toxic documents. The confidence of each term and its misspellings is estimated
    from the labels, and a logistic regression is fitted on the resulting features. Null and
    conflicting labels are ignored. If no labels remain, the model falls back to the known terms.
    """
    sampled_labels = F.broadcast(bounded_sample(clean_labels(labels), sample_rows))
    labelled_docs = (
        docs.select(doc_id(), text_or_empty())
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
    )
    with scratch_table(labelled_docs) as sample:
        new_terms = [
            term
            for term in _select_toxic_terms(sample, max_terms)
            if term not in known_terms
        ]
        model = ToxicityModel.of_terms([*known_terms, *new_terms])
        lexicon = docs.sparkSession.sparkContext.broadcast(model.lexicon)
        prior = model.trust.copy()
        prior[len(known_terms) :] /= 4
        model = replace(model, trust=_estimate_term_confidence(sample, lexicon, prior))
        return replace(model, weights=_fit_weights(sample, lexicon, model))


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return words that occur mostly in toxic documents, ordered by descending toxic support."""
    schema = "word string, label int, documents long, before long, after long"
    cardinalities = [
        F.round(-64 * F.log1p(-F.bit_count(F.bit_or(side)) / 64.5)) for side in _SIDES
    ]
    toxic_support = F.col("toxic")
    support = F.col("uses")
    candidates = (
        map_blocks(sample, _compute_word_statistics, schema)
        .filter(F.length("word") <= _MAX_TERM_LETTERS)
        .groupBy("word", "label")
        .agg(F.least(F.sum("documents"), *cardinalities).alias("uses"))
        .groupBy("word")
        .agg(
            F.sum(support * F.col("label")).alias("toxic"), F.sum(support).alias("uses")
        )
        .filter(
            (toxic_support >= _MIN_TOXIC_COUNT)
            & (toxic_support > _MIN_TOXIC_SHARE * support)
        )
    )
    return [
        row.word
        for row in candidates.orderBy(toxic_support.desc(), "word")
        .limit(max_terms)
        .collect()
    ]


def _compute_word_statistics(block: pa.RecordBatch) -> dict:
    """Compute document counts and 64-bit linear-counting neighbour sketches per word and label."""
    words = tokenize_masked_words(block["text"])
    labels = block["label"].to_numpy()[words.owners]
    codes, first_idx = factorize(words.hashes + labels.astype(np.uint64))
    _, first_idx_per_doc = factorize(codes * len(block) + words.owners)
    columns = {
        "word": words.strings(first_idx),
        "label": labels[first_idx],
        "documents": np.bincount(codes[first_idx_per_doc]),
    }
    for side, hashes in _get_neighbour_hashes(words).items():
        columns[side] = np.zeros(len(first_idx), np.int64)
        np.bitwise_or.at(columns[side], codes, 1 << (hashes & 63))
    return columns


def _get_neighbour_hashes(words: Words) -> dict[str, np.ndarray]:
    """Return the hashes of the words before and after each word.

    At a document boundary, the opposite neighbour replaces the missing one.
    """
    hashes = words.hashes.view(np.int64)
    is_doc_start = np.diff(words.owners, prepend=-1) > 0
    before = np.roll(hashes, 1)
    after = np.roll(hashes, -1)
    return {
        "before": np.where(is_doc_start, after, before),
        "after": np.where(np.roll(is_doc_start, -1), before, after),
    }


def _estimate_term_confidence(
    sample: DataFrame, lexicon: Broadcast, prior: np.ndarray
) -> np.ndarray:
    """Estimate confidence per term and edit distance from toxic versus clean support.

    The estimate is smoothed with ``prior``, which is weighted as two observations.
    """
    schema = "term int, edits int, label int, doc_id long, before long, after long"
    support_df = (
        map_blocks(sample, partial(_find_direct_matches, lexicon), schema)
        .groupBy("term", "edits", "label")
        .agg(F.least(*map(F.count_distinct, ["doc_id", *_SIDES])))
    )
    support = np.zeros((2, *prior.shape))
    for term, edits, label, count in support_df.collect():
        support[label, term, edits] = count
    clean, toxic = support
    return np.maximum(toxic - clean / 2 + 2 * prior, 0) / (toxic + clean + 2)


def _find_direct_matches(lexicon: Broadcast, block: pa.RecordBatch) -> dict:
    """Return lexicon matches outside quotations and reported speech."""
    words = tokenize_masked_words(block["text"])
    matches = find_matches(lexicon.value, words)
    word_idx, terms, edits, _ = (column[matches.contexts >= 1] for column in matches)
    return {
        "term": terms,
        "edits": edits,
        "label": block["label"].take(words.owners[word_idx]),
        "doc_id": block["doc_id"].take(words.owners[word_idx]),
    } | {
        side: hashes[word_idx] for side, hashes in _get_neighbour_hashes(words).items()
    }


def _fit_weights(
    sample: DataFrame, lexicon: Broadcast, model: ToxicityModel
) -> np.ndarray:
    def extract_features(block: pa.RecordBatch) -> dict:
        words = tokenize_masked_words(block["text"])
        evidence = model.evidence(words, find_matches(lexicon.value, words))
        return {
            "doc_id": block["doc_id"],
            "label": block["label"],
            "evidence": list(evidence),
        }

    features_df = map_blocks(
        sample, extract_features, "doc_id long, label int, evidence array<double>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = from_list_array(table["evidence"])[0].reshape(-1, len(model.weights))
    return fit_logistic_regression(features, table["label"].to_numpy(), model.weights)

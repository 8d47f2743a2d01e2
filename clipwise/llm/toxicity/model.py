"""Toxicity scoring for documents."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from clipwise.llm.documents import doc_id, text_or_empty
from clipwise.llm.supervision import sigmoid
from clipwise.llm.text.arrays import to_list_array
from clipwise.llm.text.blocks import make_text_udf
from clipwise.llm.text.words import Words
from clipwise.llm.toxicity.automaton import FuzzyLexicon
from clipwise.llm.toxicity.matches import Matches, find_matches, tokenize_masked_words
from clipwise.llm.toxicity.word_lists import INSULTS

TOXICITY_THRESHOLD = 0.7

# Priors used without labels: match confidence at edit distance 0, 1 and 2, and feature weights.
_PRIOR_CONFIDENCE = (0.95, 0.8, 0.6)
_PRIOR_WEIGHTS = (-5.5, 2.0, 6.0, 1.0, 0.0)
_MATCH_TYPE = "struct<term: string, start: int, end: int, edits: int, context: double>"


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A lexicon, match confidence by term and edit distance (``trust``), and feature weights."""

    lexicon: FuzzyLexicon
    trust: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_terms(cls, terms: Sequence[str] = INSULTS) -> "ToxicityModel":
        """Create an untrained model from lowercase terms, using the priors."""
        confidence = np.tile(_PRIOR_CONFIDENCE, (len(terms), 1))
        return cls(FuzzyLexicon(terms), confidence, np.array(_PRIOR_WEIGHTS))

    def evidence(self, words: Words, matches: Matches) -> np.ndarray:
        """Build the feature matrix, with one row per text.

        The columns are the intercept, the log total, density and maximum of the match scores, and
        the log total confidence of quoted or reported matches.
        """
        num_texts = len(words.texts)
        text_ids = words.owners[matches.places]
        confidence = self.trust[matches.terms, matches.edits]
        total_score = np.bincount(text_ids, confidence * matches.contexts, num_texts)
        cited_score = np.bincount(
            text_ids, confidence * (matches.contexts < 1), num_texts
        )
        density = total_score / (total_score + (np.diff(words.offsets) + 20) / 100)
        max_score = np.zeros(num_texts)
        np.maximum.at(max_score, text_ids, confidence * matches.contexts)
        return np.column_stack(
            [
                np.ones(num_texts),
                np.log1p(total_score),
                density,
                max_score,
                np.log1p(cited_score),
            ]
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and ``matches`` for each text."""
        words = tokenize_masked_words(texts)
        matches = find_matches(self.lexicon, words)
        byte_offsets = np.stack(
            [words.starts[matches.places], words.ends[matches.places]]
        )
        char_offsets = words.texts.character_positions(
            byte_offsets, words.owners[matches.places]
        )
        terms = pa.array(self.lexicon.terms, pa.string()).take(matches.terms)
        match_structs = pa.StructArray.from_arrays(
            [terms, *char_offsets.astype(np.int32), matches.edits, matches.contexts],
            ["term", "start", "end", "edits", "context"],
        )
        scores = sigmoid((self.evidence(words, matches) * self.weights).sum(axis=1))
        matches_per_text = to_list_array(
            match_structs, matches.places.searchsorted(words.offsets)
        )
        return pa.StructArray.from_arrays(
            [scores, matches_per_text], ["score", "matches"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``matches`` for every row, including duplicates.

    Each match has a ``term``, zero-based ``start`` and exclusive ``end`` character offsets, an edit
    distance (``edits``) and a ``context`` weight: below 1 if quoted or reported, above 1 if
    directed at the reader. Null and empty texts score the same as any text with no matches. No
    shuffle is required.
    """
    return docs.select(doc_id(), _predict_toxicity(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(_predict_toxicity(docs, model).score < threshold)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    result_type = f"struct<score: double, matches: array<{_MATCH_TYPE}>>"
    return make_text_udf(docs.sparkSession, model.assess, result_type)(text_or_empty())

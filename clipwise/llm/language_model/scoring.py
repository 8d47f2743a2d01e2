"""Compute document log probabilities under a language model."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, KEY_TYPE, select_keyed_texts
from clipwise.llm.language_model.maxent import tokenize
from clipwise.llm.language_model.training import SMOOTHING, LanguageModel
from clipwise.llm.text.arrays import factorize, offsets_to_parent_indices, to_list_array
from clipwise.llm.text.blocks import map_blocks
from clipwise.operators.skew import salted_join
from clipwise.sources.scratch import materialize

# Broadcast the counts of up to this many frequent tokens (8 MB at most); the rest use a join.
BROADCAST_TOKENS = 500_000

_PARTIAL_SCORES_SCHEMA = (
    f"{KEY} {KEY_TYPE}, n_tokens long, known long, count_gain double, context_gain double, "
    "rare array<struct<token: long, uses: int>>"
)


def score_texts(
    docs: DataFrame, model: LanguageModel, broadcast_tokens: int = BROADCAST_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the text, including its end token. ``base_score`` uses
    only the smoothed unigram counts, and ``n_known`` counts the tokens seen in training. A null or
    empty text is scored as a single end token, and duplicate rows are preserved. A model trained
    on no data scores every text 0. ``broadcast_tokens`` affects shuffle size but not the result.
    """
    tokens, counts = model.counts.commonest(broadcast_tokens)
    gains = np.append(np.log10(1 + counts / SMOOTHING), 0)
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.context, pd.Index(tokens), gains)
    )
    partial_scores = materialize(
        map_blocks(
            select_keyed_texts(docs),
            partial(_score_block, shared),
            _PARTIAL_SCORES_SCHEMA,
        )
    )

    term_freq = F.col("uses")
    rare_scores = (
        partial_scores.select(KEY, F.inline("rare"))
        .join(model.counts.table, "token")
        .groupBy(KEY)
        .agg(
            F.sum(term_freq).alias("rare_known"),
            F.sum(term_freq * F.log10(1 + F.col("count") / SMOOTHING)).alias(
                "rare_gain"
            ),
        )
    )
    n_copies = F.col("count")
    oov_log_prob = math.log10(SMOOTHING / model.counts.smoothed_total)
    base = (
        F.col("n_tokens") * oov_log_prob
        + F.col("count_gain")
        + F.col("rare_gain") / n_copies
    )
    doc_totals = partial_scores.groupBy(KEY).count().join(rare_scores, KEY, "left")
    return (
        salted_join(partial_scores.drop("rare"), doc_totals, [KEY], "inner")
        .fillna(0, ["rare_known", "rare_gain"])
        .select(
            F.col(KEY).doc_id.alias("doc_id"),
            "n_tokens",
            (F.col("known") + F.col("rare_known") / n_copies)
            .cast("long")
            .alias("n_known"),
            base.alias("base_score"),
            (base + F.col("context_gain")).alias("score"),
        )
    )


def _score_block(shared: Broadcast, block: pa.RecordBatch) -> dict:
    """Compute map-side partial scores and collect each text's rare tokens for the join.

    Scores are log10 gains over a baseline that treats every token as out of vocabulary.
    """
    context_model, frequent_tokens, gains = shared.value
    tokens = tokenize(block["text"])
    vocab_idx = frequent_tokens.get_indexer(tokens.ids)
    starts = tokens.offsets[:-1]
    rare_idx = np.flatnonzero(vocab_idx < 0)
    token_doc_keys = (
        factorize(tokens.ids[rare_idx])[0] * len(block)
        + offsets_to_parent_indices(tokens.offsets)[rare_idx]
    )
    codes, first_idx = factorize(token_doc_keys)
    rare_counts = pa.StructArray.from_arrays(
        [tokens.ids[rare_idx[first_idx]], np.bincount(codes).astype(np.int32)],
        ["token", "uses"],
    )
    return {
        KEY: block[KEY],
        "n_tokens": np.diff(tokens.offsets),
        "known": np.add.reduceat(vocab_idx >= 0, starts, dtype=np.int64),
        "count_gain": np.add.reduceat(gains[vocab_idx], starts),
        "context_gain": np.add.reduceat(context_model.context_gains(tokens), starts),
        "rare": to_list_array(
            rare_counts, rare_idx[first_idx].searchsorted(tokens.offsets)
        ),
    }

"""Spark jobs that count tokens and train a language model on a full corpus."""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import text_or_empty
from clipwise.llm.language_model.maxent import (
    CLASS_SIZE,
    TEMPLATES,
    MaxEntModel,
    WordClasses,
    tokenize,
)
from clipwise.llm.text.arrays import factorize
from clipwise.llm.text.blocks import iter_blocks, map_blocks
from clipwise.sources.scratch import materialize

# Additive smoothing pseudocount, applied to every word and to one out-of-vocabulary word.
SMOOTHING = 0.1
VOCABULARY = 65_535
TABLE_BITS = 15
ROUNDS = 4

_TOKENS_PER_TASK = 100_000_000
# Sum probabilities as fixed-point integers so the result is independent of summation order.
_FIXED_POINT_SCALE = 1 << 14
_LEARNING_RATE = 0.6
_MEMORY = 0.5
_DAMPING = 3.0
_MAX_WEIGHT = 8.0


@dataclass(frozen=True, eq=False)
class TokenCounts:
    """A materialized ``table`` of ``token`` and ``count``, with total and distinct token counts."""

    table: DataFrame
    total: int
    distinct: int

    @property
    def smoothed_total(self) -> float:
        """The normalizing constant for smoothed counts."""
        return self.total + SMOOTHING * (self.distinct + 1)

    def commonest(self, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``limit`` of the most frequent tokens and their counts.

        The minimum count filter drops singletons and bounds the size of the sort.
        """
        frequent = self.table.filter(
            F.col("count") >= max(2, self.total / (64 * limit))
        )
        top_tokens = frequent.orderBy(F.desc("count"), "token").limit(limit).toArrow()
        return top_tokens["token"].to_numpy(), top_tokens["count"].to_numpy()


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Unigram counts and a maximum-entropy model that adjusts their probabilities for context."""

    counts: TokenCounts
    context: MaxEntModel


def count_tokens(docs: DataFrame) -> TokenCounts:
    """Count token occurrences across all texts. Tokens are identified by a 64-bit hash."""

    def count_block(block: pa.RecordBatch) -> dict:
        ids = tokenize(block["text"]).ids
        codes, first_idx = factorize(ids)
        return {"token": ids[first_idx], "count": np.bincount(codes)}

    partial_counts = map_blocks(
        docs.select(text_or_empty()), count_block, "token long, count long"
    )
    table = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = table.agg(F.sum("count"), F.count("*")).first()
    return TokenCounts(table, total or 0, distinct)


def fit_language_model(
    docs: DataFrame,
    vocabulary: int = VOCABULARY,
    table_bits: int = TABLE_BITS,
    rounds: int = ROUNDS,
) -> LanguageModel:
    """Train on all of ``docs``, including duplicate rows. A null text counts as one end token.

    The ``vocabulary`` most frequent words are predicted individually. The rest share one class,
    within which probabilities follow unigram counts. Each template has ``2 ** table_bits`` rows of
    weights.

    Texts are split by hash into ``rounds`` mini-batches. In each round, tasks sum the gradient
    without shuffling the texts, and the weights get one curvature-scaled update. The sums are
    integers, so the model is unaffected by input partitioning or executor loss.
    """
    counts = count_tokens(docs)
    sc = docs.sparkSession.sparkContext
    words, word_counts = counts.commonest(vocabulary)
    rare_count = (
        counts.total
        - word_counts.sum()
        + SMOOTHING * (counts.distinct + 1 - len(words))
    )
    classes = WordClasses(
        words, np.append(word_counts + SMOOTHING, rare_count) / counts.smoothed_total
    )

    n_partitions = max(
        sc.defaultParallelism, math.ceil(counts.total / _TOKENS_PER_TASK)
    )
    texts = docs.select(text_or_empty())
    bucket = F.pmod(F.xxhash64("text"), F.lit(rounds))
    weights, curvature = np.zeros(
        (2, len(TEMPLATES), 1 << table_bits, CLASS_SIZE), np.float32
    )
    for round_idx in range(rounds):
        model = sc.broadcast(MaxEntModel(classes, weights))
        minibatch = texts.filter(bucket == round_idx).coalesce(n_partitions)
        for template, member, observed, expected in _compute_feature_counts(
            minibatch, model
        ):
            index = np.s_[template, :, member]
            curvature[index] = _MEMORY * curvature[index] + (observed + expected) / 2
            weights[index] += (
                _LEARNING_RATE * (observed - expected) / (curvature[index] + _DAMPING)
            )
        weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
        model.destroy()
    return LanguageModel(counts, MaxEntModel(classes, weights))


def _compute_feature_counts(texts: DataFrame, model: Broadcast) -> Iterator[tuple]:
    """Yield observed and expected feature counts for each template and class member."""
    schema = "template long, member long, sums binary"
    totals = (
        texts.mapInArrow(partial(_sum_partition, model), schema)
        .groupBy("template", "member")
        .applyInArrow(_sum_partials, schema)
    )
    for template, member, sums in totals.collect():
        observed, expected = _unpack(sums).reshape(2, -1)
        yield template, member, observed, expected / _FIXED_POINT_SCALE


def _sum_partition(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table_rows = model.value.table_rows
    observed, expected = np.zeros((2, len(TEMPLATES), CLASS_SIZE, table_rows), np.int64)
    for block in iter_blocks(batches):
        for _, targets, rows, probs in model.value.choices(tokenize(block["text"])):
            for counts, template_rows in zip(observed, rows, strict=True):
                np.add.at(counts.ravel(), targets * table_rows + template_rows, 1)
            for member, member_probs in enumerate(probs):
                scaled_probs = (member_probs * _FIXED_POINT_SCALE + 0.5).astype(
                    np.int64
                )
                for sums, template_rows in zip(expected[:, member], rows, strict=True):
                    np.add.at(sums, template_rows, scaled_probs)
    if observed.any():
        for template, member in np.ndindex(observed.shape[:2]):
            sums = _pack(
                np.append(observed[template, member], expected[template, member])
            )
            yield pa.record_batch(
                {"template": [template], "member": [member], "sums": [sums]}
            )


def _sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial sums for one weight column, holding one batch in memory at a time."""
    total = 0
    for batch in batches:
        total += sum(map(_unpack, batch["sums"].to_pylist()))
    yield batch[:1].drop_columns("sums").append_column("sums", pa.array([_pack(total)]))


def _pack(sums: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, exploiting their mostly zero high-order bytes."""
    return zlib.compress(sums.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.ravel().view(np.int64)

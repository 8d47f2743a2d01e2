"""Assign shingle sets to neighbourhoods so that any two similar sets share at least one.

A single R-tree over the corpus would not fit in a task and, in hundreds of dimensions, would prune
little above its leaves. Sets are therefore grouped first by prefix filtering (Chaudhuri et al.
2006): with shingles ordered from rare to common, similar sets share a shingle in their prefixes.
Each prefix shingle's *anchor*, the first text that contains it, is used as a blocking key, and the
sets with the same anchor form a *neighbourhood*.

Shingle frequencies are counted over all texts. Shingles are shuffled as packed lists, one per text
shard and shingle bucket, and each is sent once per shard regardless of how many texts contain it.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, KEY_TYPE
from clipwise.llm.text.arrays import (
    factorize,
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from clipwise.llm.text.blocks import block_slices, prepare_workers
from clipwise.llm.text.shingles import ShingleSets, build_shingle_sets
from clipwise.llm.text.words import tokenize_whitespace
from clipwise.session import get_num_slices

SHARD_BYTES = 6 << 20

_SHARD_COUNTS_SCHEMA = (
    "bucket long, shard long, codes array<int>, counts array<int>, holders array<int>"
)
_GLOBAL_COUNTS_SCHEMA = "shard long, bucket long, codes array<int>, counts array<float>, anchors array<long>"
_SETS_SCHEMA = (
    f"digest binary, {KEY} {KEY_TYPE}, copies long, "
    "n_shingles long, shared array<long>, anchors array<long>"
)


def build_anchored_sets(
    texts: DataFrame,
    digests: DataFrame,
    percent: int,
    shingle_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Return the ``digest``, smallest key, ``copies`` and ``n_shingles`` of each distinct text.

    Near-duplicate candidates also get their ``anchors`` and the shingles ``shared`` with any other
    text. ``digests`` is ``texts`` with the text replaced by its length in ``bytes``.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    groups = digests.groupBy("digest", "bytes").agg(
        F.min(KEY).alias("leader"), F.count("*").alias("copies")
    )
    total_bytes = groups.agg(F.sum(F.col("bytes") + 64)).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    distinct_texts = _deduplicate_texts(texts, groups, num_shards)
    global_counts = (
        distinct_texts.groupBy("shard")
        .applyInArrow(
            lambda shard: _count_shard_shingles(shard, shingle_words, num_shards),
            _SHARD_COUNTS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _GLOBAL_COUNTS_SCHEMA)
    )
    assign_anchors = partial(
        _assign_shard_anchors,
        percent=percent,
        shingle_words=shingle_words,
        buckets=num_shards,
    )
    cogrouped = distinct_texts.groupBy("shard").cogroup(global_counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, counts: assign_anchors(shard, counts), _SETS_SCHEMA
    )


def _deduplicate_texts(
    texts: DataFrame, groups: DataFrame, num_shards: int
) -> DataFrame:
    """Deduplicate and shard texts, pre-filtering the largest duplicate groups before the shuffle."""
    spark = texts.sparkSession
    num_partitions = max(
        num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    largest_groups = groups.orderBy(F.desc("copies"), "digest").limit(
        get_num_slices(spark)
    )
    return (
        texts.join(F.broadcast(largest_groups), "digest", "left")
        .where(F.coalesce("leader", KEY) == F.col(KEY))
        .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(num_shards)))
        .repartition(num_partitions, "shard")
        .groupBy("shard", "digest")
        .agg(
            F.min(KEY).alias(KEY),
            F.coalesce(F.max("copies"), F.count("*")).alias("copies"),
            F.first("text").alias("text"),
        )
    )


def _build_shard_shingle_sets(shard: pa.Table, shingle_words: int) -> ShingleSets:
    texts = shard["text"].combine_chunks()
    parts = [
        build_shingle_sets(tokenize_whitespace(texts[block]), shingle_words)
        for block in block_slices(texts)
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return ShingleSets(
        np.concatenate([part.hashes for part in parts]), lengths_to_offsets(sizes)
    )


def _compute_shingle_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Return the keys for counting shingles: a bucket in the high 32 bits, a code in the low 32.

    A key collision overestimates shingle frequency but never causes a pair to be missed.
    """
    return ((hashes >> 32) * buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _count_shard_shingles(
    shard: pa.Table, shingle_words: int, buckets: int
) -> pa.Table:
    """Return a shard's shingles by bucket, with each one's document frequency and first text."""
    sets = _build_shard_shingle_sets(shard.sort_by("digest"), shingle_words)
    shingle_keys = _compute_shingle_keys(sets.hashes, buckets)
    shingle_ids, first_indices = factorize(shingle_keys)
    bucket = (shingle_keys[first_indices] >> 32).astype(np.min_scalar_type(buckets))
    order = bucket.argsort(kind="stable")
    unique_buckets, bucket_sizes = np.unique(bucket, return_counts=True)
    list_columns = {
        "codes": shingle_keys[first_indices],
        "counts": np.bincount(shingle_ids),
        "holders": offsets_to_parent_indices(sets.offsets)[first_indices],
    }
    offsets = lengths_to_offsets(bucket_sizes)
    return pa.table(
        {
            "bucket": unique_buckets.astype(np.int64),
            "shard": pa.repeat(shard["shard"][0], len(unique_buckets)),
        }
        | {
            name: to_list_array(values[order].astype(np.int32), offsets)
            for name, values in list_columns.items()
        }
    )


def _aggregate_bucket_counts(tallies: pa.Table) -> pa.Table:
    """Return each shard's shingles that occur in multiple texts, with global counts and anchors."""
    codes, offsets = from_list_array(tallies["codes"])
    shingle_ids, first_indices = factorize(codes)
    shard_ids = np.repeat(tallies["shard"].to_numpy(), np.diff(offsets))
    anchors = np.full(len(first_indices), np.iinfo(np.int64).max)
    np.minimum.at(
        anchors, shingle_ids, shard_ids << 32 | from_list_array(tallies["holders"])[0]
    )
    counts = np.bincount(shingle_ids, from_list_array(tallies["counts"])[0]).astype(
        np.float32
    )[shingle_ids]
    shared_indices = np.flatnonzero(counts > 1)
    list_columns = {
        "codes": codes[shared_indices],
        "counts": counts[shared_indices],
        "anchors": anchors[shingle_ids[shared_indices]],
    }
    return pa.table(
        {"shard": tallies["shard"], "bucket": tallies["bucket"]}
        | {
            name: to_list_array(values, shared_indices.searchsorted(offsets))
            for name, values in list_columns.items()
        }
    )


def _assign_shard_anchors(
    shard: pa.Table, answers: pa.Table, percent: int, shingle_words: int, buckets: int
) -> pa.Table:
    """Assign each text the anchors of its rarest shingles, or none if all are unique to it."""
    shard = shard.sort_by("digest")
    sets = _build_shard_shingle_sets(shard, shingle_words)
    codes, offsets = from_list_array(answers["codes"])
    shingle_keys = np.repeat(
        answers["bucket"].to_numpy(), np.diff(offsets)
    ) << 32 | codes.view(np.uint32)
    counts = from_list_array(answers["counts"])[0]
    anchors = from_list_array(answers["anchors"])[0]
    lookup_indices = pd.Index(shingle_keys).get_indexer(
        _compute_shingle_keys(sets.hashes, buckets)
    )
    shared_indices = np.flatnonzero(lookup_indices >= 0)
    shared_offsets = shared_indices.searchsorted(sets.offsets)
    min_overlap = np.maximum((percent * sets.sizes + 99) // 100, 1)
    prefix_lengths = np.diff(shared_offsets) - min_overlap + 1

    shingles_by_text = [[]] * len(shard)
    anchors_by_text = [[]] * len(shard)
    for row in np.flatnonzero(prefix_lengths > 0):
        hash_indices = shared_indices[shared_offsets[row] : shared_offsets[row + 1]]
        key_indices = lookup_indices[hash_indices]
        prefix_indices = key_indices[
            np.lexsort([shingle_keys[key_indices], counts[key_indices]])[
                : prefix_lengths[row]
            ]
        ]
        shingles_by_text[row] = sets.hashes[hash_indices].view(np.int64)
        anchors_by_text[row] = np.unique(anchors[prefix_indices])
    return (
        shard.select(["digest", KEY, "copies"])
        .append_column("n_shingles", pa.array(sets.sizes))
        .append_column("shared", pa.array(shingles_by_text, pa.list_(pa.int64())))
        .append_column("anchors", pa.array(anchors_by_text, pa.list_(pa.int64())))
    )

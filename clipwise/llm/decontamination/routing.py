"""Contamination search for a benchmark that is too large to broadcast.

Items are hash-partitioned into shards (the ``share`` column) that each fit in one index. A join on
MinHash values routes each document only to the shards it has a value in common with. Each shard's
documents are split into *slices* of bounded size to handle skew, so an item quoted by a third of
the corpus is searched by many tasks. Document-item pairs are only formed inside those tasks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.decontamination.index import (
    MATCHES_SCHEMA,
    ContainmentConfig,
    ItemIndex,
    compute_max_bin_widths,
    compute_min_bin_widths,
    get_signature_indices,
    assign_size_partitions,
)
from clipwise.llm.documents import KEY, KEY_TYPE
from clipwise.llm.text.arrays import offsets_to_parent_indices
from clipwise.llm.text.blocks import ddl_to_arrow_schema, iter_blocks, map_blocks
from clipwise.llm.text.sieve import (
    BLOOM_MASKS_SCHEMA,
    build_bloom_filter,
    compute_bloom_masks,
    might_contain,
)
from clipwise.operators.skew import SALT_SOURCE_COLUMN, salted_join, with_salt_source
from clipwise.session import get_num_slices
from clipwise.sources.scratch import materialize, release, scratch_table

# 32 MB, which gives a false positive rate of about 1% at 20 million item shingles.
_BLOOM_CELLS = 1 << 22
_ROW_BYTES = 64


def find_sharded_matches(
    texts: DataFrame,
    items: DataFrame,
    rule: ContainmentConfig,
    num_shards: int,
    slice_bytes: int,
) -> DataFrame:
    """Return the same matches in the keyed ``texts`` as a single index of all ``items`` would."""
    spark = texts.sparkSession
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    search = partial(_search_slice, rule, ddl_to_arrow_schema(MATCHES_SCHEMA))
    num_slices = F.ceil(F.sum(F.octet_length("text") + _ROW_BYTES) / slice_bytes).alias(
        "slices"
    )
    sharded_items = materialize(items.withColumn("share", shard_id))
    routes = _build_routing_table(texts, sharded_items, rule)
    routed_docs = materialize(salted_join(texts, routes, [KEY], "inner"))
    sharded_docs = (
        with_salt_source(routed_docs)
        .withColumn("share", F.explode("shares"))
        .drop("shares")
    )
    slice_counts = materialize(sharded_docs.groupBy("share").agg(num_slices))
    sliced_docs = salted_join(sharded_docs, slice_counts, ["share"], "inner").select(
        "share", F.pmod(SALT_SOURCE_COLUMN, "slices").alias("slice"), KEY, "text"
    )
    replicated_items = (
        sharded_items.join(slice_counts, "share")
        .repartition(get_num_slices(spark), "item_id", "text")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .drop("slices")
    )
    cogrouped = sliced_docs.groupBy("share", "slice").cogroup(
        replicated_items.groupBy("share", "slice")
    )
    matches = materialize(
        cogrouped.applyInArrow(
            lambda docs, shard_items: search(docs, shard_items), MATCHES_SCHEMA
        )
    )
    release(sharded_items, routes, routed_docs, slice_counts)
    return matches


def _build_routing_table(
    texts: DataFrame, sharded_items: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Materialize a mapping from each key to the shards that contain any of its signature hashes."""
    schema = f"value long, share long, partition int, {BLOOM_MASKS_SCHEMA}"
    with scratch_table(
        map_blocks(sharded_items, partial(_extract_item_hashes, rule), schema)
    ) as item_hashes:
        size_partitions = (
            item_hashes.select("partition").distinct().toArrow()["partition"].to_numpy()
        )
        bloom_filter = texts.sparkSession.sparkContext.broadcast(
            build_bloom_filter(item_hashes, _BLOOM_CELLS)
        )
        filter_hashes = partial(
            _filter_signature_hashes,
            rule,
            compute_min_bin_widths(rule.threshold, size_partitions),
            bloom_filter,
        )
        shards_by_hash = item_hashes.groupBy("value").agg(
            F.collect_set("share").alias("shares")
        )
        with scratch_table(
            map_blocks(texts, filter_hashes, f"{KEY} {KEY_TYPE}, value long")
        ) as signatures:
            return materialize(
                salted_join(signatures, shards_by_hash, ["value"], "inner")
                .select(KEY, F.explode("shares").alias("share"))
                .groupBy(KEY)
                .agg(F.collect_set("share").alias("shares"))
            )


def _extract_item_hashes(rule: ContainmentConfig, block: pa.RecordBatch) -> dict:
    sets = rule.sets(block["text"])
    row_indices = offsets_to_parent_indices(sets.offsets)
    return compute_bloom_masks(sets.hashes, _BLOOM_CELLS) | {
        "value": sets.hashes.view(np.int64),
        "share": block["share"].take(row_indices),
        "partition": assign_size_partitions(sets.sizes)[row_indices],
    }


def _filter_signature_hashes(
    rule: ContainmentConfig,
    narrowest: np.ndarray,
    sieve: Broadcast,
    block: pa.RecordBatch,
) -> dict:
    sets = rule.sets(block["text"])
    hash_indices = get_signature_indices(sets, compute_max_bin_widths(sets), narrowest)
    hash_indices = hash_indices[might_contain(sieve.value, sets.hashes[hash_indices])]
    row_indices = sets.offsets.searchsorted(hash_indices, "right") - 1
    return {
        KEY: block[KEY].take(row_indices),
        "value": sets.hashes[hash_indices].view(np.int64),
    }


def _search_slice(
    rule: ContainmentConfig, schema: pa.Schema, texts: pa.Table, items: pa.Table
) -> pa.Table:
    matches = map(ItemIndex(items, rule).matches, iter_blocks(texts.to_batches()))
    return pa.Table.from_batches(
        [pa.RecordBatch.from_pydict(columns, schema) for columns in matches], schema
    )

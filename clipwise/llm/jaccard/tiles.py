"""Find similar pairs within neighbourhoods, in tiles of bounded size.

A large neighbourhood is hash-partitioned into *slabs*, and each pair of slabs is a *tile* searched
with two R-trees. A tile emits one row per linked text rather than per pair, so a near-duplicate
cluster is spread over tasks and a tile's output does not grow with its number of links.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, KEY_TYPE
from clipwise.llm.jaccard.count_tree import (
    CountTree,
    build_count_vectors,
    is_similar,
    sum_pairwise,
    find_candidate_pairs,
    tree_height,
)
from clipwise.llm.text.arrays import from_list_array, offsets_to_parent_indices
from clipwise.operators.skew import salted_join

SLAB_TEXTS = 512
SLAB_SHINGLES = 250_000


def link_similar_texts(sets: DataFrame, percent: int, slab_texts: int) -> DataFrame:
    """Return each linked text's key, document ``links`` count and component ``root`` per tile."""
    memberships = sets.select(KEY, "n_shingles", F.explode("anchors").alias("anchor"))
    required_slabs = F.greatest(
        F.count("*") / slab_texts, F.sum("n_shingles") / SLAB_SHINGLES
    )
    slab_counts = (
        memberships.groupBy("anchor")
        .agg(
            F.count("*").alias("texts"),
            F.least(F.ceil(required_slabs), F.count("*")).alias("slabs"),
        )
        .filter(F.col("texts") > 1)
    )
    tile_key = F.array(
        "anchor", F.least("slab", "facing"), F.greatest("slab", "facing")
    )
    return (
        salted_join(memberships.drop("n_shingles"), slab_counts, ["anchor"], "inner")
        .join(sets.filter(F.size("anchors") > 0), KEY)
        .withColumn("slab", F.pmod(F.xxhash64("digest"), "slabs"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)))
        .select(
            tile_key.alias("tile"),
            "slab",
            KEY,
            "copies",
            "n_shingles",
            "shared",
            "anchors",
        )
        .groupBy("tile")
        .applyInArrow(
            lambda texts: search_tile(texts, percent),
            f"{KEY} {KEY_TYPE}, root {KEY_TYPE}, links long",
        )
    )


def search_tile(texts: pa.Table, percent: int) -> pa.Table:
    """Verify the R-tree candidate pairs, each only in the first neighbourhood its texts share."""
    texts = texts.sort_by(KEY)
    anchor, *slabs = texts["tile"][0].as_py()
    sizes = texts["n_shingles"].to_numpy()
    duplicate_counts = texts["copies"].to_numpy()
    shingles, offsets = from_list_array(texts["shared"])
    points = build_count_vectors(shingles, offsets)
    left_rows, right_rows = (
        np.flatnonzero(texts["slab"].to_numpy() == slab) for slab in slabs
    )
    height = tree_height(max(len(left_rows), len(right_rows)))
    trees = (
        CountTree(points[rows], sizes[rows], height) for rows in (left_rows, right_rows)
    )
    left_idx, right_idx = find_candidate_pairs(*trees, percent)
    pairs = np.stack([left_rows[left_idx], right_rows[right_idx]])
    if slabs[0] == slabs[1]:
        pairs = pairs[:, pairs[0] < pairs[1]]

    anchors, anchor_offsets = from_list_array(texts["anchors"])
    earlier_indices = np.flatnonzero(anchors < anchor)
    if len(earlier_indices):
        anchor_overlaps = _compute_intersection_sizes(
            anchors[earlier_indices],
            earlier_indices.searchsorted(anchor_offsets),
            pairs,
        )
        pairs = pairs[:, anchor_overlaps == 0]
    overlaps = _compute_intersection_sizes(shingles, offsets, pairs)
    pairs = pairs[:, is_similar(overlaps, sizes[pairs].sum(axis=0), percent)]

    link_counts = np.bincount(
        pairs.ravel(), duplicate_counts[pairs[::-1].ravel()], len(texts)
    ).astype(np.int64)
    linked_rows = np.flatnonzero(link_counts)
    keys = texts[KEY]
    roots = _find_component_roots(pairs, len(texts))[linked_rows]
    return pa.table(
        {
            KEY: keys.take(linked_rows),
            "root": keys.take(roots),
            "links": link_counts[linked_rows],
        }
    )


def _compute_intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitsets of the non-unique values."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_ids] > 1
    bit_indices = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    bitsets = np.zeros(
        (len(offsets) - 1, bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    cell_indices = (
        offsets_to_parent_indices(offsets)[is_shared] * bitsets.shape[1]
        + bit_indices // 64
    )
    np.add.at(
        bitsets.ravel(),
        cell_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return sum_pairwise(lambda a, b: np.bitwise_count(a & b), bitsets, bitsets, *pairs)


def _find_component_roots(pairs: np.ndarray, num_nodes: int) -> np.ndarray:
    roots = np.arange(num_nodes)
    while True:
        endpoint_roots = roots[pairs]
        next_roots = roots[roots]
        np.minimum.at(
            next_roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0)
        )
        if np.array_equal(next_roots, roots):
            return roots
        roots = next_roots

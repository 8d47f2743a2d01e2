"""Find and drop documents that contain benchmark items."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.decontamination.index import (
    MATCHES_SCHEMA,
    ContainmentConfig,
    ItemIndex,
)
from clipwise.llm.decontamination.routing import find_sharded_matches
from clipwise.llm.documents import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from clipwise.llm.text.blocks import map_blocks
from clipwise.llm.text.shingles import SHINGLE_WORDS
from clipwise.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.8
# Bytes of item text per index.
INDEX_BYTES = 8 << 20

# Ratio of document bytes searched to item bytes indexed, for tasks that build their own index.
_TEXT_PER_INDEX = 4


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find documents that contain at least ``threshold`` of an item's distinct shingles.

    ``items`` has an integer ``item_id`` and a ``text``. The result has one row per match, with
    ``doc_id``, ``item_id``, ``item_shingles``, ``common_shingles`` and ``containment``. Words are
    runs of letters and digits; matching ignores case, punctuation and layout. An item without
    words matches nothing, and one shorter than a shingle only matches documents with exactly the
    same words. Duplicate item rows count once; duplicate document rows are each reported.

    The total item size is computed first. Up to ``index_bytes``, the items are broadcast as one
    index and the documents are scanned once without a shuffle. Larger benchmarks are joined with
    the documents' signatures, which gives the same result in a fixed number of scans.
    """
    return _find_matches(
        docs, items, ContainmentConfig(threshold, shingle_words), index_bytes
    ).select(
        F.col(KEY).doc_id.alias("doc_id"),
        "item_id",
        "item_shingles",
        "common_shingles",
        (F.col("common_shingles") / F.col("item_shingles")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = CONTAINMENT_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    matches = _find_matches(
        docs, items, ContainmentConfig(threshold, shingle_words), index_bytes
    )
    return exclude_documents(docs, materialize(matches.select(KEY).distinct()))


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig, index_bytes: int
) -> DataFrame:
    valid_text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = select_keyed_texts(docs).select(KEY, valid_text)
    items = items.select(F.col("item_id").cast("long"), valid_text).distinct()
    item_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    if item_bytes > index_bytes:
        num_shards = math.ceil(item_bytes / index_bytes)
        return find_sharded_matches(
            texts, items, rule, num_shards, _TEXT_PER_INDEX * index_bytes
        )
    index = docs.sparkSession.sparkContext.broadcast(ItemIndex(items.toArrow(), rule))
    return map_blocks(texts, lambda block: index.value.matches(block), MATCHES_SCHEMA)

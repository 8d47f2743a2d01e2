"""Near-duplicate detection by Jaccard similarity of word shingle sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, select_keyed_texts, exclude_documents
from clipwise.llm.jaccard.components import find_connected_components
from clipwise.llm.jaccard.neighbourhoods import SHARD_BYTES, build_anchored_sets
from clipwise.llm.jaccard.tiles import SLAB_TEXTS, link_similar_texts
from clipwise.llm.text.shingles import SHINGLE_WORDS
from clipwise.operators.skew import salted_join
from clipwise.sources.scratch import materialize, release


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``percent``.

    ``shard_bytes`` and ``slab_texts`` limit per-task memory use and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    shard_bytes: int = SHARD_BYTES
    slab_texts: int = SLAB_TEXTS

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    counts as one shingle; a null text, or one without words, has no shingles and no links.
    ``component_id`` is the smallest id in the row's connected component, including its own, with
    nulls last. ``n_links`` counts the other rows it links to, including exact duplicates and rows
    with the same key.

    The join is exact: no link is missed or estimated. Shingles are compared by their 64-bit hashes.
    """
    return _find_duplicate_components(docs, config).select(
        F.col(KEY).doc_id.alias("doc_id"),
        "n_shingles",
        F.col("component").doc_id.alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id per :func:`jaccard_join` component, with all columns."""
    duplicates = _find_duplicate_components(docs, config).filter(
        F.col("component") != F.col(KEY)
    )
    return exclude_documents(docs, duplicates, once=True)


def _find_duplicate_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find components over the distinct texts, then join the results back to every row."""
    percent = config.percent
    texts = select_keyed_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = materialize(
        texts.select(KEY, "digest", F.octet_length("text").alias("bytes"))
    )
    sets = materialize(
        build_anchored_sets(
            texts, digests, percent, config.shingle_words, config.shard_bytes
        )
    )
    links = materialize(link_similar_texts(sets, percent, config.slab_texts))
    components = find_connected_components(links.select(KEY, "root")).toDF(
        KEY, "component"
    )
    results_by_digest = (
        sets.join(links.groupBy(KEY).agg(F.sum("links").alias("links")), KEY, "left")
        .join(components, KEY, "left")
        .select(
            "digest",
            "n_shingles",
            F.coalesce("component", KEY).alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    has_words = F.col("n_shingles") > 0
    result = materialize(
        salted_join(digests, results_by_digest, ["digest"], "inner").select(
            KEY,
            "n_shingles",
            F.when(has_words, F.col("component"))
            .otherwise(F.col(KEY))
            .alias("component"),
            F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
        )
    )
    release(digests, sets, links)
    return result

"""Exact deduplication: group by a 128-bit content hash, then compare texts byte for byte."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.llm.documents import KEY, select_keyed_texts, exclude_documents
from clipwise.operators.skew import salted_join
from clipwise.operators.tables import chunk_duplicate_indices
from clipwise.sources.scratch import materialize, scratch_table

HASH_BITS = 128


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[ \t-\r](?:[ \t-\r]++|(?<! ))", " ")


def find_exact_duplicates(docs: DataFrame, hash_bits: int = HASH_BITS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if their bytes match after :func:`collapse_whitespace`; null text is
    treated as empty. Exactly one row per group is ``kept``: the one with the smallest id, nulls
    last. Rows with the same key are each counted and returned. ``hash_bits`` only affects how many
    texts have to be compared, not the result.
    """
    digests = materialize(_compute_digests(docs, hash_bits))
    canonical_key = F.coalesce("leader", KEY)
    key_counts = (
        digests.groupBy(KEY, "text_sha256")
        .agg(F.count("*").alias("repeats"))
        .join(_verify_duplicate_groups(docs, digests), KEY, "left")
        .withColumn("group_size", F.coalesce("group_size", "repeats"))
    )
    return (
        chunk_duplicate_indices(key_counts, "repeats", "run")
        .withColumn("repeat", F.explode("run"))
        .select(
            F.col(KEY).doc_id.alias("doc_id"),
            canonical_key.doc_id.alias("keep_id"),
            "group_size",
            ((canonical_key == F.col(KEY)) & (F.col("repeat") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, hash_bits: int = HASH_BITS) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`find_exact_duplicates`, preserving all columns."""
    with scratch_table(
        _compute_digests(docs, hash_bits).drop("text_sha256")
    ) as digests:
        duplicates = _verify_duplicate_groups(docs, digests).filter(
            F.col("leader") != F.col(KEY)
        )
    return exclude_documents(docs, duplicates, once=True)


def _compute_digests(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Return each row's key, SHA-256 digest and ``content_hash`` (the digest's leading bits)."""
    if not 0 < hash_bits <= 256 or hash_bits % 4:
        raise ValueError("hash_bits must be a multiple of 4, up to 256")
    return (
        select_keyed_texts(docs)
        .select(
            KEY, F.sha2(collapse_whitespace(F.col("text")), 256).alias("text_sha256")
        )
        .withColumn(
            "content_hash", F.unhex(F.substring("text_sha256", 1, hash_bits // 4))
        )
    )


def _verify_duplicate_groups(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return the canonical key (``leader``) and ``group_size`` for each key with a non-unique hash.

    Only these texts are compared. Groups are partially aggregated before each shuffle and salted
    in each join, so a text that makes up a third of the table is spread over all tasks.
    """
    duplicate_hashes = (
        digests.groupBy("content_hash").count().filter(F.col("count") > 1)
    )
    candidates = salted_join(digests, duplicate_hashes, ["content_hash"], "left_semi")
    candidate_texts = select_keyed_texts(docs).join(
        candidates.select(KEY, "content_hash").distinct(), KEY
    )
    with scratch_table(
        candidate_texts.withColumn("text", collapse_whitespace(F.col("text")))
    ) as texts:
        group_keys = ["content_hash", "text"]
        groups = texts.groupBy(*group_keys).agg(
            F.min(KEY).alias("leader"), F.count("*").alias("group_size")
        )
        return materialize(
            salted_join(texts, groups, group_keys, "inner").drop(*group_keys).distinct()
        )

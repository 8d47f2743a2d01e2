"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution can't split a skewed join whose other side is an aggregate on the same key,
which is the common case here, so hot keys are salted explicitly. Broadcast decisions are left to
Spark's own size check, unless the row count is known.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.operators.tables import columns_except, quoted
from clipwise.session import get_num_slices

# Maps each set of key columns to {hot key hash: number of salt buckets}.
HotKeys = dict[tuple[str, ...], dict[int, int]]

SALT_SOURCE_COLUMN = "_scatter"
# Row limit for broadcasting a narrow lookup table: about 100 MB with a key and three counts.
BROADCAST_KEYS = 1_000_000

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS_PER_BUCKET = 10


def salt_source() -> Column:
    """Return a row hash that also distinguishes duplicates in different input partitions.

    It doesn't depend on row order, so a retried task sends every row to the same partition.
    """
    return F.xxhash64(F.spark_partition_id(), "*")


def with_salt_source(rows: DataFrame) -> DataFrame:
    """Add ``SALT_SOURCE_COLUMN`` if it is missing, so several joins can derive salts from it.

    Rows read from Parquet are distinguished by their row index in the file. Unlike the partition
    id, this doesn't block predicate pushdown or column pruning.
    """
    if SALT_SOURCE_COLUMN in rows.columns:
        return rows
    try:
        metadata = rows.metadataColumn("_metadata")
        if "row_index" in rows.select(metadata).schema[0].dataType.names:
            return rows.withColumn(
                SALT_SOURCE_COLUMN,
                F.xxhash64(metadata["file_size"], metadata["row_index"]),
            )
    except AnalysisException:
        pass
    return rows.withColumn(SALT_SOURCE_COLUMN, salt_source())


def ensure_min_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or cached table across all cores if it would use at most half of them.

    A few highly compressed files would otherwise leave expensive per-row work to a few tasks. A
    table with enough partitions is returned unchanged. Rows are partitioned by ``keys`` if given,
    otherwise by a row hash.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > num_cores:
        return rows
    if keys:
        return rows.repartition(num_cores, *keys)
    return (
        rows.withColumn("_deal", salt_source())
        .repartition(num_cores, "_deal")
        .drop("_deal")
    )


def find_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Estimate which keys have too many rows for one task, in a single scan of the key columns.

    The estimate only affects partitioning, never the results.
    """
    num_slices = get_num_slices(rows.sparkSession)
    hashes = F.array(*(F.xxhash64(*keys) for keys in key_sets))
    top_counts = (
        rows.select(hashes.alias("hashes"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(F.posexplode("hashes").alias("key_set", "key"))
        .groupingSets([["key_set", "key"], []], "key_set", "key")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"))
        .limit(len(key_sets) * num_slices + 1)
        .collect()
    )
    sample_size = max((row.n for row in top_counts), default=0) / len(key_sets)
    bucket_size = max(sample_size / num_slices, _MIN_SAMPLED_ROWS_PER_BUCKET)
    return {
        tuple(keys): {
            row.key: math.ceil(row.n / bucket_size)
            for row in top_counts
            if row.key_set == index and row.n > bucket_size
        }
        for index, keys in enumerate(key_sets)
    }


def is_hot_key(hot: HotKeys, keys: Sequence[str]) -> Column:
    """Return whether the row's values of ``keys`` match a detected hot key."""
    return F.xxhash64(*keys).isin(list(hot[tuple(keys)]))


def trim_salt_source(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep only the bits of ``SALT_SOURCE_COLUMN`` needed to salt the row's hot keys.

    The salts are unchanged, but each join no longer shuffles eight random bytes per row.
    """
    bucket_counts = (
        _salt_bucket_count(F.xxhash64(*keys), buckets_by_key)
        for keys, buckets_by_key in hot.items()
    )
    return rows.withColumn(
        SALT_SOURCE_COLUMN,
        F.pmod(SALT_SOURCE_COLUMN, F.greatest(F.lit(1), *bucket_counts)),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key: inner, left, left_semi or left_anti.

    Each hot key's rows are spread over several salt buckets, and only hot keys have their lookup
    row replicated per bucket. Pass ``hot`` to reuse one estimate across several joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    buckets_by_key = (hot or find_hot_keys(rows, keys))[tuple(keys)]
    lookup_cols = (
        [] if how in ("left_semi", "left_anti") else columns_except(lookup, keys)
    )
    output_cols = [quoted(name) for name in (*rows.columns, *lookup_cols)]
    if not buckets_by_key:
        return rows.join(lookup, list(keys), how).selectExpr(*output_cols)
    # Cast to the left side's key types: equal values only hash the same if their types match.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    num_buckets = _salt_bucket_count(key_hash, buckets_by_key)
    salted_df = with_salt_source(rows).withColumn(
        "_salt", F.pmod(SALT_SOURCE_COLUMN, num_buckets).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).selectExpr(
        *output_cols
    )


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast row limit for a narrow lookup table, or 0 if broadcasts are disabled."""
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return 0 if is_disabled else BROADCAST_KEYS


def partial_broadcast_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: Column,
    hot: HotKeys,
) -> DataFrame:
    """Left-join a materialized ``lookup`` with one row per key that is too large to broadcast.

    The keys with the highest ``weight`` are broadcast, up to the row limit, so only rows with the
    remaining keys are shuffled. The weight is expected to be a count, which has low cardinality.
    """
    if not (broadcast_limit := max_broadcast_rows(rows.sparkSession)):
        return salted_join(rows, lookup, keys, "left", hot)
    shuffle_fraction = 1 - broadcast_limit / max(lookup.count(), broadcast_limit)
    should_broadcast = weight > (
        lookup.agg(F.percentile(weight, shuffle_fraction)).first()[0] or 0
    )
    broadcast_lookup = F.broadcast(lookup.filter(should_broadcast))
    unmatched_df = rows.join(broadcast_lookup, list(keys), "left_anti")
    shuffled_df = salted_join(
        unmatched_df, lookup.filter(~should_broadcast), keys, "left", hot
    )
    return shuffled_df.unionByName(rows.join(broadcast_lookup, list(keys)))


def _salt_bucket_count(key_hash: Column, buckets_by_key: Mapping[int, int]) -> Column:
    """Return each key's bucket count, rounded up to a power of two so a few hash sets cover all keys."""
    keys_by_bucket_count = defaultdict(list)
    for key, count in buckets_by_key.items():
        keys_by_bucket_count[1 << (count - 1).bit_length()].append(key)
    cases = [
        F.when(key_hash.isin(keys), count)
        for count, keys in sorted(keys_by_bucket_count.items())
    ]
    return F.coalesce(*cases, F.lit(1))

"""Helpers for streaming incoming Parquet files and running the queries that consume them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clipwise.sources import folders
from clipwise.sources.scratch import create_temp_dir

_BATCH_BYTES_PER_CORE = 256 << 20
_STATE_STORE = "spark.sql.streaming.stateStore"
# Late data is always accepted, so state can't be evicted by a watermark and must be kept off-heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` in micro-batches sized to the cluster."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        input_dir, recursiveFileLookup=True
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if omitted.

    Uses the RocksDB state store unless the session configures another provider.
    """
    conf = spark.conf
    trigger = {"processingTime": every} if every else {"availableNow": True}
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate; if one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
    num_splits: int = 3,
) -> None:
    """Backfill a streaming job from a static DataFrame.

    Rows are assigned to random splits that are delivered one at a time. The job stops after
    processing each split, so every subsequent split resumes it from its checkpoint.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, "replay")
    staging_dir = folders.join_path(temp_dir, "staged")
    input_dir = folders.join_path(temp_dir, "inbox")
    df.withColumn("wave", F.floor(F.rand(0) * num_splits)).write.parquet(
        staging_dir, partitionBy="wave"
    )
    fs, input_path = folders.resolve_hadoop_path(spark, input_dir)
    fs.mkdirs(input_path)
    partitions = [
        name
        for name in folders.list_names(spark, staging_dir)
        if name.startswith("wave=")
    ]
    if not partitions:
        df.write.parquet(folders.join_path(input_dir, "empty"))
        await_queries(start_job(read_file_stream(spark, input_dir, df.schema)))
    for index, name in enumerate(partitions):
        _, source_path = folders.resolve_hadoop_path(
            spark, folders.join_path(staging_dir, name)
        )
        if not fs.rename(source_path, input_path.suffix(f"/{index}")):
            raise OSError(f"could not deliver {source_path} to {input_dir}")
        await_queries(start_job(read_file_stream(spark, input_dir, df.schema)))

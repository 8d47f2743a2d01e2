"""SparkSession setup and helpers for parallelism and local DataFrames."""

import os
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unix domain sockets avoid TCP delayed-ACK latency in short Python tasks.
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
}
_SQL_DEFAULTS = {
    # Lookup tables have one row per key, so a shuffled hash join beats sort-merge when small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_MAX_SLICES = 16_384
_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, spark-submit and the cluster control sizing."""
    builder = SparkSession.builder.appName("clipwise").config(
        map=_SPARK_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _SQL_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_num_slices(spark: SparkSession) -> int:
    """Return a slice count that gives each shuffle task a few slices, capped at ``_MAX_SLICES``."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        4 * max(num_partitions, spark.sparkContext.defaultParallelism), _MAX_SLICES
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation for fixed-size results, such as model weights."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently to use otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

"""Scratch space that outlives any executor, below the folder in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from clipwise.sources import folders

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clipwise-")
        fs, hadoop_path = folders.resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = folders.join_path(
        get_checkpoint_dir(spark), f"clipwise-{purpose}-{uuid4().hex}"
    )
    fs, hadoop_path = folders.resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to avoid recomputing reused results.

    If ``compact`` is set, use zstd for better compression than the session's default codec.
    """
    spark = rows.sparkSession
    temp_dir = create_temp_dir(spark, "table")
    path = folders.join_path(temp_dir, "rows")
    rows.write.parquet(path, compression="zstd" if compact else None)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _TABLE_FOLDERS[materialized_df] = temp_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if temp_dir := _TABLE_FOLDERS.pop(df, None):
            fs, hadoop_path = folders.resolve_hadoop_path(df.sparkSession, temp_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a scratch table that is deleted when the context exits."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)

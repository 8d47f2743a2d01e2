"""Checkpointed corpus pipeline execution, so an interrupted run loses at most one stage."""

from collections.abc import Callable, Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clipwise.llm.reports import read_documents
from clipwise.sources import folders
from clipwise.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_INPUTS = ("documents", "labels", "benchmark")
_FINISHED = "_FINISHED"


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the stages on the documents in ``data_dir`` and return each stage's Parquet path.

    A checkpoint is keyed by a fingerprint of its source: the input tables or the previous stage's
    output. A completed checkpoint with the same fingerprint is reused as is, so a code change or
    a new vocabulary requires a new ``output_dir``. Nothing is overwritten or deleted.
    """
    source = " ".join(
        folders.fingerprint(spark, table_path(data_dir, name)) for name in _INPUTS
    )
    docs, paths = read_documents(spark, data_dir), {}
    for name, stage in stages:
        stage_dir = folders.join_path(output_dir, name)
        fingerprint = sha256(source.encode()).hexdigest()[:16]
        path = _find_checkpoint(spark, stage_dir, fingerprint)
        if path is None:
            path = folders.join_path(stage_dir, f"{fingerprint}-{uuid4().hex}")
            stage(spark, docs, data_dir).write.parquet(path)
            folders.touch(spark, folders.join_path(path, _FINISHED))
        docs, source, paths[name] = spark.read.parquet(path), path, path
    return paths


def _find_checkpoint(
    spark: SparkSession, stage_dir: str, fingerprint: str
) -> str | None:
    for name in folders.list_names(spark, stage_dir):
        if name.startswith(fingerprint) and folders.exists(
            spark, folders.join_path(stage_dir, name, _FINISHED)
        ):
            return folders.join_path(stage_dir, name)
    return None

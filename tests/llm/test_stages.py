"""Tests for resuming pipeline stages from checkpoints."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clipwise.llm.stages import run_with_checkpoints
from clipwise.sources.tables import table_path
from tests.llm.corpora import documents, collect_sorted_rows


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    started_stages = []
    for name in ("documents", "labels", "benchmark"):
        documents(spark, "abcd").write.parquet(table_path(data_dir, name))

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    first = make_filter_stage("first", "doc_id > 0")
    second = make_filter_stage("second", "doc_id < 3")
    failing = make_filter_stage("second", F.assert_true(F.col("doc_id") < 3).isNull())
    with pytest.raises(PySparkException):
        run_with_checkpoints(spark, [first, failing], data_dir, output_dir)
    paths = run_with_checkpoints(spark, [first, second], data_dir, output_dir)
    assert collect_sorted_rows(spark.read.parquet(paths["second"]), "doc_id") == [
        (1,),
        (2,),
    ]
    assert run_with_checkpoints(spark, [first, second], data_dir, output_dir) == paths
    assert started_stages == ["first", "second", "second"]

    documents(spark, "ef").write.mode("append").parquet(
        table_path(data_dir, "documents")
    )
    new_paths = run_with_checkpoints(spark, [first, second], data_dir, output_dir)
    assert collect_sorted_rows(spark.read.parquet(new_paths["second"]), "doc_id") == [
        (1,),
        (1,),
        (2,),
    ]
    assert spark.read.parquet(paths["second"]).count() == 2

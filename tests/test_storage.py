from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from clipwise.plans.ingestion import (
    load_clean_files,
    load_feature_texts,
    load_lines,
    store_events,
)
from clipwise.plans.questions import run_sql
from clipwise.schemas import LOG
from clipwise.sources import event_store, keyed_table, scratch
from clipwise.sources.feature_texts import parse_data_lines, feature_values
from clipwise.sources.keyed_table import KeyedTable
from clipwise.sources.tables import read_log_table, read_table
from clipwise.splits import VALIDATION
from tests import awkward
from tests.comparing import assert_same_rows
from tests.test_csv_files import SPARK_ERRORS


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = urlparse(scratch.get_checkpoint_dir(spark)).path
    assert files and all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path), mode="overwrite")
    external_df = spark.read.parquet(str(tmp_path))
    with scratch.scratch_table(external_df) as scratch_df:
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
    scratch.release(external_df)
    assert (
        files and not any(file.exists() for file in files) and external_df.count() == 3
    )


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_SNAPSHOT_EVERY", 2)
    previous_writer, writer = (
        KeyedTable(spark, str(tmp_path), ["id"]) for _ in range(2)
    )
    for version in range(7):
        updates_df = spark.range(version, version + 1).withColumn("v", F.lit(version))
        (writer if version else previous_writer).upsert(updates_df, version)
    assert sorted(path.name[-1] for path in tmp_path.glob("version=*")) == [
        "0",
        "4",
        "5",
        "6",
    ]
    assert dict(writer.read().collect()) == {version: version for version in range(7)}


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_updates_and_inserts_across_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    expected = {}
    for version in range(18):
        assert table.upsert(
            spark.range(version, version + 2).withColumn("v", F.lit(version)), version
        )
        expected |= {version: version, version + 1: version}
    assert dict(table.read().collect()) == expected
    assert dict(table.read(only=spark.range(2)).collect()) == {0: 0, 1: 1}
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "version=16",
        "version=17",
    }


def test_failed_or_replayed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    df = spark.range(2)
    table.upsert(df.withColumn("v", F.lit(1)), 0)
    assert not table.upsert(df.withColumn("v", F.lit(2)), 0)
    with pytest.raises(SPARK_ERRORS):
        table.upsert(df.withColumn("v", F.raise_error("stop").cast("int")), 1)
    with pytest.raises(ValueError, match="expects version 1"):
        table.upsert(df.withColumn("v", F.lit(2)), 5)
    assert dict(table.read().collect()) == {0: 1, 1: 1}


def test_loading_twice_quarantines_each_malformed_line_once(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "log_lines").filter("file_id = 0")
    for _ in range(2):
        assert load_lines(lines_df, LOG, str(tmp_path)).count() == len(
            awkward.VALID_LINES
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "line_text", "reason"
    )
    assert sorted(quarantine_df.collect()) == sorted(awkward.MALFORMED_LINES.items())


def test_rejected_file_loads_no_rows(spark, awkward_dir, tmp_path):
    status_df = load_clean_files(
        read_table(spark, awkward_dir, "log_lines"), LOG, str(tmp_path)
    )
    assert {row.file_id for row in status_df.collect() if row.accepted} == {1, 2}
    row_counts_df = (
        spark.read.parquet(str(tmp_path / "rows")).groupBy("file_id").count()
    )
    assert row_counts_df.collect() == [(1, 2 * len(awkward.VALID_LINES))]


def test_invalid_feature_texts_are_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    load_feature_texts(read_table(spark, awkward_dir, "feature_files"), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("line_text")
    assert sorted(quarantine_df.collect()) == [
        (1, 4, "bad user_id"),
        (1, 5, "bad label"),
        (1, 6, "wrong number of fields"),
        (2, 1, "no text"),
        (3, 1, "no user_id column"),
        (5, 1, "no label column"),
        (6, 1, "no label column"),
        (7, 1, "column named twice"),
    ]


def test_repartitioning_large_feature_texts_preserves_values(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "feature_files")
    actual_df = feature_values(parse_data_lines(files_df, large_file_bytes=20))
    assert_same_rows(
        actual_df.toArrow(), feature_values(parse_data_lines(files_df)).toArrow()
    )


def test_read_window_prunes_month_partitions_outside_split(
    spark, awkward_dir, tmp_path, caplog
):
    log_df = read_log_table(spark, awkward_dir)
    with caplog.at_level("INFO", "clipwise"):
        first_run, second_run = (
            store_events(log_df, str(tmp_path)).toArrow() for _ in range(2)
        )
    assert_same_rows(first_run, second_run)
    assert (
        f"{log_df.count() - sum(first_run['n_rows'].to_pylist())} log rows"
        in caplog.text
    )
    pruned_files = list(tmp_path.glob("rows/*/event_month=2016-07/*.parquet"))
    for file in pruned_files:
        file.write_text("overwritten by the test, so that reading it would fail")
    assert (
        pruned_files
        and event_store.read_window(spark, str(tmp_path / "rows"), VALIDATION).collect()
    )


def test_run_sql_leaves_session_temp_views_unchanged(spark):
    spark.range(7).createOrReplaceTempView("numbers")
    tables = {"numbers": spark.range(3), "others": spark.range(9)}
    result_df = run_sql(
        spark, "FROM numbers JOIN others USING (id) |> WHERE id > :n", tables, {"n": 0}
    )
    assert sorted(row.id for row in result_df.collect()) == [1, 2]
    assert spark.table("numbers").count() == 7
    assert not spark.catalog.tableExists("others")
    spark.catalog.dropTempView("numbers")

"""Tests for incremental merges and streams under crashes, replays and out-of-order input."""

import os
import time

import pyarrow.parquet as pq
import pytest

from clipwise import schemas
from clipwise.plans import backfills, backfills_sql, feature_tables_sql, ingestion_sql
from clipwise.plans.pair_counts import PairCountStore, split_by_delivery_period
from clipwise.plans.pair_counts_sql import MERGED_PAIR_COUNTS
from clipwise.sources import folders
from clipwise.sources.tables import read_log_table, read_table
from clipwise.streaming import loading, scoring, totals
from clipwise.streaming.arrivals import await_queries, read_file_stream
from tests.comparing import assert_same_rows, query_duckdb
from tests.test_submissions import SimulatedCrash, logistic_sql

MONTH_SECONDS = 31 * 24 * 3600


def test_merge_handles_overlapping_repeated_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    log_df = read_log_table(spark, awkward_dir)
    lines_df = read_table(spark, awkward_dir, "log_lines")
    store = PairCountStore(spark, str(tmp_path))
    early_df, late_df = split_by_delivery_period(lines_df, 2)
    for batch_df in (
        late_df,
        late_df,
        lines_df.filter("line_no < 4"),
        early_df,
        lines_df,
    ):
        store.initialise(log_df)
        store.merge(batch_df)
    assert_same_rows(
        store.read().toArrow(), query_duckdb(awkward_dir, MERGED_PAIR_COUNTS)
    )
    expected_quarantine = query_duckdb(awkward_dir, ingestion_sql.QUARANTINED_LOG_LINES)
    assert_same_rows(store.quarantine().toArrow(), expected_quarantine)


def test_failed_merge_preserves_table_and_retry_loses_no_data(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    store = PairCountStore(spark, str(tmp_path))
    lines_df = read_table(spark, awkward_dir, "log_lines")
    store.initialise(read_log_table(spark, awkward_dir))
    initial_counts = store.read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "touch", simulate_crash)
        store.merge(lines_df)
    assert_same_rows(store.read().toArrow(), initial_counts)
    store.merge(lines_df)
    assert_same_rows(
        store.read().toArrow(), query_duckdb(awkward_dir, MERGED_PAIR_COUNTS)
    )


def run_with_crashes(spark, table, schema, base_dir, job):
    """Stream three files with decreasing modification times, running each micro-batch twice.

    Deleting a batch's commit file simulates a crash right after its output was written.
    """
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "out"
    input_dir.mkdir()
    for batch_id in range(3):
        input_file = input_dir / f"{batch_id}.parquet"
        pq.write_table(table.take(list(range(batch_id, len(table), 3))), input_file)
        os.utime(input_file, (time.time() - batch_id * MONTH_SECONDS,) * 2)
        await_queries(
            job(
                read_file_stream(spark, str(input_dir), schema),
                output_dir=str(output_dir),
            )
        )
        commit_files = [
            *output_dir.glob(f"**/commits/{batch_id}"),
            *output_dir.glob(f"**/commits/.{batch_id}.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        await_queries(
            job(
                read_file_stream(spark, str(input_dir), schema),
                output_dir=str(output_dir),
            )
        )
    return str(output_dir)


def test_streamed_lines_are_loaded_and_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    lines = query_duckdb(awkward_dir, "FROM log_lines")
    result_dir = run_with_crashes(
        spark, lines, schemas.DELIVERED_LINES, tmp_path, loading.load_arriving_lines
    )
    loaded = loading.read_loaded_lines(spark, result_dir).toArrow()
    assert_same_rows(
        loaded, query_duckdb(awkward_dir, ingestion_sql.DELIVERED_LOG_ROWS)
    )
    quarantine = spark.read.parquet(f"{result_dir}/quarantine").toArrow()
    assert_same_rows(
        quarantine, query_duckdb(awkward_dir, ingestion_sql.QUARANTINED_LOG_LINES)
    )


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (totals.USER_PROFILES, "coupon_log", backfills_sql.LIFETIME_USER_PROFILES),
        (
            totals.MERCHANT_DAILY_TOTALS,
            "coupon_log",
            feature_tables_sql.MERCHANT_DAILY_COUNTS,
        ),
        (totals.MODEL_DAILY_TOTALS, "past_scores", backfills_sql.DAILY_ACCURACY),
    ],
    ids=["users", "merchants", "models"],
)
def test_streamed_totals_count_each_row_exactly_once(
    spark, awkward_dir, tmp_path, job, table, definition
):
    result_dir = run_with_crashes(
        spark,
        query_duckdb(awkward_dir, f"FROM {table}"),
        job.schema,
        tmp_path,
        job.maintain,
    )
    assert_same_rows(
        job.read(spark, result_dir).toArrow(), query_duckdb(awkward_dir, definition)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.fixture(scope="module")
def serving(spark, awkward_dir, tmp_path_factory):
    serving_dir = tmp_path_factory.mktemp("serving")
    backfills.prepare_serving(read_log_table(spark, awkward_dir), str(serving_dir))
    return str(serving_dir / backfills.PROFILES), str(serving_dir / backfills.MODEL)


def test_streamed_candidates_are_enriched_exactly_once(
    spark, awkward_dir, tmp_path, serving
):
    def start_job(stream_df, output_dir):
        return scoring.enrich_arriving_candidates(stream_df, serving[0], output_dir)

    candidates = query_duckdb(awkward_dir, "FROM candidates")
    result_dir = run_with_crashes(
        spark, candidates, schemas.CANDIDATES, tmp_path, start_job
    )
    actual = scoring.read_batches(spark, result_dir, schemas.SCORING).toArrow()
    assert_same_rows(
        actual, query_duckdb(awkward_dir, feature_tables_sql.SCORING_TABLE)
    )


def test_streamed_submission_is_deduplicated_across_batches(
    spark, awkward_dir, tmp_path, serving
):
    def start_job(stream_df, output_dir):
        return scoring.score_arriving_candidates(stream_df, *serving, output_dir)

    candidates = query_duckdb(awkward_dir, "FROM candidates")
    result_dir = run_with_crashes(
        spark, candidates, schemas.CANDIDATES, tmp_path, start_job
    )
    actual = scoring.read_batches(spark, result_dir, schemas.SUBMISSION).toArrow()
    assert_same_rows(
        actual, query_duckdb(awkward_dir, logistic_sql(awkward_dir)), tolerance=1e-7
    )


def test_late_batch_reads_only_matching_date_partitions(
    spark, small_dir, tmp_path, serving
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()

    def process_batch(file_name, table):
        pq.write_table(table, input_dir / file_name)
        stream_df = read_file_stream(spark, str(input_dir), schemas.CANDIDATES)
        await_queries(
            scoring.score_arriving_candidates(stream_df, *serving, str(output_dir))
        )
        return scoring.read_batches(
            spark, str(output_dir), schemas.SUBMISSION
        ).toArrow()

    expected = process_batch("all", query_duckdb(small_dir, "FROM candidates"))
    other_partition_files = set(output_dir.glob("by_day/*/*/*.parquet")) - set(
        output_dir.glob("by_day/*-07-09/*/*.parquet")
    )
    for file in other_partition_files:
        file.write_text("overwritten by the test, so that reading it would fail")
    late_batch = query_duckdb(
        small_dir, "FROM candidates WHERE date_received = '2016-07-09'"
    )
    assert other_partition_files and len(late_batch)
    assert_same_rows(process_batch("late", late_batch), expected)


def test_polling_stream_processes_new_files_while_running(spark, awkward_dir, tmp_path):
    job = totals.USER_PROFILES
    log = query_duckdb(awkward_dir, "FROM coupon_log")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (query,) = job.maintain(
        read_file_stream(spark, str(input_dir), job.schema),
        output_dir,
        "100 milliseconds",
    )
    try:
        for file_name, batch in (("first", log[:500]), ("second", log[500:])):
            pq.write_table(batch, tmp_path / file_name)
            (tmp_path / file_name).rename(input_dir / file_name)
            # Wait twice: the first call may return after a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    expected = query_duckdb(awkward_dir, backfills_sql.LIFETIME_USER_PROFILES)
    assert_same_rows(job.read(spark, output_dir).toArrow(), expected)

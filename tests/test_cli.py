import shutil

import pytest

from clipwise import schemas
from clipwise.cli import main
from clipwise.plans import feature_tables_sql, ingestion_sql, score_reports_sql
from clipwise.plans.pair_counts import PairCountStore
from clipwise.plans.pair_counts_sql import MERGED_PAIR_COUNTS
from clipwise.sources import csv_files
from clipwise.sources.tables import read_candidate_table, read_log_table
from clipwise.streaming import loading, totals
from tests.comparing import assert_same_rows, query_duckdb
from tests.test_submissions import logistic_sql


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_builds_submission_from_csv_files(spark, run, small_dir, tmp_path):
    log_dir, candidates_dir, features_dir, output_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    csv_files.write_headerless_csv(
        read_log_table(spark, small_dir), log_dir, schemas.LOG
    )
    csv_files.write_headerless_csv(
        read_candidate_table(spark, small_dir), candidates_dir, schemas.CANDIDATES
    )
    shifted_dates = "2016-02-02,2016-05-02,2016-05-16,2016-06-16"
    run(
        "build-features",
        log_dir,
        candidates_dir,
        features_dir,
        "--validation",
        shifted_dates,
    )
    run("submit", features_dir, output_dir)
    validation = csv_files.read_feature_table(
        spark, features_dir, "validation"
    ).toArrow()
    assert_same_rows(
        validation,
        query_duckdb(small_dir, feature_tables_sql.shifted_validation_sql(1)),
    )
    submission = csv_files.read_submission(spark, output_dir).toArrow()
    assert_same_rows(
        submission, query_duckdb(small_dir, logistic_sql(small_dir)), tolerance=1e-7
    )


def test_report_and_sql_commands_write_or_print_results(
    spark, run, small_dir, tmp_path, capsys
):
    run("report", "roc_auc", small_dir, "--out", tmp_path / "auc")
    report = spark.read.parquet(str(tmp_path / "auc")).toArrow()
    assert_same_rows(report, query_duckdb(small_dir, score_reports_sql.ROC_AUC))
    run("sql", small_dir, "SELECT count(*) FROM Scoring_Table")
    assert (
        str(len(query_duckdb(small_dir, "FROM candidates"))) in capsys.readouterr().out
    )


def test_load_lines_and_merge_counts_match_reference_sql(
    spark, run, small_dir, tmp_path
):
    lines_path = f"{small_dir}/log_lines.parquet"
    log_path = f"{small_dir}/coupon_log.parquet"
    run("load-lines", lines_path, tmp_path / "loaded")
    run("merge-counts", lines_path, tmp_path / "counts", "--log", log_path)
    loaded = spark.read.parquet(str(tmp_path / "loaded" / "rows")).toArrow()
    assert_same_rows(loaded, query_duckdb(small_dir, ingestion_sql.LOADED_LOG_LINES))
    counts = PairCountStore(spark, str(tmp_path / "counts")).read().toArrow()
    assert_same_rows(counts, query_duckdb(small_dir, MERGED_PAIR_COUNTS))


def test_streaming_commands_process_available_files(spark, run, small_dir, tmp_path):
    for name in ("log_lines", "coupon_log", "candidates"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / name)
    lines_dir, totals_dir, serving_dir, scores_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    run("stream-lines", tmp_path / "log_lines", lines_dir)
    run("stream-totals", "merchant-days", tmp_path / "coupon_log", totals_dir)
    run("prepare-serving", tmp_path / "coupon_log", serving_dir)
    run("stream-scores", tmp_path / "candidates", serving_dir, scores_dir)
    cases = [
        (loading.read_loaded_lines(spark, lines_dir), ingestion_sql.DELIVERED_LOG_ROWS),
        (
            totals.MERCHANT_DAILY_TOTALS.read(spark, totals_dir),
            feature_tables_sql.MERCHANT_DAILY_COUNTS,
        ),
        (
            spark.read.parquet(f"{scores_dir}/rows").drop("batch"),
            logistic_sql(small_dir),
        ),
    ]
    for df, reference_sql in cases:
        assert_same_rows(
            df.toArrow(), query_duckdb(small_dir, reference_sql), tolerance=1e-7
        )


def test_rejects_out_of_order_split_dates(run, capsys):
    with pytest.raises(SystemExit):
        run(
            "build-features",
            "a",
            "b",
            "c",
            "--training",
            ",2016-05-01,2016-04-01,2016-06-01",
        )
    assert "--training" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("words", "written"),
    [
        ("store-events {data}/coupon_log.parquet {out}", "rows/event_class=plain"),
        ("shifted-tables {data}/coupon_log.parquet {out} --shifts -7", "shift_days=-7"),
        ("load-feature-files {data}/feature_files.parquet {out}", "rows"),
        (
            "load-lines {data}/candidate_lines.parquet {out} --layout candidates --strict",
            "rows",
        ),
    ],
)
def test_commands_write_output_tables(spark, run, small_dir, tmp_path, words, written):
    run(*(arg.format(data=small_dir, out=tmp_path) for arg in words.split()))
    assert not spark.read.parquet(str(tmp_path / written)).isEmpty()

"""Ingestion jobs that parse raw text into typed tables and partition the log for time splits.

Each loader writes a ``rows`` table under its output directory, alongside its quarantined records
or per-file validation results.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipwise.functions.events import is_event
from clipwise.operators.skew import salted_join
from clipwise.schemas import CANDIDATES, LOG, PAIR_KEYS
from clipwise.session import run_concurrently
from clipwise.sources import event_store, feature_texts
from clipwise.sources.delivered_lines import (
    summarize_file_status,
    get_valid_rows,
    get_malformed_lines,
    parse_lines,
)
from clipwise.sources.folders import join_path
from clipwise.sources.scratch import create_temp_dir
from clipwise.sources.tables import read_log_table, read_table, replace_table
from clipwise.splits import VALIDATION

ROWS, QUARANTINE = "rows", "quarantine"

_LOG = logging.getLogger(__name__)


def load_lines(lines: DataFrame, schema: StructType, output_dir: str) -> DataFrame:
    """Write and return the deduplicated valid rows, quarantining malformed lines."""
    parsed_df = parse_lines(lines, schema)
    return _write_with_quarantine(
        get_valid_rows(parsed_df, schema), get_malformed_lines(parsed_df), output_dir
    )


def load_clean_files(
    lines: DataFrame, schema: StructType, output_dir: str
) -> DataFrame:
    """Load only the files with no malformed lines and return every file's validation status."""
    file_status_df = replace_table(
        summarize_file_status(parse_lines(lines, schema)),
        join_path(output_dir, "files"),
    )
    rejected_files_df = file_status_df.filter(~F.col("accepted")).select("file_id")
    accepted_lines_df = salted_join(lines, rejected_files_df, ["file_id"], "left_anti")
    replace_table(
        get_valid_rows(parse_lines(accepted_lines_df, schema), schema),
        join_path(output_dir, ROWS),
    )
    return file_status_df


def load_feature_texts(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write and return feature values parsed from raw CSV text, quarantining invalid records."""
    lines_df = feature_texts.parse_data_lines(files_df)
    values_df = feature_texts.feature_values(lines_df)
    rejected_df = feature_texts.get_rejected_records(files_df, lines_df)
    return _write_with_quarantine(values_df, rejected_df, output_dir)


def store_events(log_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the log partitioned by event class and month.

    Return the number of rows and of distinct users, merchants and pairs per partition.
    """
    path = join_path(output_dir, ROWS)
    event_store.write_events(log_df, path)
    _LOG.info("%d log rows were in no event class", log_df.filter(~is_event()).count())
    return (
        event_store.read_events(log_df.sparkSession, path)
        .groupBy(*event_store.PARTITION_COLUMNS, *PAIR_KEYS)
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*event_store.PARTITION_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("merchant_id").alias("merchants"),
            F.count("*").alias("pairs"),
        )
    )


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines as typed, deduplicated rows."""
    return load_lines(
        read_table(spark, data_dir, "log_lines"), LOG, create_temp_dir(spark, "log")
    )


def load_candidate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw candidate lines as typed, deduplicated rows."""
    lines_df = read_table(spark, data_dir, "candidate_lines")
    return load_lines(lines_df, CANDIDATES, create_temp_dir(spark, "candidates"))


def quarantined_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed log lines with their first validation error, for reporting upstream."""
    return get_malformed_lines(
        parse_lines(read_table(spark, data_dir, "log_lines"), LOG)
    )


def check_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid log files and return each file's status and first malformed line."""
    lines_df = read_table(spark, data_dir, "log_lines")
    return load_clean_files(lines_df, LOG, create_temp_dir(spark, "log"))


def load_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled CSV files, whose headers may differ, as one row per line and feature."""
    files_df = read_table(spark, data_dir, "feature_files")
    return load_feature_texts(files_df, create_temp_dir(spark, "feature-values"))


def store_event_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by event class and month, and return per-partition counts."""
    return store_events(
        read_log_table(spark, data_dir), create_temp_dir(spark, "events")
    )


def sample_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event store and read back the validation window, pruning partitions by month."""
    path = join_path(create_temp_dir(spark, "events"), ROWS)
    event_store.write_events(read_log_table(spark, data_dir), path)
    return event_store.read_window(spark, path, VALIDATION)


def _write_with_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, output_dir: str
) -> DataFrame:
    writes = [
        partial(replace_table, valid_df, join_path(output_dir, ROWS)),
        partial(replace_table, rejected_df, join_path(output_dir, QUARANTINE)),
    ]
    return run_concurrently(valid_df.sparkSession, writes)[0]

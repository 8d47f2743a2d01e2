"""Tests for building labelled tables from large logs, using synthetic data."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from clipwise.operators import features, skew
from clipwise.sources.scratch import materialize
from tests.comparing import assert_same_rows


@pytest.fixture
def every_log_is_large(monkeypatch):
    monkeypatch.setattr(features, "SMALL_LOG_ROWS", 0)


@pytest.fixture
def no_table_is_small(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def generate_log(
    spark,
    num_rows,
    user_expr="pmod(hash(id), 9000)",
    merchant_expr="pmod(hash(id, 1), 40)",
):
    received_expr = "date'2016-01-01' + pmod(hash(id, 2), 170)"
    columns = [
        f"bigint({user_expr}) user_id",
        f"bigint({merchant_expr}) merchant_id",
        "nullif(id % 5, 0) coupon_id",
        "'30:5' discount_rate",
        "int(nullif(id % 11, 0)) distance",
        f"if(id % 13 > 0, {received_expr}, NULL) date_received",
        f"if(id % 7 < 3, {received_expr} + pmod(hash(id, 3), 70), NULL) date_used",
    ]
    return materialize(spark.range(num_rows, numPartitions=8).selectExpr(*columns))


def get_full_row_shuffle_keys(df):
    """Return the first partitioning key of each exchange that shuffles full log rows."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    return [
        node.split("partitioning(")[1].split("#")[0]
        for node in exchanges
        if "distance#" in node
    ]


def test_pair_and_user_counts_share_one_shuffle(spark, no_broadcast):
    training_df = features.training_table(generate_log(spark, 260_000))
    assert get_full_row_shuffle_keys(training_df) == ["merchant_id", "user_id"]


def test_merchants_within_broadcast_limit_avoid_full_row_shuffle(
    spark, every_log_is_large, no_table_is_small
):
    assert get_full_row_shuffle_keys(
        features.training_table(generate_log(spark, 2000))
    ) == ["user_id"]


def test_merchant_counts_are_unchanged_above_broadcast_limit(
    spark, no_table_is_small, monkeypatch
):
    merchant_expr = "nullif(1000 div (1 + pmod(hash(id), 1000)), 3)"
    log_df = generate_log(spark, 20_000, "greatest(id % 900, 300)", merchant_expr)
    expected = features.validation_table(log_df).toArrow()
    monkeypatch.setattr(features, "SMALL_LOG_ROWS", 0)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    validation_df = features.validation_table(log_df)
    assert "merchant_id" in get_full_row_shuffle_keys(validation_df)
    assert_same_rows(validation_df.toArrow(), expected)


def test_hot_and_null_keys_are_distributed_without_changing_counts(
    spark, no_broadcast, monkeypatch
):
    user_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN id % 500 ELSE -1 END"
    log_df = generate_log(
        spark, 30_000, user_expr, "nullif(greatest(pmod(hash(id), 40), 20), 39)"
    )
    expected = features.training_table(log_df, copy="copy").toArrow()
    monkeypatch.setattr(features, "SMALL_LOG_ROWS", 0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        training_df = features.training_table(log_df, copy="copy")
        actual = training_df.withColumn("task", F.spark_partition_id()).toArrow()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert_same_rows(actual.drop("task"), expected)
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 1 / 3


def test_duplicate_numbering_reuses_user_shuffle(spark, monkeypatch):
    log_df = generate_log(spark, 1000)
    log_df = materialize(log_df.union(log_df).union(log_df.limit(300)))
    expected_df = features.validation_table(log_df, copy="copy")
    monkeypatch.setattr(features, "SMALL_LOG_ROWS", 0)
    monkeypatch.setattr(
        features, "number_copies", Mock(side_effect=AssertionError("own shuffle"))
    )
    actual_df = features.validation_table(log_df, copy="copy")
    assert (
        get_full_row_shuffle_keys(actual_df) == ["user_id"]
        and actual_df.dtypes == expected_df.dtypes
    )
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())

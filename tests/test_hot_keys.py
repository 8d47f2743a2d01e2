"""Tests for joins, sorts and random splits when one hot key or duplicate row is a third of a table."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clipwise.operators.ordering import (
    RANGE_COLUMN,
    add_global_row_number,
    compute_running_totals,
    fit_range_bucketizer,
)
from clipwise.operators.skew import (
    SALT_SOURCE_COLUMN,
    find_hot_keys,
    salted_join,
    trim_salt_source,
    with_salt_source,
)
from clipwise.operators.tables import number_copies
from clipwise.plans import feature_tables, feature_tables_sql, score_reports
from clipwise.sources.scratch import materialize
from tests.comparing import assert_same_rows, query_duckdb

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are duplicates of a single row."""
    is_regular_row = F.col("id") % 3 != 0
    return spark.range(NUM_ROWS, numPartitions=48).select(
        F.when(is_regular_row, F.col("id") % 5000).otherwise(-1).alias("key"),
        F.when(is_regular_row, F.col("id")).alias("payload"),
        (is_regular_row & (F.col("id") % 7 == 0)).cast("int").alias("label"),
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def max_partition_share(df, partition_col):
    sizes = Counter(df.select(partition_col).toArrow()[0].to_pylist())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("lowest_key", [-1, 0])
def test_salted_join_matches_unsalted_join(
    spark, skewed, no_broadcast, how, lowest_key
):
    lookup_df = spark.range(lowest_key, 2500).selectExpr("id AS key", "id * 2 AS found")
    expected_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how).toArrow(), expected_df.toArrow()
    )


def test_salted_keys_match_across_integer_types(spark, skewed):
    lookup_df = spark.range(-1, 5000).selectExpr("int(id) AS key")
    assert salted_join(skewed, lookup_df, ["key"], "left_anti").isEmpty()


@pytest.mark.parametrize("stored", [False, True])
def test_salting_distributes_duplicates_across_partitions(
    spark, skewed, no_broadcast, fixed_partitions, stored
):
    skewed = materialize(skewed) if stored else skewed
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "id AS found")
    hot_keys = find_hot_keys(skewed, ["key"], ["payload", "key"])
    assert [len(keys) for keys in hot_keys.values()] == [1, 1]
    assert (
        max_partition_share(skewed.join(lookup_df, "key"), F.spark_partition_id())
        > 1 / 3
    )
    assert (
        max_partition_share(
            salted_join(skewed, lookup_df, ["key"]), F.spark_partition_id()
        )
        < 1 / 4
    )


def test_salt_source_is_nonzero_only_for_hot_keys(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(-1, 5000).selectExpr("id AS key", "id AS found")
    hot_keys = find_hot_keys(skewed, ["key"])
    trimmed_df = trim_salt_source(with_salt_source(skewed), hot_keys)
    assert trimmed_df.where(F.col(SALT_SOURCE_COLUMN) != 0).select(
        "key"
    ).distinct().collect() == [(-1,)]
    joined_df = salted_join(trimmed_df, lookup_df, ["key"], hot=hot_keys)
    assert max_partition_share(joined_df, F.spark_partition_id()) < 1 / 4


def get_query_plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


def test_salting_preserves_predicate_pushdown_and_column_pruning(
    spark, medium_dir, no_broadcast
):
    scoring_df = feature_tables.scoring_table(spark, medium_dir)
    training_df = feature_tables.training_table(spark, medium_dir)
    for df in (scoring_df, training_df):
        plan = get_query_plan(df.where("user_id = 12345").select("user_id", "u1", "m1"))
        pushed_filters = [
            line for line in plan.splitlines() if line.startswith("PushedFilters")
        ]
        assert (
            "EqualTo(user_id,12345)" in pushed_filters[0]
            and "EqualTo(user_id,12345)" in pushed_filters[1]
        )
        assert "discount_rate" not in plan and "map(" not in plan
    assert "_salt" in plan


def test_cold_start_candidates_are_filtered_before_user_join(spark, medium_dir):
    cold_start_df = feature_tables.cold_start_features(spark, medium_dir)
    plan = cold_start_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan[: plan.index("Filter isnull(f1")].count("Join LeftOuter") == 2


def test_score_scaling_avoids_hash_partitioning(spark, medium_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        assert "hashpartitioning" not in get_query_plan(
            score_reports.scaled_scores(spark, medium_dir)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_join_rejects_join_type_that_duplicates_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, skewed, ["key"], "full")


def test_global_row_number_is_ordered_and_distributes_ties(skewed, fixed_partitions):
    numbered_df = add_global_row_number(skewed, ["key"], "position")
    actual = numbered_df.toArrow().sort_by("position")
    assert actual["position"].to_pylist() == list(range(1, NUM_ROWS + 1))
    assert actual["key"].to_pylist() == sorted(skewed.toArrow()["key"].to_pylist())
    assert max_partition_share(numbered_df, F.input_file_name()) < 1 / 4


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_sorted_predictions_preserve_all_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = score_reports.sorted_predictions(spark, data_dir).toArrow()
    position_expr = (
        "row_number() OVER (ORDER BY user_id, label NULLS LAST) AS sort_position"
    )
    expected = query_duckdb(
        data_dir, f"SELECT {position_expr}, user_id, label FROM past_scores"
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    assert_same_rows(
        actual.drop("sort_position"), query_duckdb(data_dir, "FROM past_scores")
    )


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(1, 20_000).select(F.exp(F.col("id") / 100).alias("value"))
    assert (
        max_partition_share(
            fit_range_bucketizer(df, "value").transform(df), RANGE_COLUMN
        )
        < 0.06
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_range_buckets_and_preserve_null_group(spark, descending):
    df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) g", "double(id % 500 - 250) value", "id n"
    )
    df.createOrReplaceTempView("amounts")
    expected_df = spark.sql(f"""SELECT *, sum(n) OVER (PARTITION BY g) total_n,
            sum(n) OVER (PARTITION BY g ORDER BY value {"DESC" if descending else ""}) running_n
            FROM (SELECT g, value, sum(n) n FROM amounts GROUP BY ALL)""")
    actual_df = compute_running_totals(df, ["g"], "value", ["n"], descending)
    assert_same_rows(
        actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
    )


def test_duplicates_are_numbered_consecutively_across_chunks(skewed):
    numbered = number_copies(skewed, "copy", run_length=7_000).toArrow()
    assert_same_rows(numbered.drop("copy"), skewed.toArrow())
    assert sorted(numbered["copy"].to_pylist()) == [0] * (2 * NUM_ROWS // 3) + list(
        range(NUM_ROWS // 3)
    )


def test_stacked_holdout_splits_each_source_and_label_evenly(spark, small_dir):
    actual = feature_tables.stacked_holdout_split(spark, small_dir).toArrow()
    union_sql = f"""SELECT 'training' AS source, * FROM ({feature_tables_sql.TRAINING_TABLE})
                  UNION ALL SELECT 'validation', * FROM ({feature_tables_sql.VALIDATION_TABLE})"""
    assert_same_rows(actual.drop("side"), query_duckdb(small_dir, union_sql))
    for column in ("source", "label"):
        for _, assignments in actual.to_pandas().groupby(column).side:
            assert abs((assignments == "test").mean() - 0.5) <= 2.5 / math.sqrt(
                len(assignments)
            )

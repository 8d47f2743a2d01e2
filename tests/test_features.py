"""Tests for feature computation on a log small enough to verify by hand."""

import pytest

from clipwise.functions.features import MERCHANT_COUNTS, PAIR_COUNTS, USER_COUNTS
from clipwise.operators import candidates, features
from clipwise.operators.profiles import (
    Profiles,
    build_point_in_time_profiles,
    build_window_profiles,
)
from clipwise.plans import feature_tables, feature_tables_sql
from clipwise.schemas import (
    LABELLED,
    MERCHANT_FEATURES,
    PAIR_FEATURES,
    SCORING,
    USER_FEATURES,
)
from clipwise.sources.csv_files import read_candidates, read_coupon_log
from tests.comparing import assert_same_rows, query_duckdb

LOG_CSV = """\
1,10,100,30:5,0,20160101,20160116
1,10,101,0.95,0,20160214,20160301
1,10,100,30:5,0,20160401,null
1,10,null,null,0,null,20160320
1,20,200,40:15,null,20160330,20160415
2,10,null,null,3,null,20160401
2,20,null,null,10,null,20160515
3,20,201,200:5,1,20160415,null
3,20,201,200:5,1,20160416,null
3,10,100,30:5,2,20160510,20160516
4,30,null,null,null,null,null
1,10,100,30:5,0,20160401,null
"""
CANDIDATES_CSV = """\
1,10,100,30:5,0,20160701
1,30,300,20:1,null,20160702
9,10,101,0.95,4,20160703
9,99,990,200:5,null,20160731
1,10,100,30:5,0,20160701
"""


@pytest.fixture
def log(spark, tmp_path):
    (tmp_path / "log.csv").write_text(LOG_CSV)
    return read_coupon_log(spark, str(tmp_path / "log.csv"))


@pytest.fixture
def new_coupons(spark, tmp_path):
    (tmp_path / "candidates.csv").write_text(CANDIDATES_CSV)
    return read_candidates(spark, str(tmp_path / "candidates.csv"))


def values(rows, *columns):
    return sorted(tuple(row[name] for name in columns) for row in rows)


def test_training_table(log):
    training_df = features.training_table(log)
    rows = training_df.collect()
    assert training_df.schema.simpleString() == LABELLED.simpleString()
    assert set(values(rows, "user_id", "merchant_id", *PAIR_FEATURES)) == {
        (1, 10, 4, 2, 0.5, 1, 0.5, 1, 1, 1),
        (1, 20, 1, 0, 0, 0, 0, 0, 0, 0),
        (2, 10, 0, 0, 0, 0, 0, 1, 1, 0),
        (2, 20, 0, 0, 0, 0, 0, 0, 0, 0),
        (3, 20, 0, 0, 0, 0, 0, 0, 0, 0),
    }
    assert set(values(rows, "user_id", *USER_FEATURES)) == {
        (1, 5, 2, 0.4, 1, 0.5, 1, 0.5),
        (2, 0, 0, 0, 1, 100, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0),
    }
    assert set(values(rows, "merchant_id", *MERCHANT_FEATURES)) == {
        (10, 2, 2, 4, 0.5, 0.5),
        (20, 0, 0, 1, 0, 0),
    }
    assert values(rows, "f9", "f10", "label") == [
        *[(0, 0.83, 0)] * 3,
        (0, 0.91, 0),
        (0, 0.95, 0),
        (1, 0.97, 0),
        (3, 0.91, 0),
        (5, 0.63, 1),
        (10, 0.91, 1),
    ]


def test_validation_table_counts_only_events_in_window(log):
    rows = features.validation_table(log).collect()
    assert len(rows) == 10
    assert values([row for row in rows if row.label], "user_id", "merchant_id") == [
        (2, 20),
        (3, 10),
    ]
    assert (1, 10, 3, 1, 0) in values(rows, "user_id", "merchant_id", "f1", "f2", "f4")


def test_scoring_falls_back_to_user_and_merchant_features(log, new_coupons):
    scoring_df = features.scoring_table(log, new_coupons)
    assert scoring_df.schema.simpleString() == SCORING.simpleString()
    assert values(
        scoring_df.collect(),
        "f1",
        "f6",
        "f9",
        "f10",
        "u1",
        "u2",
        "u4",
        "m1",
        "m2",
        "m3",
    ) == [
        (0, 0, 4, 0.95, 0, 0, 0, 2, 1, 3),
        (0, 0, 5, 0.95, 3, 1, 1, 0, 0, 0),
        (0, 0, 5, 0.97, 0, 0, 0, 0, 0, 0),
        *[(2, 1, 0, 0.83, 3, 1, 1, 2, 1, 3)] * 2,
    ]


def test_splits_candidates_into_warm_and_cold_start(log, new_coupons):
    profiles = build_window_profiles(log)
    assert candidates.get_warm_candidates(new_coupons, profiles).count() == 2
    cold_start_rows = candidates.get_cold_candidates(new_coupons, profiles).collect()
    assert values(cold_start_rows, "coupon_id", "known") == [
        (101, "merchant"),
        (300, "user"),
        (990, "neither"),
    ]


def test_point_in_time_features_exclude_same_day_events(log):
    rows = (
        features.build_point_in_time_table(log)
        .filter("user_id = 1 AND merchant_id = 10")
        .collect()
    )
    assert values(rows, "f1", "f2", "f4", "f6", "label") == [
        (0, 0, 0, 0, 1),
        (1, 1, 1, 0, 0),
        *[(2, 2, 1, 1, 0)] * 2,
    ]


def test_pair_user_and_merchant_totals_match(spark, awkward_dir):
    def compute_totals(query, column_mapping):
        sums = query(spark, awkward_dir).groupBy().sum(*column_mapping).first()
        return dict(zip(column_mapping.values(), sums, strict=True))

    pair_totals = compute_totals(feature_tables.pair_profiles, PAIR_COUNTS)
    assert compute_totals(feature_tables.user_profiles, USER_COUNTS) == pair_totals
    assert (
        compute_totals(feature_tables.merchant_profiles, MERCHANT_COUNTS).items()
        <= pair_totals.items()
    )


def test_saved_profiles_preserve_grouping_keys(spark, log, tmp_path):
    profiles = build_point_in_time_profiles(log)
    profiles.save(str(tmp_path / "profiles"))
    loaded = Profiles.load(spark, str(tmp_path / "profiles"))
    assert loaded.also_by == profiles.also_by
    assert_same_rows(loaded.users.toArrow(), profiles.users.toArrow())


def test_shuffle_plan_pushes_down_date_filters_and_reuses_exchange(
    spark, medium_dir, no_broadcast
):
    training_df = feature_tables.training_table(spark, medium_dir)
    assert_same_rows(
        training_df.toArrow(),
        query_duckdb(medium_dir, feature_tables_sql.TRAINING_TABLE),
    )
    plan = training_df._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in plan
    assert "Broadcast" not in plan
    assert "LessThanOrEqual(date_used,2016-05-15)" in plan

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from clipwise.operators.scores import minmax_scale
from clipwise.operators.sketches import approx_auc
from clipwise.plans import (
    feature_reports,
    log_reports,
    score_reports,
    score_reports_sql,
)
from clipwise.plans.evaluation import (
    ClassificationMetrics,
    RankingMetrics,
    report_classification_metrics,
    report_ranking_metrics,
)
from clipwise.plans.feature_tables_sql import TRAINING_TABLE
from tests import brute_force
from tests.comparing import assert_same_rows, query_duckdb


@pytest.fixture
def scored(spark):
    rows = [(10, 1, 0.9), (10, 1, 0.4), (10, 0, 0.4), (10, 0, 0.1)]
    rows += [(20, 1, 0.2), (20, 0, 0.5), (30, 0, 0.3), (30, 0, 0.7)]
    return spark.createDataFrame(rows, "merchant_id long, label int, score double")


def test_metrics_match_hand_computed_values(scored):
    assert report_ranking_metrics("test", scored) == RankingMetrics(
        8, 3, 8.5 / 15, 2, 0.4375
    )
    assert report_classification_metrics("test", scored) == ClassificationMetrics(
        8.5 / 15, 0.625
    )


def test_metrics_are_null_for_single_class_or_empty_input(scored):
    assert report_ranking_metrics("test", scored.where("label = 1")) == RankingMetrics(
        3, 3, None, 0, None
    )
    assert report_ranking_metrics("test", scored.limit(0)) == RankingMetrics(
        0, 0, None, 0, None
    )
    assert report_classification_metrics(
        "test", scored.limit(0)
    ) == ClassificationMetrics(None, None)


def test_minmax_scale_handles_range_that_overflows_double(spark):
    df = spark.createDataFrame([(-1.5e308,), (0.0,), (1.5e308,)], "raw double")
    assert [row.scaled for row in minmax_scale(df, "raw", "scaled").collect()] == [
        0,
        0.5,
        1,
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_roc_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimate = score_reports.approx_roc_auc(spark, data_dir).toArrow()
    assert_same_rows(
        estimate, query_duckdb(data_dir, score_reports_sql.ROC_AUC), tolerance=0.0007
    )


@pytest.mark.parametrize(
    "shape", [np.round, np.exp, lambda x: np.maximum(x, 1), lambda x: x * 1e-9]
)
def test_approx_auc_handles_class_imbalance_across_score_distributions(spark, shape):
    rng = np.random.default_rng(0)
    labels = (rng.random(200_000) < 0.01).astype(np.int32)
    scores = shape(rng.normal(labels, 2))
    df = spark.createDataFrame(
        pa.table({"model": labels * 0, "label": labels, "score": scores})
    )
    estimate = approx_auc(df, ["model"]).first().auc
    assert estimate == pytest.approx(brute_force.auc(labels, scores), abs=0.0014)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = query_duckdb(data_dir, TRAINING_TABLE)
    rows = feature_reports.approx_feature_quantiles(spark, data_dir).collect()
    assert len({(row.feature, row.pct) for row in rows}) == len(rows) == 110
    for feature, percentile, n, value in rows:
        assert n == table.num_rows and (value is None) == (n == 0)
        if n:
            values = np.asarray(table[feature])
            assert value in values
            assert (values < value).sum() <= (percentile / 100 + 0.001) * n + 1
            assert (values <= value).sum() >= (percentile / 100 - 0.001) * n - 1


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_detects_all_hot_keys_with_bounded_count_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    log = query_duckdb(
        data_dir, "SELECT merchant_id, user_id, coupon_id FROM coupon_log"
    )
    exact = Counter(
        (c, v) for c in log.column_names for v in log[c].drop_null().to_pylist()
    )
    approx = {
        (c, v): count
        for c, v, count in log_reports.approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count >= 0.002 * len(log)} <= set(
        approx
    )
    for key, count in approx.items():
        assert abs(count - exact[key]) <= 0.001 * len(log) <= exact[key]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_merchant_reach_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    approx = (
        log_reports.approx_merchant_reach(spark, data_dir)
        .toArrow()
        .sort_by("merchant_id")
    )
    exact = query_duckdb(
        data_dir,
        """SELECT merchant_id, count(*) AS n_rows,
                  count(DISTINCT user_id) FILTER (coupon_id IS NOT NULL) AS receivers,
                  count(DISTINCT user_id) FILTER (date_used IS NOT NULL) AS buyers
           FROM coupon_log GROUP BY 1 ORDER BY 1""",
    )
    assert_same_rows(approx.select([0, 1]), exact.select([0, 1]))
    for column in ("receivers", "buyers"):
        np.testing.assert_allclose(approx[column], exact[column], rtol=0.05)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_calibration_minimizes_cross_entropy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores_by_model = dict(
        list(
            query_duckdb(data_dir, score_reports_sql.EVALUABLE_SCORES)
            .to_pandas()
            .groupby("model_name")
        )
    )
    rows = score_reports.calibrate_scores(spark, data_dir).collect()
    assert sorted(row.model_name for row in rows) == sorted(scores_by_model)
    for name, positives, negatives, slope, intercept, log_loss in rows:
        labels = scores_by_model[name].label.to_numpy()
        scores = scores_by_model[name].score.to_numpy()
        assert (positives, negatives) == (labels.sum(), (1 - labels).sum())
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        if positives and negatives and np.ptp(scores):
            expected_params = brute_force.logistic(
                scores[:, None], targets, penalty=0.0
            )
        else:
            expected_params = 0, math.log(targets.mean() / (1 - targets.mean()))
        margin = expected_params[0] * scores + expected_params[1]
        assert (slope, intercept) == pytest.approx(tuple(expected_params), abs=1e-9)
        assert log_loss == pytest.approx(
            np.mean(np.logaddexp(0, margin) - targets * margin), 1e-11
        )

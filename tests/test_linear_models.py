import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipwise.functions.events import redemption_label
from clipwise.models import linear
from clipwise.models.base import MissingLabelError
from clipwise.plans.feature_tables_sql import (
    FIFTEEN_DAY_TRAINING_TABLE,
    TRAINING_TABLE,
    shifted_validation_sql,
)
from clipwise.schemas import FEATURES, LOG
from tests import brute_force
from tests.brute_force import margins, build_feature_matrix, sigmoid
from tests.comparing import query_duckdb


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_training_arrays(data_dir, sql=TRAINING_TABLE):
    table = query_duckdb(data_dir, sql)
    return build_feature_matrix(table), np.asarray(table["label"], float)


def get_weights_and_objective(terms_df):
    rows = terms_df.collect()
    assert [row.term for row in rows] == [*FEATURES, "intercept"]
    (objective,) = {row.objective for row in rows}
    return np.array([row.weight for row in rows]), objective


def test_lasso_satisfies_kkt_conditions_on_large_collinear_counts(spark):
    rng = np.random.default_rng(1)
    is_large = rng.random((4000, 1)) < 0.1
    counts = np.where(
        is_large, [900_000, 210_000, 1_300_000], rng.poisson(30, (4000, 3))
    )
    x = np.column_stack([counts, counts[:, :2].sum(axis=1), rng.random((4000, 2))])
    y = rng.random(4000) < sigmoid(x[:, 4] + ~is_large[:, 0] * (x[:, 0] - x[:, 2]) / 9)
    feature_cols = list("abcdef")
    table = pa.table(
        {**dict(zip(feature_cols, x.T, strict=True)), "label": y.astype(np.int32)}
    )
    model = linear.fit_lasso(spark.createDataFrame(table), feature_cols)
    weights = np.array(model.weights)
    neg_grad = (x - x.mean(axis=0)).T @ (y - x @ weights - model.intercept) / len(y)
    assert (np.abs(neg_grad) <= 0.001 * 1.01).all()
    np.testing.assert_allclose(
        neg_grad[weights != 0], 0.001 * np.sign(weights[weights != 0]), 0.01
    )


@pytest.mark.parametrize(
    "fit", [linear.fit_ridge, linear.fit_lasso, linear.fit_logistic]
)
def test_fit_handles_constant_and_duplicate_features(spark, fit):
    df = spark.range(200).selectExpr(
        "id % 9 a", "a b", "0.91D c", "int(a + id % 4 > 6) label"
    )
    model = fit(df, ["a", "b", "c"])
    assert model.weights[0] + model.weights[1] > 0
    assert model.weights[2] == pytest.approx(0, abs=1e-8)


def test_single_class_input_raises_for_logistic_but_not_ridge(spark):
    df = spark.range(10).withColumn("label", F.lit(1))
    with pytest.raises(MissingLabelError):
        linear.fit_logistic(df, ["id"])
    model = linear.fit_ridge(df, ["id"])
    assert (model.weights, model.intercept, model.objective) == ((0.0,), 1.0, 0.0)


def test_logistic_fit_handles_large_counts_and_separable_data(spark):
    df = spark.range(400).selectExpr("pow(id, 5) a", "id % 2 b", "int(id > 390) label")
    model = linear.fit_logistic(df, ["a", "b"])
    assert model.score(df).filter("abs(score - label) > 0.01").isEmpty()


def test_model_save_load_round_trip(spark, tmp_path):
    for link in ((), (2.0, -0.1)):
        model = linear.LinearModel(("a", "b c"), (0.1 + 0.2, -1e-300), 3.0, link, 7.0)
        model.save(spark, str(tmp_path))
        assert linear.LinearModel.load(spark, str(tmp_path)) == model


def test_svm_approximately_minimizes_regularized_hinge_loss(spark, small_dir):
    training_df = spark.createDataFrame(
        query_duckdb(small_dir, TRAINING_TABLE)
    ).withColumn("label", redemption_label())
    table = training_df.toArrow()
    model = linear.fit_svm(training_df)
    x = build_feature_matrix(table)
    signs = 2 * np.asarray(table["label"]) - 1

    def compute_objective(w):
        return (w[:-1] ** 2).sum() / 2 + 0.8 * np.maximum(
            1 - signs * margins(x, w), 0
        ).sum()

    weights = np.append(model.weights, model.intercept)
    assert model.objective == pytest.approx(compute_objective(weights))
    assert model.objective < min(
        compute_objective(scale * brute_force.logistic(x, table["label"]))
        for scale in (0.5, 1)
    )
    for step_size in (1e-4, 1e-2, 1, -1e-4, -1e-2, -1):
        for direction in (*np.eye(len(weights)), weights):
            assert compute_objective(
                weights + step_size * direction
            ) > model.objective * (1 - 1e-3)

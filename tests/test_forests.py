"""Tests for random forests on count-weighted rows against a brute-force search, using synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from clipwise.models.boosting.draws import bootstrap_counts
from clipwise.models.boosting.nodes import get_node_depths
from tests.brute_force import auc, sigmoid

FEATURE_NAMES = list("abcdef")
RNG = np.random.default_rng(5)
X = RNG.integers(0, 9, (1500, 6)).astype(float).repeat(4, axis=0)
Y = (RNG.random(len(X)) < sigmoid((X - 4) @ [0.5, -0.4, 0.3, 0.2, 0.1, 0])).astype(
    np.int32
)


@pytest.fixture(scope="module")
def rows(spark):
    columns = {
        "row": np.arange(len(Y)),
        **dict(zip(FEATURE_NAMES, X.T, strict=True)),
        "label": Y,
    }
    return spark.createDataFrame(pa.table(columns))


def predict_scores(model, df):
    return np.asarray(model.score(df).toArrow().sort_by("row")["score"])


@pytest.mark.parametrize("copies", [1, 5, 64, 250, 100_000])
def test_bootstrap_samples_duplicates_independently(copies):
    keys = np.random.default_rng(0).integers(1 << 62, size=20_000)
    counts = np.full((2, len(keys)), copies, np.min_scalar_type(copies))
    sampled = np.vstack(
        [bootstrap_counts(keys, counts, 0, tree_index) for tree_index in (0, 1)]
    )
    assert sampled.mean() == pytest.approx(copies, rel=0.01)
    assert sampled.var() == pytest.approx(copies, rel=0.03)
    np.testing.assert_allclose(np.corrcoef(sampled), np.eye(4), atol=0.03)
    assert not bootstrap_counts(keys, 0 * counts, 0, 0).any()

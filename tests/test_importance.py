"""Tests for permutation feature importance of boosted trees, using synthetic data."""

from types import SimpleNamespace

import pytest

from clipwise.models.boosting.model import BoostedModel
from clipwise.models.boosting.settings import BoostingParams
from clipwise.models.boosting.training import fit_boosted
from clipwise.models.importance import compute_permutation_aucs


def test_permuting_bins_matches_rescoring_permuted_rows(spark, monkeypatch):
    feature_names = ["a", "b", "constant"]
    df = spark.range(3000).selectExpr(
        "id % 31 a",
        "nullif(id % 17, 0) b",
        "1 constant",
        "int(pmod(hash(id), 50) < id % 31 + id % 17) label",
    )
    model = fit_boosted(df, feature_names, BoostingParams(trees=5))
    expected = compute_permutation_aucs(
        SimpleNamespace(score=model.score), df, feature_names
    )
    monkeypatch.delattr(BoostedModel, "score")
    auc_a, auc_b, auc_constant, auc_baseline = actual = compute_permutation_aucs(
        model, df, feature_names
    )
    assert (
        actual == pytest.approx(expected, abs=1e-12)
        and auc_a < auc_b < auc_constant == auc_baseline
    )

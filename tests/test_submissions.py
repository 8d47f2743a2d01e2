from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from clipwise.plans import deliveries
from clipwise.plans.deliveries import DeliveryRun
from clipwise.plans.feature_tables_sql import (
    COLD_START_FEATURES,
    SCORING_TABLE,
    TRAINING_TABLE,
    VALIDATION_TABLE,
    WARM_CANDIDATES,
)
from clipwise.plans.ingestion_sql import LOADED_CANDIDATE_LINES, LOADED_LOG_LINES
from clipwise.schemas import CANDIDATES, FEATURES
from clipwise.sources.csv_files import read_submission
from clipwise.splits import Calendar, Split
from tests import brute_force
from tests.brute_force import margins, build_feature_matrix
from tests.comparing import assert_same_rows, query_duckdb

KEY_COLUMNS = "user_id, coupon_id, date_received"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def margin_sql(data_dir, fit, training_sql=TRAINING_TABLE):
    table = query_duckdb(data_dir, training_sql)
    terms = zip(
        (*FEATURES, "1"), fit(build_feature_matrix(table), table["label"]), strict=True
    )
    return " + ".join(f"{name} * {weight:.17e}" for name, weight in terms)


def logistic_sql(data_dir, scoring_sql=SCORING_TABLE):
    margin = margin_sql(data_dir, brute_force.logistic)
    return f"SELECT DISTINCT {KEY_COLUMNS}, 1 / (1 + exp(-({margin}))) AS score FROM ({scoring_sql})"


def join_features(data_dir, scored: pa.Table):
    return (
        scored.to_pandas()
        .drop_duplicates()
        .merge(query_duckdb(data_dir, SCORING_TABLE).to_pandas())
    )


def new_pair_auc(data_dir, scored: pa.Table) -> float:
    """Return the AUC with pairs that have no history as the positive class.

    The purchase label favours these pairs, so any useful model ranks them first.
    """
    joined_pdf = join_features(data_dir, scored)
    return brute_force.auc(
        joined_pdf.f1 + joined_pdf.f2 + joined_pdf.f6 == 0, joined_pdf.score
    )


def assert_scores_every_candidate(data_dir, table: pa.Table, min_auc: float) -> None:
    assert_same_rows(
        table.select(CANDIDATES.names), query_duckdb(data_dir, "FROM candidates")
    )
    distinct_rows = table.group_by([*KEY_COLUMNS.split(", "), "score"]).aggregate([])
    assert table["submitted_rows"].unique().to_pylist() == [len(distinct_rows)]
    (validation_auc,) = table["validation_auc"].unique().to_pylist()
    assert validation_auc >= min_auc


@pytest.fixture(scope="module")
def delivered_submission(small_dir, tmp_path_factory) -> pa.Table:
    data_dir = tmp_path_factory.mktemp("loaded")
    for name, sql in (
        ("coupon_log", LOADED_LOG_LINES),
        ("candidates", LOADED_CANDIDATE_LINES),
    ):
        pq.write_table(
            query_duckdb(small_dir, sql).drop(["file_id", "line_no"]),
            data_dir / f"{name}.parquet",
        )
    return query_duckdb(str(data_dir), logistic_sql(str(data_dir)))


def test_deliveries_to_submission_matches_reference(
    spark, small_dir, delivered_submission
):
    actual = deliveries.deliveries_to_submission(spark, small_dir).toArrow()
    assert_same_rows(actual, delivered_submission, tolerance=1e-7)


def test_pipeline_reruns_only_failed_stage_after_each_crash(
    spark, small_dir, tmp_path, monkeypatch, delivered_submission
):
    calls = []

    def inject_crash_after(name):
        original_method = getattr(DeliveryRun, name)

        def run_and_crash_once(self, *args):
            original_method(self, *args)
            calls.append(name)
            if calls.count(name) == 1:
                raise SimulatedCrash

        monkeypatch.setattr(DeliveryRun, name, run_and_crash_once)

    stages = ["_load", "_build_features", "_fit", "_validate", "_score"]
    input_paths = [f"{small_dir}/{name}_lines.parquet" for name in ("log", "candidate")]
    pipeline = DeliveryRun(spark, *input_paths, str(tmp_path))
    for name in stages:
        inject_crash_after(name)
    for _ in stages:
        with pytest.raises(SimulatedCrash):
            pipeline.run()
    assert pipeline.run() == pipeline.run()
    assert calls == ["_load"] + [name for name in stages for _ in range(2)]
    assert_same_rows(
        pipeline.submission().toArrow(), delivered_submission, tolerance=1e-7
    )

    earlier_split = Split(None, date(2016, 3, 1), date(2016, 3, 15), date(2016, 4, 15))
    DeliveryRun(
        spark, *input_paths, str(tmp_path), Calendar(training=earlier_split)
    ).run()
    assert calls[-5:] == stages

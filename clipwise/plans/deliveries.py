"""Resumable end-to-end pipeline from raw input lines to the submission."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clipwise.models.linear import LinearModel, fit_logistic
from clipwise.plans.evaluation import RankingMetrics, evaluate_model
from clipwise.plans.feature_files import write_feature_files
from clipwise.plans.ingestion import QUARANTINE, ROWS, load_lines
from clipwise.plans.submissions import submission_rows
from clipwise.schemas import CANDIDATES, DELIVERED_LINES, DOUBLE, LOG, LONG, layout
from clipwise.session import create_local_dataframe
from clipwise.sources import csv_files, folders
from clipwise.sources.scratch import create_temp_dir
from clipwise.sources.tables import replace_table, table_path
from clipwise.splits import DEFAULT_CALENDAR, Calendar

_METRICS_SCHEMA = layout(
    n_rows=LONG, positives=LONG, auc=DOUBLE, scored_groups=LONG, mean_auc=DOUBLE
)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryRun:
    """Pipeline of ingestion, feature engineering, training, validation and scoring stages.

    Each stage reads the persisted output of its upstream stages.
    """

    spark: SparkSession
    log_lines_path: str
    candidate_lines_path: str
    output_dir: str
    calendar: Calendar = DEFAULT_CALENDAR

    def run(self) -> RankingMetrics:
        """Run the stages that have not completed for the current inputs and calendar.

        A completed stage writes a marker file to each of its outputs, named with a hash of the
        inputs and calendar. Overwriting an output removes its marker, so stale results are never
        reused after the inputs change.
        """
        input_paths = (self.log_lines_path, self.candidate_lines_path)
        fingerprint = repr(
            [
                self.calendar,
                *(folders.fingerprint(self.spark, path) for path in input_paths),
            ]
        )
        marker_name = (
            "_finished-" + hashlib.sha256(fingerprint.encode()).hexdigest()[:16]
        )
        for stage_name, outputs, run_stage in self._stages():
            marker_paths = [
                self._path(stage_name, *output, marker_name) for output in outputs
            ]
            if all(folders.exists(self.spark, path) for path in marker_paths):
                _LOG.info("keeping the finished stage '%s'", stage_name)
                continue
            run_stage()
            for path in marker_paths:
                folders.touch(self.spark, path)
        return RankingMetrics(*self.spark.read.parquet(self._path("quality")).first())

    def submission(self) -> DataFrame:
        """Read the submission written by the pipeline."""
        return csv_files.read_submission(self.spark, self._path("submission"))

    def _stages(
        self,
    ) -> list[tuple[str, Sequence[tuple[str, ...]], Callable[[], None]]]:
        """Return a (directory name, relative output paths, callable) tuple for each stage."""
        ingestion_outputs = [(ROWS,), (QUARANTINE,)]
        root_output = [()]
        load_candidates = partial(
            self._load, self.candidate_lines_path, CANDIDATES, "candidates"
        )
        return [
            (
                "log",
                ingestion_outputs,
                partial(self._load, self.log_lines_path, LOG, "log"),
            ),
            ("candidates", ingestion_outputs, load_candidates),
            (
                "features",
                list(zip(csv_files.FEATURE_FILE_SCHEMAS)),
                self._build_features,
            ),
            ("model", root_output, self._fit),
            ("quality", root_output, self._validate),
            ("submission", root_output, self._score),
        ]

    def _load(self, path: str, schema: StructType, stage_name: str) -> None:
        load_lines(
            self.spark.read.schema(DELIVERED_LINES).parquet(path),
            schema,
            self._path(stage_name),
        )

    def _build_features(self) -> None:
        log_df = self.spark.read.schema(LOG).parquet(self._path("log", ROWS))
        candidates_df = self.spark.read.schema(CANDIDATES).parquet(
            self._path("candidates", ROWS)
        )
        write_feature_files(
            log_df, candidates_df, self._path("features"), self.calendar
        )

    def _fit(self) -> None:
        fit_logistic(self._features("training")).save(self.spark, self._path("model"))

    def _validate(self) -> None:
        metrics = evaluate_model(
            "logistic", self._model(), self._features("validation")
        )
        replace_table(
            create_local_dataframe(self.spark, [astuple(metrics)], _METRICS_SCHEMA),
            self._path("quality"),
        )

    def _score(self) -> None:
        submission_df = submission_rows(self._model(), self._features("scoring"))
        csv_files.write_submission(submission_df, self._path("submission"))

    def _model(self) -> LinearModel:
        return LinearModel.load(self.spark, self._path("model"))

    def _features(self, table_name: str) -> DataFrame:
        return csv_files.read_feature_table(
            self.spark, self._path("features"), table_name
        )

    def _path(self, *parts: str) -> str:
        return folders.join_path(self.output_dir, *parts)


def deliveries_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logistic regression submission using only the raw input lines."""
    input_paths = (
        table_path(data_dir, name) for name in ("log_lines", "candidate_lines")
    )
    pipeline = DeliveryRun(spark, *input_paths, create_temp_dir(spark, "deliveries"))
    pipeline.run()
    return pipeline.submission()

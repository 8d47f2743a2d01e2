"""Command-line interface with one subcommand per job."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clipwise import plans, schemas
from clipwise.models import trees
from clipwise.models.contenders import CONTENDERS
from clipwise.models.tuning import Grid
from clipwise.plans import (
    backfills,
    experiments,
    feature_files,
    ingestion,
    model_selection,
    questions,
    submissions,
)
from clipwise.plans.deliveries import DeliveryRun
from clipwise.plans.pair_counts import PairCountStore
from clipwise.session import build_session
from clipwise.sources.csv_files import FEATURE_FILE_SCHEMAS, read_feature_table
from clipwise.sources.folders import join_path
from clipwise.sources.scratch import materialize
from clipwise.splits import DEFAULT_CALENDAR, Calendar, Split
from clipwise.streaming import loading, scoring, totals
from clipwise.streaming.arrivals import await_queries, read_file_stream

Job = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = Callable[[ArgumentParser], object]

_CLASSIFIERS = {
    "logistic": submissions.submit_classifier,
    "svm": submissions.submit_redemption_svm,
    "random-forest": partial(
        submissions.submit_classifier, fit=trees.fit_random_forest
    ),
    "boosted-trees": submissions.submit_boosted,
}
_LINE_LAYOUTS = {"log": schemas.LOG, "candidates": schemas.CANDIDATES}
_TOTALS = {
    "user-profiles": totals.USER_PROFILES,
    "merchant-days": totals.MERCHANT_DAILY_TOTALS,
    "model-days": totals.MODEL_DAILY_TOTALS,
}
_SHOWN_ROWS = 50
_COMMANDS: dict[str, tuple[Job, Sequence[Argument]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it returns a DataFrame, write it to ``--out`` or show its first rows."""
    parser = ArgumentParser(
        prog="clipwise", description="Coupon-redemption analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for add_argument in arguments:
            add_argument(subparser)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clipwise").setLevel(logging.INFO)
    result_df = _COMMANDS[args.command][0](build_session(), args)
    if result_df is not None and args.out:
        result_df.write.parquet(args.out)
    elif result_df is not None:
        result_df.show(_SHOWN_ROWS, truncate=40)


def get_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public :mod:`clipwise.plans` functions that take ``spark, data_dir``, by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = (import_module(info.name) for info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _register_command(name: str, *arguments: Argument) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arguments
        return job

    return register


def _arg(name: str, help_text: str, **options: object) -> Argument:
    return lambda parser: parser.add_argument(name, help=help_text, **options)


def _split(text: str) -> Split:
    start, *other_dates = text.split(",")
    return Split(
        date.fromisoformat(start) if start else None,
        *map(date.fromisoformat, other_dates),
    )


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(args.training, args.validation, args.scoring)


def _grid(args: Namespace) -> Grid:
    return Grid(args.trees, args.depths, args.rates, args.row_shares)


_OUT = _arg("--out", "new Parquet folder for the resulting rows")
_OUTPUT_DIR = _arg("output_dir", "folder for the job's tables")
_FEATURE_DIR = _arg(
    "feature_dir", "folder of the training, validation and scoring files"
)
_SUBMISSION = _arg("submission", "folder for the submission CSV")
_LOG_TABLE = _arg("log", "the coupon log as Parquet")
_LINES = _arg("lines", "delivered lines as Parquet")
_DATA_DIR = _arg("data_dir", "folder of <table>.parquet")
_INBOX = _arg("inbox", "folder in which Parquet files arrive")
_SERVING_DIR = _arg("serving_dir", "folder of the stored profiles and model")
_TRIGGER_INTERVAL = _arg(
    "--every", "poll at this interval, such as '1 minute', instead of catching up once"
)
_LAYOUT = _arg("--layout", "what the lines hold", choices=_LINE_LAYOUTS, default="log")
_MODEL_PATH = _arg("model_path", "folder of the saved boosted model")
_GRID = [
    _arg("--trees", "numbers of trees", type=int, nargs="+", default=Grid.trees),
    _arg("--depths", "tree depths", type=int, nargs="+", default=Grid.depths),
    _arg("--rates", "learning rates", type=float, nargs="+", default=Grid.rates),
    _arg(
        "--row-shares",
        "shares of rows per tree",
        type=float,
        nargs="+",
        default=Grid.row_shares,
    ),
]
_CALENDAR = [
    _arg(
        f"--{name}",
        "ISO dates [START],CUTOFF,LABEL_START,LABEL_END",
        type=_split,
        default=getattr(DEFAULT_CALENDAR, name),
    )
    for name in FEATURE_FILE_SCHEMAS
]


@_register_command(
    "build-features",
    _arg("log", "the coupon log as headerless CSV"),
    _arg("candidates", "the coupons to be scored as headerless CSV"),
    _FEATURE_DIR,
    _arg("--multiline", "allow line breaks in quoted text", action="store_true"),
    *_CALENDAR,
)
def _build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the training, validation and scoring feature files from the log and candidates."""
    feature_files.prepare_features(
        spark,
        args.log,
        args.candidates,
        args.feature_dir,
        _build_calendar(args),
        args.multiline,
    )


@_register_command(
    "submit",
    _FEATURE_DIR,
    _SUBMISSION,
    _arg("--model", "the classifier", choices=_CLASSIFIERS, default="logistic"),
)
def _submit(spark: SparkSession, args: Namespace) -> None:
    """Fit and validate a classifier, then write a predicted probability for each new coupon."""
    _CLASSIFIERS[args.model](spark, args.feature_dir, args.submission)


@_register_command(
    "submit-stacked",
    _FEATURE_DIR,
    _OUTPUT_DIR,
    _arg("--models", "the models", choices=CONTENDERS, nargs="+", default=CONTENDERS),
)
def _submit_stacked(spark: SparkSession, args: Namespace) -> None:
    """Fit models on the combined training and validation sets and write a submission per model."""
    submissions.submit_stacked_models(
        spark, args.feature_dir, args.output_dir, args.models
    )


@_register_command("submit-ridge", _FEATURE_DIR, _SUBMISSION)
def _submit_ridge(spark: SparkSession, args: Namespace) -> None:
    """Validate a ridge model, refit it on the training and validation sets and write its scores."""
    submissions.submit_stacked_ridge(spark, args.feature_dir, args.submission)


@_register_command(
    "submit-with-fallback",
    _LOG_TABLE,
    _arg("candidates", "the coupons to be scored as Parquet"),
    _SUBMISSION,
    _arg("--cold-score", "the score of pairs without history", type=float, default=0.0),
    *_CALENDAR,
)
def _submit_with_fallback(spark: SparkSession, args: Namespace) -> None:
    """Write logistic regression scores for known pairs and a constant for cold-start pairs."""
    log_df = spark.read.parquet(args.log)
    candidates_df = spark.read.parquet(args.candidates)
    submissions.submit_with_fallback(
        log_df, candidates_df, args.submission, args.cold_score, _build_calendar(args)
    )


@_register_command(
    "deliveries",
    _arg("log_lines", "delivered log lines as Parquet"),
    _arg("candidate_lines", "delivered candidate lines as Parquet"),
    _OUTPUT_DIR,
    *_CALENDAR,
)
def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the end-to-end pipeline from raw lines to the submission."""
    DeliveryRun(
        spark,
        args.log_lines,
        args.candidate_lines,
        args.output_dir,
        _build_calendar(args),
    ).run()


@_register_command("tune", _FEATURE_DIR, *_GRID, _OUT)
def _tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate a grid of boosted classifiers and evaluate the best on the validation set."""
    results_df = model_selection.tune_boosting(spark, args.feature_dir, _grid(args))
    return results_df.sort("mean_auc", ascending=False)


@_register_command("tune-and-save", _FEATURE_DIR, _MODEL_PATH, *_GRID, _OUT)
def _tune_and_save(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save the best boosted classifier from a grid search and score the validation set with it."""
    return model_selection.tune_and_predict(
        spark, args.feature_dir, _grid(args), args.model_path
    )


@_register_command(
    "predict",
    _MODEL_PATH,
    _FEATURE_DIR,
    _arg("--file", "the feature file", choices=FEATURE_FILE_SCHEMAS, default="scoring"),
    _OUT,
)
def _predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a feature file with a saved boosted classifier."""
    return model_selection.predict_with_saved(
        spark, args.model_path, args.feature_dir, args.file
    )


@_register_command("compare", _FEATURE_DIR, _OUT)
def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank nine linear and tree models by validation AUC."""
    feature_dfs = (
        read_feature_table(spark, args.feature_dir, name)
        for name in ("training", "validation")
    )
    return model_selection.compare_models(*map(materialize, feature_dfs))


@_register_command(
    "rank",
    _arg("train", "labelled CSV with a header, to fit on"),
    _arg("test", "labelled CSV with a header, to score"),
    _OUT,
)
def _rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train a boosted pairwise ranker on one feature CSV and score another."""
    return experiments.run_ranker(spark, args.train, args.test)


@_register_command(
    "holdout",
    _arg("table", "labelled CSV with a header"),
    _arg("--test-share", "share of the rows to hold out", type=float, default=0.5),
    _arg("--seed", "seed of the split", type=int, default=0),
    _OUT,
)
def _holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate a boosted model on a random train/test split of a feature CSV."""
    return experiments.run_holdout(spark, args.table, args.test_share, args.seed)


@_register_command(
    "shifted-tables",
    _LOG_TABLE,
    _OUTPUT_DIR,
    _arg(
        "--shifts", "shifts in days", type=int, nargs="+", default=feature_files.SHIFTS
    ),
)
def _shifted_tables(spark: SparkSession, args: Namespace) -> None:
    """Write one labelled table per date shift of the validation split."""
    log_df = spark.read.parquet(args.log).select(*schemas.LOG.names)
    feature_files.write_shifted_tables(log_df, args.output_dir, args.shifts)


@_register_command(
    "load-lines",
    _LINES,
    _OUTPUT_DIR,
    _LAYOUT,
    _arg(
        "--strict", "refuse every file that has a malformed line", action="store_true"
    ),
)
def _load_lines(spark: SparkSession, args: Namespace) -> None:
    """Load raw lines into a typed table and quarantine malformed records."""
    load = ingestion.load_clean_files if args.strict else ingestion.load_lines
    load(spark.read.parquet(args.lines), _LINE_LAYOUTS[args.layout], args.output_dir)


@_register_command(
    "load-feature-files", _arg("files", "file_id and csv_text as Parquet"), _OUTPUT_DIR
)
def _load_feature_files(spark: SparkSession, args: Namespace) -> None:
    """Load labelled CSV text with arbitrary feature columns defined by each file's header."""
    ingestion.load_feature_texts(spark.read.parquet(args.files), args.output_dir)


@_register_command("store-events", _LOG_TABLE, _OUTPUT_DIR, _OUT)
def _store_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the log partitioned by event class and month."""
    return ingestion.store_events(spark.read.parquet(args.log), args.output_dir)


@_register_command(
    "merge-counts",
    _LINES,
    _OUTPUT_DIR,
    _arg("--log", "Parquet log to start a new table from"),
)
def _merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge raw log lines into the stored user-merchant pair counts."""
    store = PairCountStore(spark, args.output_dir)
    if args.log:
        store.initialise(spark.read.parquet(args.log))
    store.merge(spark.read.parquet(args.lines))


@_register_command("stream-lines", _INBOX, _OUTPUT_DIR, _LAYOUT, _TRIGGER_INTERVAL)
def _stream_lines(spark: SparkSession, args: Namespace) -> None:
    """Ingest a stream of raw lines with exactly-once semantics."""
    lines_df = read_file_stream(spark, args.inbox, schemas.DELIVERED_LINES)
    schema = _LINE_LAYOUTS[args.layout]
    await_queries(
        loading.load_arriving_lines(lines_df, args.output_dir, args.every, schema)
    )


@_register_command(
    "stream-totals",
    _arg("kind", "the totals", choices=_TOTALS),
    _INBOX,
    _OUTPUT_DIR,
    _TRIGGER_INTERVAL,
)
def _stream_totals(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update user profiles, daily merchant counts or daily model accuracy."""
    job = _TOTALS[args.kind]
    await_queries(
        job.maintain(
            read_file_stream(spark, args.inbox, job.schema), args.output_dir, args.every
        )
    )


@_register_command("prepare-serving", _LOG_TABLE, _SERVING_DIR, *_CALENDAR)
def _prepare_serving(spark: SparkSession, args: Namespace) -> None:
    """Save the profiles and the logistic regression model used by the scoring streams."""
    backfills.prepare_serving(
        spark.read.parquet(args.log), args.serving_dir, _build_calendar(args)
    )


@_register_command(
    "stream-features", _INBOX, _SERVING_DIR, _OUTPUT_DIR, _TRIGGER_INTERVAL
)
def _stream_features(spark: SparkSession, args: Namespace) -> None:
    """Enrich a stream of candidates with the 22 features."""
    candidates_df = read_file_stream(spark, args.inbox, schemas.CANDIDATES)
    profiles_path = join_path(args.serving_dir, backfills.PROFILES)
    await_queries(
        scoring.enrich_arriving_candidates(
            candidates_df, profiles_path, args.output_dir, args.every
        )
    )


@_register_command(
    "stream-scores", _INBOX, _SERVING_DIR, _OUTPUT_DIR, _TRIGGER_INTERVAL
)
def _stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of candidates and write a deduplicated submission."""
    candidates_df = read_file_stream(spark, args.inbox, schemas.CANDIDATES)
    artifact_paths = (
        join_path(args.serving_dir, name)
        for name in (backfills.PROFILES, backfills.MODEL)
    )
    await_queries(
        scoring.score_arriving_candidates(
            candidates_df, *artifact_paths, args.output_dir, args.every
        )
    )


@_register_command(
    "sql",
    _DATA_DIR,
    _arg("text", f"SQL over {', '.join(questions.NAMED_TABLES)}"),
    _OUT,
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an ad hoc SQL query against the log, candidate and feature tables."""
    return questions.adhoc_sql(spark, args.data_dir, args.text)


@_register_command(
    "report",
    _arg("name", "%(choices)s", choices=get_reports(), metavar="name"),
    _DATA_DIR,
    _OUT,
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named table, report or model job on a data directory."""
    return get_reports()[args.name](spark, args.data_dir)

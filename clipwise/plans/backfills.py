"""Backfills that replay a data directory's tables through the streaming jobs in batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clipwise.models.linear import fit_logistic
from clipwise.operators.features import training_table
from clipwise.operators.profiles import build_window_profiles
from clipwise.schemas import SCORING, SUBMISSION
from clipwise.session import run_concurrently
from clipwise.sources.folders import join_path
from clipwise.sources.scratch import create_temp_dir
from clipwise.sources.tables import read_candidate_table, read_log_table, read_table
from clipwise.splits import DEFAULT_CALENDAR, Calendar
from clipwise.streaming import loading, scoring, totals
from clipwise.streaming.arrivals import replay

PROFILES, MODEL = "profiles", "model"


def prepare_serving(
    log_df: DataFrame, output_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Build and save the ``profiles`` and logistic ``model`` used by the scoring streams."""
    spark = log_df.sparkSession

    def save_model() -> None:
        fit_logistic(training_table(log_df, calendar.training)).save(
            spark, join_path(output_dir, MODEL)
        )

    save_profiles = partial(
        build_window_profiles(log_df, calendar.scoring).save,
        join_path(output_dir, PROFILES),
    )
    run_concurrently(spark, [save_model, save_profiles])


def stream_load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log lines as a stream and return the typed table."""
    output_dir = create_temp_dir(spark, "stream")
    job = partial(loading.load_arriving_lines, output_dir=output_dir)
    replay(read_table(spark, data_dir, "log_lines"), job)
    return loading.read_loaded_lines(spark, output_dir)


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's seven features from the log stream."""
    return _read_final_totals(totals.USER_PROFILES, read_log_table(spark, data_dir))


def stream_merchant_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issued coupons, redemptions and non-coupon purchases per merchant and day.

    Events may arrive out of order.
    """
    return _read_final_totals(
        totals.MERCHANT_DAILY_TOTALS, read_log_table(spark, data_dir)
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute accuracy and mean score per model and day from streamed scores."""
    return _read_final_totals(
        totals.MODEL_DAILY_TOTALS, read_table(spark, data_dir, "past_scores")
    )


def stream_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table by enriching the candidate stream with saved profiles."""
    output_dir = create_temp_dir(spark, "stream")
    profile_dir = join_path(output_dir, PROFILES)
    build_window_profiles(read_log_table(spark, data_dir)).save(profile_dir)
    job = partial(
        scoring.enrich_arriving_candidates,
        profile_dir=profile_dir,
        output_dir=output_dir,
    )
    replay(read_candidate_table(spark, data_dir), job)
    return scoring.read_batches(spark, output_dir, SCORING)


def stream_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the submission by scoring the candidate stream with a saved logistic model."""
    output_dir = create_temp_dir(spark, "stream")
    prepare_serving(read_log_table(spark, data_dir), output_dir)
    job = partial(
        scoring.score_arriving_candidates,
        profile_dir=join_path(output_dir, PROFILES),
        model_path=join_path(output_dir, MODEL),
        output_dir=output_dir,
    )
    replay(read_candidate_table(spark, data_dir), job)
    return scoring.read_batches(spark, output_dir, SUBMISSION)


def _read_final_totals(job: totals.RunningTotals, source_df: DataFrame) -> DataFrame:
    output_dir = create_temp_dir(source_df.sparkSession, "stream")
    replay(source_df, partial(job.maintain, output_dir=output_dir))
    return job.read(source_df.sparkSession, output_dir)

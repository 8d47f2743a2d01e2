"""Build feature tables and profiles from a data directory using the default split calendar."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clipwise.operators import candidates, features
from clipwise.operators.profiles import (
    compute_trailing_merchant_features,
    build_window_profiles,
    build_window_user_profiles,
)
from clipwise.operators.sampling import holdout_split
from clipwise.operators.tables import union_tables
from clipwise.schemas import LABELLED
from clipwise.session import run_concurrently
from clipwise.sources.scratch import materialize
from clipwise.sources.tables import read_candidate_table, read_log_table


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in the training split with its 22 features and purchase label."""
    return features.training_table(read_log_table(spark, data_dir))


def validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled table for the month after training, with features from its own window."""
    return features.validation_table(read_log_table(spark, data_dir))


def scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newly issued coupon with its 22 features."""
    return features.scoring_table(*_read_log_and_candidates(spark, data_dir))


def scoring_table_candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table using only the history of the user-merchant pairs being scored."""
    log_df, candidates_df = _read_log_and_candidates(spark, data_dir)
    return features.add_features(
        candidates_df, candidates.build_candidate_pair_profiles(log_df, candidates_df)
    )


def warm_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows whose user-merchant pair has prior history."""
    log_df, candidates_df = _read_log_and_candidates(spark, data_dir)
    return candidates.get_warm_candidates(candidates_df, build_window_profiles(log_df))


def cold_start_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring rows for unseen pairs, tagged by whether the user and merchant are known."""
    log_df, candidates_df = _read_log_and_candidates(spark, data_dir)
    return candidates.get_cold_candidates(candidates_df, build_window_profiles(log_df))


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidates by available history to quantify the cold-start problem."""
    log_df, candidates_df = _read_log_and_candidates(spark, data_dir)
    return candidates.summarize_coverage(candidates_df, build_window_profiles(log_df))


def pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features per user-merchant pair over the scoring window."""
    return build_window_profiles(read_log_table(spark, data_dir)).pairs


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coupon and purchase features per user over the scoring window."""
    return build_window_user_profiles(read_log_table(spark, data_dir))


def merchant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant issuance, redemption and non-coupon sales features in the scoring window."""
    return build_window_profiles(read_log_table(spark, data_dir)).merchants


def merchant_trailing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's five trailing 90-day features for every day it had an event."""
    return compute_trailing_merchant_features(read_log_table(spark, data_dir))


def fifteen_day_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupons issued after the training cutoff, labelled by redemption within 15 days."""
    return features.build_redemption_table(read_log_table(spark, data_dir))


def features_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issued coupon with point-in-time features as of the day before receipt."""
    return features.build_point_in_time_table(read_log_table(spark, data_dir))


def stacked_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and validation tables and assign a random half to the test set."""
    log_df = read_log_table(spark, data_dir)
    builders = {
        "validation": features.validation_table,
        "training": features.training_table,
    }
    combined_df = union_tables(
        {name: builder(log_df, copy="copy") for name, builder in builders.items()},
        "source",
    )
    return holdout_split(combined_df, key=["source", *LABELLED.names, "copy"]).drop(
        "copy"
    )


def build_labelled_tables(log_df: DataFrame) -> list[DataFrame]:
    """Build the training and validation tables for jobs that read each only once."""
    builders = (features.training_table, features.validation_table)
    return run_concurrently(
        log_df.sparkSession, [partial(builder, log_df) for builder in builders]
    )


def materialize_labelled_tables(log_df: DataFrame) -> list[DataFrame]:
    """Materialize the training and validation tables in temporary storage for repeated reads."""

    def build_and_materialize(builder) -> DataFrame:
        return materialize(builder(log_df))

    builders = (features.training_table, features.validation_table)
    return run_concurrently(
        log_df.sparkSession,
        [partial(build_and_materialize, builder) for builder in builders],
    )


def _read_log_and_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_log_table(spark, data_dir), read_candidate_table(spark, data_dir)

"""Warm/cold-start splits, history filters and profile coverage for scoring candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwise.operators.events import count_events, filter_split_window
from clipwise.operators.features import add_count_features, add_features
from clipwise.operators.profiles import Profiles, build_profiles_from_pairs
from clipwise.operators.skew import find_hot_keys, salted_join
from clipwise.operators.tables import distinct_keys
from clipwise.schemas import MERCHANT_KEYS, PAIR_KEYS, USER_KEYS
from clipwise.sources.scratch import materialize
from clipwise.splits import SCORING, Split


def is_warm() -> Column:
    """Return whether the row's user-merchant pair has history, based on the ``known`` column."""
    return F.col("known") == "pair"


def filter_candidate_history(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the log rows whose user-merchant pair appears in ``candidates``."""
    return salted_join(
        log, distinct_keys(candidates, PAIR_KEYS), PAIR_KEYS, "left_semi"
    )


def exclude_candidate_history(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the log rows whose user-merchant pair does not appear in ``candidates``."""
    return salted_join(
        log, distinct_keys(candidates, PAIR_KEYS), PAIR_KEYS, "left_anti"
    )


def build_candidate_pair_profiles(
    log: DataFrame, candidates: DataFrame, split: Split = SCORING
) -> Profiles:
    """Build profiles from the events in the split's window, restricted to candidate pairs.

    The semi join runs after aggregation, when both sides have one row per pair.
    """
    counts = count_events(filter_split_window(log, split), PAIR_KEYS, split.cutoff)
    candidate_counts = counts.join(
        distinct_keys(candidates, PAIR_KEYS), list(PAIR_KEYS), "left_semi"
    )
    return build_profiles_from_pairs(materialize(candidate_counts))


def get_warm_candidates(candidates: DataFrame, profiles: Profiles) -> DataFrame:
    """Return candidates that have a pair profile, with their features."""
    return add_features(candidates, profiles, warm=True)


def get_cold_candidates(candidates: DataFrame, profiles: Profiles) -> DataFrame:
    """Return candidates that have no pair profile, with fallback features and ``known``."""
    return add_features(candidates, profiles, with_known=True, warm=False)


def summarize_coverage(candidates: DataFrame, profiles: Profiles) -> DataFrame:
    """Count candidates, pairs, users and merchants for each of the five values of ``known``."""
    hot_keys = find_hot_keys(candidates, USER_KEYS, MERCHANT_KEYS) | {PAIR_KEYS: {}}
    pairs = candidates.groupBy(*PAIR_KEYS).agg(F.count("*").alias("n_rows"))
    return (
        add_count_features(pairs, profiles, hot_keys)
        .groupBy("known")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("pairs"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())
        )
    )

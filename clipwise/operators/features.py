"""Feature table builders that add the 22 features to log rows or scoring candidates."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwise.functions.events import (
    FAST_REDEMPTION_DAYS,
    in_window,
    purchase_label,
    redemption_label,
)
from clipwise.functions.features import (
    MERCHANT_COUNTS,
    PAIR_COUNTS,
    USER_COUNTS,
    merchant_ratios,
    offer_terms,
    pair_ratios,
    user_ratios,
)
from clipwise.operators.events import (
    event_count_conditions,
    filter_history_as_of,
    filter_issued_coupons,
    filter_split_window,
)
from clipwise.operators.profiles import (
    Profiles,
    build_profiles_as_of,
    build_point_in_time_profiles,
    build_window_profiles,
)
from clipwise.operators.skew import (
    SALT_SOURCE_COLUMN,
    HotKeys,
    max_broadcast_rows,
    ensure_min_parallelism,
    find_hot_keys,
    is_hot_key,
    partial_broadcast_join,
    salted_join,
    trim_salt_source,
    with_salt_source,
)
from clipwise.operators.tables import has_more_rows, number_copies, columns_except
from clipwise.schemas import FEATURES, MERCHANT_KEYS, PAIR_KEYS, USER_KEYS
from clipwise.sources.scratch import materialize
from clipwise.splits import SCORING, TRAINING, VALIDATION, Split

# Profiles of a log up to this size are usually broadcast, so joining them needs no shuffle.
SMALL_LOG_ROWS = 250_000


def add_count_features(
    rows: DataFrame, profiles: Profiles, hot: HotKeys, warm: bool | None = None
) -> DataFrame:
    """Add the eleven count features (0 without history) and the ``known`` coverage column.

    ``known`` is 'pair' if the user-merchant pair has a profile. Otherwise it is 'both', 'user',
    'merchant' or 'neither', depending on which profiles exist. If ``warm`` is set, only rows with
    (True) or without (False) a pair profile are kept, before the user and merchant joins.
    """
    all_counts = (PAIR_COUNTS, USER_COUNTS, MERCHANT_COUNTS)
    for (keys, table), counts in zip(
        profiles.keyed_tables().items(), all_counts, strict=True
    ):
        rows = salted_join(rows, table.select(*keys, *counts), keys, "left", hot)
        if counts is PAIR_COUNTS and warm is not None:
            rows = rows.filter(
                F.col("f1").isNotNull() if warm else F.col("f1").isNull()
            )
    has_pair, has_user, has_merchant = (
        F.col(name).isNotNull() for name in ("f1", "u1", "m1")
    )
    coverage = (
        F.when(has_pair, "pair")
        .when(has_user & has_merchant, "both")
        .when(has_user, "user")
        .when(has_merchant, "merchant")
        .otherwise("neither")
    )
    return rows.withColumn("known", coverage).fillna(
        0, [*PAIR_COUNTS, *USER_COUNTS, *MERCHANT_COUNTS]
    )


def add_features(
    rows: DataFrame,
    profiles: Profiles,
    with_known: bool = False,
    warm: bool | None = None,
) -> DataFrame:
    """Add the 22 features. Ratios are derived after the joins, so only counts are shuffled."""
    hot = find_hot_keys(rows, *profiles.keyed_tables())
    salted_df = trim_salt_source(
        ensure_min_parallelism(with_salt_source(rows), SALT_SOURCE_COLUMN), hot
    )
    features_df = add_count_features(salted_df, profiles, hot, warm).withColumns(
        _derived_features()
    )
    return features_df.select(
        *rows.columns, *FEATURES, *(["known"] if with_known else [])
    )


def training_table(
    log: DataFrame, split: Split = TRAINING, copy: str | None = None
) -> DataFrame:
    """Return the split's window with purchase labels and features computed over the whole log.

    ``copy`` names an optional column that holds a 0-based index among duplicate rows. It is
    computed before the feature columns widen the rows.
    """
    if has_more_rows(log, SMALL_LOG_ROWS):
        events = log.filter(
            reduce(or_, event_count_conditions(split.cutoff).values(), in_window(split))
        )
        rows = _with_self_history_features(events, split.cutoff, copy).filter(
            in_window(split)
        )
    else:
        rows = _with_history_features(
            _with_duplicate_index(filter_split_window(log, split), copy), log, split
        )
    return rows.withColumn("label", purchase_label(split.label_start))


def validation_table(
    log: DataFrame, split: Split = VALIDATION, copy: str | None = None
) -> DataFrame:
    """Return the split's window with purchase labels and features computed within that window."""
    return training_table(filter_split_window(log, split), split, copy)


def scoring_table(
    log: DataFrame, candidates: DataFrame, split: Split = SCORING
) -> DataFrame:
    """Return every candidate with features computed within the split's window.

    An unseen pair has zero pair features but still gets its user and merchant features.
    """
    return add_features(candidates, build_window_profiles(log, split))


def build_redemption_table(
    log: DataFrame, split: Split = TRAINING, days: int = FAST_REDEMPTION_DAYS
) -> DataFrame:
    """Return coupons issued in the split's label period, labelled by redemption within ``days``.

    All are received after the cutoff, so a coupon's receipt does not leak into its own features.
    """
    rows = _with_history_features(
        filter_issued_coupons(log, split.label_start, split.label_end), log, split
    )
    return rows.withColumn("label", redemption_label(days))


def build_point_in_time_table(
    log: DataFrame, days: int = FAST_REDEMPTION_DAYS
) -> DataFrame:
    """Return coupons with features as of the day before receipt, labelled by redemption in ``days``."""
    rows = add_features(filter_issued_coupons(log), build_point_in_time_profiles(log))
    return rows.withColumn("label", redemption_label(days))


def _with_history_features(
    rows: DataFrame, history: DataFrame, split: Split
) -> DataFrame:
    return add_features(
        rows,
        build_profiles_as_of(filter_history_as_of(history, split.cutoff), split.cutoff),
    )


def _with_duplicate_index(rows: DataFrame, copy: str | None) -> DataFrame:
    return materialize(number_copies(rows, copy)) if copy else rows


def _with_self_history_features(
    events: DataFrame, cutoff: date, copy: str | None
) -> DataFrame:
    """Add the 22 features to ``events``, using the same events as the history.

    Any shuffle by merchant runs first, while the rows are still narrow. The output is sorted by
    merchant within each partition to improve compression.
    """
    hot = find_hot_keys(events, PAIR_KEYS, USER_KEYS, MERCHANT_KEYS)
    merchants = build_profiles_as_of(
        filter_history_as_of(events, cutoff), cutoff
    ).merchants
    merchants = materialize(merchants.select(*MERCHANT_KEYS, *MERCHANT_COUNTS))
    if merchants.count() <= max_broadcast_rows(events.sparkSession):
        counts_df = _with_pair_and_user_counts(
            events, cutoff, hot, copy
        ).sortWithinPartitions(*MERCHANT_KEYS)
        counts_df = counts_df.join(F.broadcast(merchants), list(MERCHANT_KEYS), "left")
    else:
        weight = F.col("m1") + F.col("m3")
        counts_df = partial_broadcast_join(
            events, merchants, MERCHANT_KEYS, weight, hot
        )
        counts_df = _with_pair_and_user_counts(
            counts_df, cutoff, hot, copy
        ).sortWithinPartitions(*MERCHANT_KEYS)
    counts_df = counts_df.fillna(0, [*PAIR_COUNTS, *USER_COUNTS, *MERCHANT_COUNTS])
    features_df = counts_df.withColumns(_derived_features())
    return features_df.select(*events.columns, *([copy] if copy else []), *FEATURES)


def _with_pair_and_user_counts(
    events: DataFrame, cutoff: date, hot: HotKeys, copy: str | None
) -> DataFrame:
    """Add pair counts, user counts and the optional ``copy`` index with one shuffle by user.

    Hot users, whose rows are too many for one task, get their counts from salted joins instead.
    """
    conditions = event_count_conditions(cutoff)
    is_hot_user = is_hot_key(hot, USER_KEYS)
    has_ids = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull()
    regular_df = events.filter(~is_hot_user).repartition(*USER_KEYS)
    hot_df = events.filter(is_hot_user)
    profiles = build_profiles_as_of(hot_df, cutoff).keyed_tables()
    if copy:
        duplicate_window = Window.partitionBy(
            *PAIR_KEYS, *columns_except(events, PAIR_KEYS)
        ).orderBy(F.lit(0))
        regular_df = regular_df.withColumn(
            copy, F.row_number().over(duplicate_window).cast("long") - 1
        )
        hot_df = _with_duplicate_index(hot_df, copy) if hot[USER_KEYS] else hot_df
    for keys, counts in ((PAIR_KEYS, PAIR_COUNTS), (USER_KEYS, USER_COUNTS)):
        key_window = Window.partitionBy(*keys)
        regular_df = regular_df.withColumns(
            {
                name: F.count_if(has_ids & conditions[count_col]).over(key_window)
                for name, count_col in counts.items()
            }
        )
        lookup = profiles[keys].select(*keys, *counts)
        hot_df = salted_join(with_salt_source(hot_df), lookup, keys, "left", hot)
    return (
        regular_df.unionByName(hot_df.drop(SALT_SOURCE_COLUMN))
        if hot[USER_KEYS]
        else regular_df
    )


def _derived_features() -> dict[str, Column]:
    return pair_ratios() | offer_terms() | user_ratios() | merchant_ratios()

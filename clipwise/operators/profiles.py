"""Feature profiles aggregated from event history per user-merchant pair, user and merchant."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipwise.functions.features import (
    MERCHANT_COUNTS,
    PAIR_COUNTS,
    USER_COUNTS,
    merchant_ratios,
    pair_ratios,
    user_ratios,
)
from clipwise.operators.events import (
    COUNT_COLUMNS,
    sum_counts,
    count_daily_events,
    count_events,
    filter_split_window,
)
from clipwise.operators.ordering import so_far
from clipwise.operators.tables import distinct_keys
from clipwise.schemas import (
    MERCHANT_KEYS,
    MERCHANT_FEATURES,
    PAIR_KEYS,
    PAIR_FEATURES,
    USER_KEYS,
    USER_FEATURES,
)
from clipwise.session import run_concurrently
from clipwise.sources import folders
from clipwise.sources.tables import replace_table
from clipwise.splits import SCORING, Split

TRAILING_DAYS = 90
_TABLES = ("pairs", "users", "merchants")


@dataclass(frozen=True)
class Profiles:
    """Feature tables for pairs (f1 to f8), users (u1 to u7) and merchants (m1 to m5).

    Time-varying profiles list their additional key columns in ``also_by``.
    """

    pairs: DataFrame
    users: DataFrame
    merchants: DataFrame
    also_by: tuple[str, ...] = ()

    def keyed_tables(self) -> dict[tuple[str, ...], DataFrame]:
        """Return the three tables, indexed by their join keys."""
        tables = {
            PAIR_KEYS: self.pairs,
            USER_KEYS: self.users,
            MERCHANT_KEYS: self.merchants,
        }
        return {keys + self.also_by: table for keys, table in tables.items()}

    def narrowed_to(self, df: DataFrame) -> "Profiles":
        """Return only the profiles whose keys appear in ``df``.

        When ``df`` is small, Spark filters the stored profiles by key during the scan, whereas
        the outer join alone would shuffle the full tables.
        """
        filtered_tables = (
            table.join(distinct_keys(df, keys), list(keys), "left_semi")
            for keys, table in self.keyed_tables().items()
        )
        return Profiles(*filtered_tables, self.also_by)

    def save(self, path: str) -> None:
        """Write the three tables under ``path``, overwriting any existing ones."""
        run_concurrently(
            self.pairs.sparkSession,
            [
                partial(
                    replace_table, getattr(self, name), folders.join_path(path, name)
                )
                for name in _TABLES
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Profiles":
        """Read the profiles saved under ``path``."""
        pairs, users, merchants = (
            spark.read.parquet(folders.join_path(path, name)) for name in _TABLES
        )
        extra_keys = tuple(
            name for name in users.columns if name not in USER_KEYS + USER_FEATURES
        )
        return cls(pairs, users, merchants, extra_keys)


def compute_pair_features(
    counts: DataFrame, keys: Sequence[str] = PAIR_KEYS
) -> DataFrame:
    """Compute features f1 to f8 from event counts."""
    return (
        _rename_counts(counts, PAIR_COUNTS)
        .withColumns(pair_ratios())
        .select(*keys, *PAIR_FEATURES)
    )


def compute_user_features(
    counts: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    """Compute features u1 to u7 from event counts."""
    return (
        _rename_counts(counts, USER_COUNTS)
        .withColumns(user_ratios())
        .select(*keys, *USER_FEATURES)
    )


def compute_merchant_features(
    counts: DataFrame, keys: Sequence[str] = MERCHANT_KEYS
) -> DataFrame:
    """Compute features m1 to m5 from event counts."""
    renamed_df = _rename_counts(counts, MERCHANT_COUNTS)
    return renamed_df.withColumns(merchant_ratios()).select(*keys, *MERCHANT_FEATURES)


def build_profiles_as_of(history: DataFrame, cutoff: date) -> Profiles:
    """Build profiles for every pair, user and merchant in ``history`` as of the cutoff.

    User counts are rolled up from the pair counts and share their shuffle. The explicit not-null
    filter on both ids keeps the two plans identical, which Spark requires for exchange reuse.
    Merchant cardinality is low enough for map-side aggregation.
    """
    history = history.filter(
        F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull()
    )
    pair_counts = count_events(history, PAIR_KEYS, cutoff)
    return Profiles(
        compute_pair_features(pair_counts),
        compute_user_features(sum_counts(pair_counts, USER_KEYS)),
        compute_merchant_features(count_events(history, MERCHANT_KEYS, cutoff)),
    )


def build_window_profiles(log: DataFrame, split: Split = SCORING) -> Profiles:
    """Build profiles for every key in the split's window from its events up to the cutoff."""
    return build_profiles_as_of(filter_split_window(log, split), split.cutoff)


def build_window_user_profiles(log: DataFrame, split: Split = SCORING) -> DataFrame:
    """Build only the user profiles of :func:`build_window_profiles`, avoiding the shuffle by pair."""
    return compute_user_features(
        count_events(filter_split_window(log, split), USER_KEYS, split.cutoff)
    )


def build_profiles_from_pairs(pair_counts: DataFrame) -> Profiles:
    """Build profiles by rolling up pair counts to the user and merchant levels."""
    return Profiles(
        compute_pair_features(pair_counts),
        compute_user_features(sum_counts(pair_counts, USER_KEYS)),
        compute_merchant_features(sum_counts(pair_counts, MERCHANT_KEYS)),
    )


def build_point_in_time_profiles(log: DataFrame) -> Profiles:
    """Build profiles keyed by ``date_received``, using only events before that date.

    Events are pre-aggregated by day, so even a hot key has only one row per day in its window.
    """
    date_keys = ("date_received",)

    def count_prior_events(keys: Sequence[str]) -> DataFrame:
        cumulative_window = so_far(keys, "event_day")
        prior_counts = [
            (F.sum(name).over(cumulative_window) - F.col(name)).alias(name)
            for name in COUNT_COLUMNS
        ]
        date_received = F.when(F.col("received") > 0, F.col("event_day")).alias(
            *date_keys
        )
        counts = count_daily_events(log, keys).select(
            *keys, date_received, *prior_counts
        )
        return counts.filter(F.col(*date_keys).isNotNull())

    return Profiles(
        compute_pair_features(count_prior_events(PAIR_KEYS), PAIR_KEYS + date_keys),
        compute_user_features(count_prior_events(USER_KEYS), USER_KEYS + date_keys),
        compute_merchant_features(
            count_prior_events(MERCHANT_KEYS), MERCHANT_KEYS + date_keys
        ),
        also_by=date_keys,
    )


def compute_trailing_merchant_features(
    log: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute m1 to m5 over the trailing ``days`` calendar days for each event date (``as_of``)."""
    trailing_window = (
        Window.partitionBy(*MERCHANT_KEYS)
        .orderBy(F.unix_date("as_of"))
        .rangeBetween(1 - days, 0)
    )
    counts = (
        count_daily_events(log, MERCHANT_KEYS)
        .withColumnRenamed("event_day", "as_of")
        .withColumns(
            {name: F.sum(name).over(trailing_window) for name in COUNT_COLUMNS}
        )
    )
    return compute_merchant_features(counts, (*MERCHANT_KEYS, "as_of"))


def _rename_counts(counts: DataFrame, feature_to_count: Mapping[str, str]) -> DataFrame:
    return counts.withColumnsRenamed(
        {count_col: feature for feature, count_col in feature_to_count.items()}
    )

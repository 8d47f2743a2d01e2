"""Filters and aggregations for coupon log events. Rows are never deduplicated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise.functions.events import (
    FAST_REDEMPTION_DAYS,
    in_date_range,
    has_coupon,
    in_window,
    is_event,
    is_fast_redemption,
    is_non_coupon_purchase,
    is_redeemed,
    is_unredeemed,
)
from clipwise.splits import Split

COUNT_COLUMNS = ("received", "redeemed", "fast_redeemed", "plain")


def filter_redeemed_coupons(log: DataFrame) -> DataFrame:
    """Return coupons that were redeemed."""
    return log.filter(is_redeemed())


def filter_unredeemed_coupons(log: DataFrame) -> DataFrame:
    """Return coupons that were not redeemed."""
    return log.filter(is_unredeemed())


def filter_plain_purchases(log: DataFrame) -> DataFrame:
    """Return purchases made without a coupon."""
    return log.filter(is_non_coupon_purchase())


def filter_fast_redemptions(
    log: DataFrame, days: int = FAST_REDEMPTION_DAYS
) -> DataFrame:
    """Return coupons redeemed at most ``days`` days after receipt."""
    return log.filter(is_fast_redemption(days))


def filter_issued_coupons(
    log: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return coupons received within the inclusive date range, whether redeemed or not."""
    return log.filter(
        has_coupon() & in_date_range("date_received", start_date, end_date)
    )


def filter_split_window(log: DataFrame, split: Split) -> DataFrame:
    """Return events of all three types that fall within the split's window."""
    return log.filter(in_window(split))


def filter_history_as_of(log: DataFrame, cutoff: date) -> DataFrame:
    """Return rows with a coupon receipt or a purchase on or before the cutoff."""
    is_received = has_coupon() & in_date_range("date_received", None, cutoff)
    return log.filter(is_received | in_date_range("date_used", None, cutoff))


def event_count_conditions(
    cutoff: date | None = None, days: int = FAST_REDEMPTION_DAYS
) -> dict[str, Column]:
    """Map each name in ``COUNT_COLUMNS`` to the predicate for the rows it counts."""
    is_purchase = in_date_range("date_used", None, cutoff)
    return {
        "received": has_coupon() & in_date_range("date_received", None, cutoff),
        "redeemed": is_purchase & has_coupon(),
        "fast_redeemed": is_purchase & is_fast_redemption(days),
        "plain": is_purchase & ~has_coupon(),
    }


def count_events(
    log: DataFrame,
    keys: Sequence[str],
    cutoff: date | None = None,
    days: int = FAST_REDEMPTION_DAYS,
) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per key, up to an optional cutoff. Supports streaming input.

    A key whose events all fall after the cutoff is returned with zero counts.
    """
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in event_count_conditions(cutoff, days).items()
    ]
    return log.filter(is_event()).groupBy(*keys).agg(*counts)


def count_daily_events(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per key and ``event_day``. Supports streaming input.

    A coupon counts as received on ``date_received`` and as redeemed on ``date_used``.
    """
    event_dates = F.array(F.when(has_coupon(), F.col("date_received")), "date_used")
    is_purchase = F.col("step") == 1
    return (
        log.select("*", F.posexplode(event_dates).alias("step", "event_day"))
        .filter(F.col("event_day").isNotNull())
        .groupBy(*keys, "event_day")
        .agg(
            F.count_if(~is_purchase).alias("received"),
            F.count_if(is_purchase & has_coupon()).alias("redeemed"),
            F.count_if(is_purchase & is_fast_redemption()).alias("fast_redeemed"),
            F.count_if(is_purchase & ~has_coupon()).alias("plain"),
        )
    )


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``COUNT_COLUMNS`` per key."""
    return counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )

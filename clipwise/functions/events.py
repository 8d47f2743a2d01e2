"""Column expressions for event classification, date filtering and labelling of log rows."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipwise.splits import Split

# Maximum days from receipt to use for a redemption to count as fast.
FAST_REDEMPTION_DAYS = 15


def has_coupon() -> Column:
    """Return whether the row has a coupon, redeemed or not."""
    return F.col("coupon_id").isNotNull()


def has_purchase() -> Column:
    """Return whether the row is a purchase, with or without a coupon."""
    return F.col("date_used").isNotNull()


def is_event() -> Column:
    """Return whether the row belongs to one of the three event classes."""
    return has_coupon() | has_purchase()


def is_redeemed() -> Column:
    """Return whether the row is a redeemed coupon."""
    return has_coupon() & has_purchase()


def is_unredeemed() -> Column:
    """Return whether the row is an unredeemed coupon."""
    return has_coupon() & ~has_purchase()


def is_non_coupon_purchase() -> Column:
    """Return whether the row is a purchase without a coupon."""
    return ~has_coupon() & has_purchase()


def redemption_lag() -> Column:
    """Return the calendar days from receipt to use, or null if either date is null."""
    return F.datediff("date_used", "date_received")


def is_fast_redemption(days: int = FAST_REDEMPTION_DAYS) -> Column:
    """Return whether a coupon was redeemed at most ``days`` after receipt.

    Negative lags match; null lags do not.
    """
    return has_coupon() & (redemption_lag() <= days)


def event_class() -> Column:
    """Classify a row as 'redeemed', 'unredeemed' or 'plain'; null with no coupon or purchase."""
    return (
        F.when(is_redeemed(), "redeemed")
        .when(is_unredeemed(), "unredeemed")
        .when(is_non_coupon_purchase(), "plain")
    )


def event_date() -> Column:
    """Return the date used for split assignment: the purchase date, or else the receipt date."""
    return F.coalesce("date_used", "date_received")


def in_date_range(
    column: str, start_date: date | None, end_date: date | None
) -> Column:
    """Return whether the date is non-null and in the inclusive range. ``None`` means unbounded."""
    date_col = F.col(column)
    condition = date_col.isNotNull()
    if start_date is not None:
        condition &= date_col >= start_date
    if end_date is not None:
        condition &= date_col <= end_date
    return condition


def in_window(split: Split) -> Column:
    """Return whether the row is in the split's date window.

    Uses simple comparisons to allow predicate pushdown to the Parquet scan.
    """
    purchased_in_window = in_date_range("date_used", split.start, split.label_end)
    unredeemed_in_window = is_unredeemed() & in_date_range(
        "date_received", split.start, split.label_start
    )
    return purchased_in_window | unredeemed_in_window


def purchase_label(label_start: date) -> Column:
    """Return 1 for any purchase on or after ``label_start``, else 0."""
    return in_date_range("date_used", label_start, None).cast("int")


def redemption_label(days: int = FAST_REDEMPTION_DAYS) -> Column:
    """Return 1 for a coupon redeemed within ``days`` of receipt, else 0."""
    return F.when(is_fast_redemption(days), 1).otherwise(0)

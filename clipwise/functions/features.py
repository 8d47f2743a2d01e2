"""Definitions of the 22 features: eleven event counts, derived ratios and flags, offer terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipwise.functions.numbers import safe_divide
from clipwise.functions.offers import impute_distance, price_multiplier

# Feature column to event count mappings at the user-merchant, user and merchant levels.
PAIR_COUNTS = {"f1": "received", "f2": "redeemed", "f4": "fast_redeemed", "f6": "plain"}
USER_COUNTS = {"u1": "received", "u2": "redeemed", "u4": "plain", "u6": "fast_redeemed"}
MERCHANT_COUNTS = {"m1": "plain", "m2": "redeemed", "m3": "received"}

# Cap on a user's ratio of non-coupon purchases to redemptions.
PLAIN_PER_REDEMPTION_CAP = 100.0


def pair_ratios() -> dict[str, Column]:
    """Return the pair's redemption rate, fast-redemption share and any/repeat purchase flags."""
    purchases = F.col("f2") + F.col("f6")
    return {
        "f3": safe_divide(F.col("f2"), F.col("f1")),
        "f5": safe_divide(F.col("f4"), F.col("f2")),
        "f7": (purchases >= 1).cast("int"),
        "f8": (purchases >= 2).cast("int"),
    }


def offer_terms() -> dict[str, Column]:
    """Return the row-level distance band and price multiplier features."""
    return {
        "f9": impute_distance(F.col("distance")),
        "f10": price_multiplier(F.col("discount_rate")),
    }


def user_ratios(cap: float = PLAIN_PER_REDEMPTION_CAP) -> dict[str, Column]:
    """Return user redemption rate, non-coupon purchases per redemption and fast-redemption share.

    A user with purchases but no redemptions gets ``cap``, because ``least`` skips the null ratio.
    """
    non_coupon, redeemed = F.col("u4"), F.col("u2")
    return {
        "u3": safe_divide(redeemed, F.col("u1")),
        "u5": F.when(non_coupon == 0, 0.0).otherwise(
            F.least(F.try_divide(non_coupon, redeemed), F.lit(cap))
        ),
        "u7": safe_divide(F.col("u6"), redeemed),
    }


def merchant_ratios() -> dict[str, Column]:
    """Return the merchant's redemption rate and the share of its sales that used a coupon."""
    redeemed = F.col("m2")
    return {
        "m4": safe_divide(redeemed, F.col("m3")),
        "m5": safe_divide(redeemed, F.col("m1") + redeemed),
    }

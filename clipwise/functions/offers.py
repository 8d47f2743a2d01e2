"""Column expressions for parsing discounts and imputing merchant distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipwise.functions.numbers import round_to_hundredths

# Imputation defaults for a missing distance band and a missing or unparseable discount.
DEFAULT_DISTANCE = 5
DEFAULT_MULTIPLIER = 0.91

_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
_THRESHOLD_PATTERN = rf"\A *{_NUMBER}:{_NUMBER} *\z"
_RATE_PATTERN = rf"\A *{_NUMBER} *\z"


def impute_distance(distance: Column, default: int = DEFAULT_DISTANCE) -> Column:
    """Fill null distance bands with ``default``."""
    return F.coalesce(distance, F.lit(default))


def discount_kind(text: Column) -> Column:
    """Classify a discount as 'threshold' (``30:5``), 'rate' (``0.95``) or 'unreadable'.

    Null input returns null.
    """
    return (
        F.when(_parse_threshold_multiplier(text).isNotNull(), "threshold")
        .when(text.rlike(_RATE_PATTERN), "rate")
        .when(text.isNotNull(), "unreadable")
    )


def parse_price_multiplier(text: Column) -> Column:
    """Parse a discount into the fraction of the price paid, or null if it is unparseable.

    ``a:b`` means b off a spend of a and gives ``1 - b/a``, rounded to two decimals. A single number
    is already a multiplier and is not rounded.
    """
    return F.coalesce(
        round_to_hundredths(_parse_threshold_multiplier(text)),
        F.when(text.rlike(_RATE_PATTERN), text.try_cast("double")),
    )


def price_multiplier(text: Column, default: float = DEFAULT_MULTIPLIER) -> Column:
    """Return the parsed multiplier, or ``default`` for a missing or unparseable discount."""
    return F.coalesce(parse_price_multiplier(text), F.lit(default))


def _parse_threshold_multiplier(text: Column) -> Column:
    threshold = F.substring_index(text, ":", 1).try_cast("double")
    discount = F.substring_index(text, ":", -1).try_cast("double")
    return F.when(text.rlike(_THRESHOLD_PATTERN), 1 - F.try_divide(discount, threshold))

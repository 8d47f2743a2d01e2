"""Parsing for the ``yyyyMMdd`` date format used in all files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"
_DAY_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null for malformed input or an invalid date.

    Casting an ISO string is three times as fast as parsing with a format pattern, and does not
    depend on the parser settings.
    """
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_DAY_PATTERN), iso_date.try_cast("date"))

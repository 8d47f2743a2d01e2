"""Column expressions for parsing comma-separated lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, using a single-row generator expression.

    Catalyst would inline a plain projection into downstream filters, repeating the split per field.
    """
    return F.explode(F.array(F.split(strip_carriage_return(line), ",")))

"""Parse and validate raw CSV deliveries, stored as one row per line keyed by file and line number.

Lines are split on every comma, with no quote handling or trimming. Redelivered lines are exact
duplicates and are deduplicated by key. Identical text with a different key is a separate event.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clipwise import schemas
from clipwise.functions.dates import parse_day
from clipwise.functions.text import split_fields
from clipwise.sources.csv_files import NULL_VALUE, parse_field

LOADED = "loaded"
MALFORMED = "malformed"
SKIPPED = "skipped"

ID_PATTERN = r"\A[0-9]{1,18}\z"
_DISTANCE_PATTERN = r"\A-?[0-9]{1,9}\z"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``status``, a rejection ``reason`` and the typed fields of ``schema`` to each line.

    Null and empty lines are marked as skipped, and the parsed fields are only valid for loaded
    lines. Supports streaming DataFrames and never fails on malformed input.
    """
    fields = F.col("fields")
    is_blank = fields.isNull() | (fields == F.array(F.lit("")))
    reason = F.when(is_blank, None).when(
        F.size(fields) != len(schema), "wrong number of fields"
    )
    parsed_cols = []
    for position, field in enumerate(schema):
        text = F.get(fields, position)
        reason = reason.when(~_is_valid(text, field), f"bad {field.name}")
        parsed_cols.append(
            F.when(text != NULL_VALUE, parse_field(text, field)).alias(field.name)
        )
    status = (
        F.when(is_blank, SKIPPED)
        .when(F.col("reason").isNull(), LOADED)
        .otherwise(MALFORMED)
    )
    return (
        lines.withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("reason", reason)
        .select(*lines.columns, status.alias("status"), "reason", *parsed_cols)
    )


def get_valid_rows(
    parsed: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Return deduplicated valid lines with their position, ``extra_cols`` and typed fields."""
    loaded = parsed.filter(F.col("status") == LOADED)
    return _deduplicate_lines(
        loaded.select(*schemas.LINE_POSITION.names, *extra_cols, *schema.names)
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return deduplicated malformed lines with their position, text and rejection reason."""
    return _deduplicate_lines(
        parsed.filter(F.col("reason").isNotNull()).select(*schemas.QUARANTINE.names)
    )


def summarize_file_status(parsed: DataFrame) -> DataFrame:
    """Return each file's line counts by status and its first malformed line number.

    A file is ``accepted`` if it has no malformed lines.
    """
    status = F.col("status")
    return (
        parsed.select(*schemas.LINE_POSITION.names, "status")
        .distinct()
        .groupBy("file_id")
        .agg(
            F.count_if(status == LOADED).alias("good_lines"),
            F.count_if(status == MALFORMED).alias("bad_lines"),
            F.count_if(status == SKIPPED).alias("skipped_lines"),
            F.min(F.when(status == MALFORMED, F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )


def _deduplicate_lines(df: DataFrame) -> DataFrame:
    """Deduplicate streams by position to limit state, and batches by full row to avoid a sort."""
    return (
        df.dropDuplicates(schemas.LINE_POSITION.names)
        if df.isStreaming
        else df.distinct()
    )


def _is_valid(text: Column, field: StructField) -> Column:
    if field.dataType == schemas.TEXT:
        return F.lit(True)
    if field.dataType == schemas.DATE:
        is_parseable = parse_day(text).isNotNull()
    else:
        is_parseable = text.rlike(
            ID_PATTERN if field.dataType == schemas.LONG else _DISTANCE_PATTERN
        )
    return (
        is_parseable
        if field.name in schemas.PAIR_KEYS
        else (text == NULL_VALUE) | is_parseable
    )

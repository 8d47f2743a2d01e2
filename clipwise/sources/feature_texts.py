"""Parse labelled feature CSVs stored as text, one row per file, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwise import schemas
from clipwise.functions.numbers import finite_or_null
from clipwise.functions.text import split_fields, strip_carriage_return
from clipwise.sources.delivered_lines import ID_PATTERN

LARGE_FILE_BYTES = 1 << 20

_NON_FEATURE_COLUMNS = ("user_id", "label", *schemas.DAY_GAP_COLUMNS)
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_data_lines(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return non-empty data lines from valid files, with header, fields and rejection ``reason``.

    Lines from large files are repartitioned before parsing; smaller files avoid the shuffle.
    """
    is_large = F.octet_length("csv_text") > large_file_bytes
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    lines = _explode_lines(files.filter(~is_large)).unionByName(
        _explode_lines(files.filter(is_large)).repartition(
            parallelism, *schemas.LINE_POSITION.names
        )
    )
    reason = (
        F.when(F.size("fields") != F.size("header"), "wrong number of fields")
        .when(~_get_field("user_id").rlike(ID_PATTERN), "bad user_id")
        .when(~_get_field("label").isin("0", "1"), "bad label")
    )
    return lines.withColumn("fields", split_fields(F.col("line_text"))).withColumn(
        "reason", reason
    )


def feature_values(lines: DataFrame) -> DataFrame:
    """Unpivot each valid line to one row per feature; non-numeric or non-finite values are null."""
    text = F.col("text")
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return (
        lines.filter(F.col("reason").isNull())
        .withColumn("user_id", _get_field("user_id").try_cast("long"))
        .withColumn("label", _get_field("label").try_cast("int"))
        .select(
            *schemas.LINE_POSITION.names,
            "user_id",
            "label",
            F.inline(F.arrays_zip("header", "fields")).alias("feature", "text"),
        )
        .filter(~F.col("feature").isin(*_NON_FEATURE_COLUMNS))
        .withColumn("feature_value", number)
        .withColumn("feature_value", finite_or_null(F.col("feature_value")))
        .drop("text")
    )


def get_rejected_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return malformed data lines and the header lines of rejected files, each with its reason."""
    headers = _with_header(files).withColumns(
        {"line_no": F.lit(1), "line_text": _header_line()}
    )
    columns = schemas.QUARANTINE.names
    all_lines = headers.select(*columns).unionByName(lines.select(*columns))
    return all_lines.filter(F.col("reason").isNotNull())


def _header_line() -> Column:
    return F.substring_index("csv_text", "\n", 1)


def _with_header(files: DataFrame) -> DataFrame:
    header = F.col("header")
    reason = (
        F.when(header.isNull(), "no text")
        .when(~F.array_contains(header, "user_id"), "no user_id column")
        .when(~F.array_contains(header, "label"), "no label column")
        .when(F.size(F.array_distinct(header)) < F.size(header), "column named twice")
    )
    return files.withColumn("header", split_fields(_header_line())).withColumn(
        "reason", reason
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    lines = F.posexplode(F.split("csv_text", "\n")).alias("offset", "line_text")
    return (
        _with_header(files)
        .filter(F.col("reason").isNull())
        .select("file_id", "header", lines)
        .filter(
            (F.col("offset") > 0) & (strip_carriage_return(F.col("line_text")) != "")
        )
        .select(
            "file_id", (F.col("offset") + 1).alias("line_no"), "line_text", "header"
        )
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)

"""CSV readers and writers for the headerless exchange format and feature tables with headers.

In the headerless format, dates are ``yyyyMMdd``, missing values are written as ``null`` and quotes
inside quoted fields are doubled. All values round-trip except the literal string ``null``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from clipwise import schemas
from clipwise.functions.dates import DAY_FORMAT, parse_day
from clipwise.functions.text import strip_carriage_return
from clipwise.sources import folders

NULL_VALUE = "null"
FEATURE_FILE_SCHEMAS = {
    "training": schemas.LABELLED,
    "validation": schemas.LABELLED,
    "scoring": schemas.SCORING,
}

_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_FORMAT_OPTIONS = {"nullValue": NULL_VALUE, "dateFormat": DAY_FORMAT, **_QUOTE_OPTIONS}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Multiline CSV files are not splittable, so limit each output file to what one task can read.
_ROWS_PER_FILE = 1_000_000
_LARGE_FILE_BYTES = 256 << 20


def parse_field(text: Column, field: StructField) -> Column:
    """Parse a string column as the field's data type, returning null for invalid values."""
    return (
        parse_day(text)
        if field.dataType == schemas.DATE
        else text.try_cast(field.dataType)
    )


def write_headerless_csv(
    rows: DataFrame, path: str, schema: StructType, compressed: bool = False
) -> None:
    """Write the columns of ``schema`` in schema order, overwriting any existing output.

    ``compressed`` enables gzip, which all readers in this module support.
    """
    writer = rows.select(*schema.names).write
    writer.options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_FORMAT_OPTIONS, **_KEEP_WHITESPACE_OPTIONS
    )
    if compressed:
        writer.options(**_FAST_GZIP_OPTIONS)
    writer.csv(path, mode="overwrite")


def read_coupon_log(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the seven-column coupon log. A malformed line fails the job that reads it.

    ``multiline`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return _read_validated_csv(spark, path, schemas.LOG, multiline)


def read_candidates(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the six-column scoring candidates, using the same rules as :func:`read_coupon_log`."""
    return _read_validated_csv(spark, path, schemas.CANDIDATES, multiline)


def write_feature_table(
    rows: DataFrame, feature_dir: str, name: str, compressed: bool = False
) -> None:
    """Write the 'training', 'validation' or 'scoring' table to ``feature_dir``."""
    write_headerless_csv(
        rows,
        folders.join_path(feature_dir, name),
        FEATURE_FILE_SCHEMAS[name],
        compressed,
    )


def read_feature_table(spark: SparkSession, feature_dir: str, name: str) -> DataFrame:
    """Read the 'training', 'validation' or 'scoring' table from ``feature_dir``."""
    return _read_headerless_csv(
        spark, folders.join_path(feature_dir, name), FEATURE_FILE_SCHEMAS[name]
    )


def write_submission(rows: DataFrame, path: str) -> None:
    """Write a submission CSV with user ID, coupon ID, date received and score."""
    write_headerless_csv(rows, path, schemas.SUBMISSION)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission CSV."""
    return _read_headerless_csv(spark, path, schemas.SUBMISSION)


def write_csv_with_header(rows: DataFrame, path: str) -> None:
    """Write a feature table with a header, encoding nulls as empty fields."""
    rows.write.csv(
        path, mode="overwrite", header=True, escape='"', **_KEEP_WHITESPACE_OPTIONS
    )


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled feature table using its header for column names, without schema inference.

    IDs must be integers and ``label`` must be 0 or 1. All other columns are cast to double, with
    null for non-numeric values. Mismatched headers across files fail the job.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    if "label" not in raw_df.columns:
        raise ValueError(f"{path} has no label column")
    fields = raw_df.toDF(
        *(f"field_{position}" for position in range(len(raw_df.columns)))
    )
    return fields.select(
        *(
            _parse_feature_field(fields[i], name).alias(name)
            for i, name in enumerate(raw_df.columns)
        )
    )


def _parse_feature_field(text: Column, name: str) -> Column:
    if name in schemas.ID_COLUMNS:
        return text.cast("long")
    number = text.try_cast("double")
    if name == "label":
        return F.when(number.isin(0, 1), number.cast("int")).otherwise(
            _raise_malformed_error(name, text)
        )
    return number


def _read_headerless_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    if folders.exists(
        spark, folders.join_path(path, "_temporary")
    ) and not folders.exists(spark, folders.join_path(path, "_SUCCESS")):
        raise FileNotFoundError(f"{path} was not written to the end; run its job again")
    multiline = not _should_split_file(spark, path)
    return spark.read.csv(
        path,
        schema,
        mode="FAILFAST",
        multiLine=multiline,
        lineSep="\n",
        **_FORMAT_OPTIONS,
    )


def _should_split_file(spark: SparkSession, path: str) -> bool:
    """Return True if any file is too large for one task and no quoted field spans lines."""
    lines = spark.read.text(path, lineSep="\n")
    large_file_lines = lines.filter(F.col("_metadata.file_size") > _LARGE_FILE_BYTES)
    unclosed_quote_lines = lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
    return not large_file_lines.isEmpty() and unclosed_quote_lines.isEmpty()


def _read_validated_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool
) -> DataFrame:
    """Read fields as strings and cast explicitly, since Spark would accept empty fields as null."""
    string_schema = schemas.layout(**dict.fromkeys(schema.names, schemas.TEXT))
    line_options = {"multiLine": True, "lineSep": "\n"} if multiline else {}
    raw_df = spark.read.csv(
        path, string_schema, mode="FAILFAST", **_QUOTE_OPTIONS, **line_options
    )
    raw_df = raw_df.withColumn(
        schema.names[-1], strip_carriage_return(F.col(schema.names[-1]))
    )
    return raw_df.select(*(_parse_field(field).alias(field.name) for field in schema))


def _parse_field(field: StructField) -> Column:
    text = F.coalesce(field.name, F.lit(""))
    validated = F.coalesce(
        parse_field(text, field), _raise_malformed_error(field.name, text)
    )
    return (
        validated
        if field.name in schemas.PAIR_KEYS
        else F.when(text != NULL_VALUE, validated)
    )


def _raise_malformed_error(name: str, text: Column) -> Column:
    return F.raise_error(F.format_string(f"malformed {name}: '%s'", text))

"""Exactly-once streaming ingestion of raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clipwise import schemas
from clipwise.sources.delivered_lines import (
    get_valid_rows,
    get_malformed_lines,
    parse_lines,
)
from clipwise.sources.folders import join_path
from clipwise.streaming.arrivals import start


def load_arriving_lines(
    lines: DataFrame,
    output_dir: str,
    every: str | None = None,
    schema: StructType = schemas.LOG,
) -> list[StreamingQuery]:
    """Append well-formed lines to ``rows`` and malformed ones to ``quarantine``.

    A line can be redelivered at any time, so deduplication state is retained indefinitely.
    """
    parsed_df = parse_lines(lines, schema)
    outputs = {
        "rows": get_valid_rows(parsed_df, schema, "delivered_on"),
        "quarantine": get_malformed_lines(parsed_df),
    }
    return [
        start(
            lines.sparkSession,
            df.writeStream.format("parquet").option(
                "path", join_path(output_dir, name)
            ),
            join_path(output_dir, "checkpoints", name),
            every,
        )
        for name, df in outputs.items()
    ]


def read_loaded_lines(
    spark: SparkSession, output_dir: str, schema: StructType = schemas.LOG
) -> DataFrame:
    """Read the parsed rows from all committed micro-batches."""
    metadata_schema = schemas.layout(schemas.LINE_POSITION, delivered_on=schemas.DATE)
    return spark.read.schema(schemas.layout(metadata_schema, schema)).parquet(
        join_path(output_dir, "rows")
    )

"""Streaming feature enrichment and scoring for newly issued coupons.

Each micro-batch is joined as a static DataFrame, so hot keys are detected and split per batch.
Output directories are named by batch ID, so a batch retried after a restart overwrites its output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clipwise.models.linear import LinearModel
from clipwise.operators.features import add_features
from clipwise.operators.profiles import Profiles
from clipwise.schemas import LONG, SUBMISSION, TEXT, layout
from clipwise.session import create_local_dataframe
from clipwise.sources.folders import join_path, count_entries, exists
from clipwise.sources.tables import replace_table
from clipwise.streaming.arrivals import start


def enrich_arriving_candidates(
    candidates: DataFrame, profile_dir: str, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Enrich each candidate with its 22 features using stored profiles, and append the result."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(
            _attach_batch_features(batch_df, profile_dir),
            _batch_dir(output_dir, batch_id),
        )

    writer = candidates.writeStream.foreachBatch(write_batch)
    return [
        start(
            candidates.sparkSession, writer, join_path(output_dir, "checkpoint"), every
        )
    ]


def score_arriving_candidates(
    candidates: DataFrame,
    profile_dir: str,
    model_path: str,
    output_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Score candidates with a saved model and append submission rows, deduplicated across batches.

    A copy of the output is partitioned by received date, so each batch reads only its own dates.
    """
    model = LinearModel.load(candidates.sparkSession, model_path)
    by_day_dir = join_path(output_dir, "by_day")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            model.score(_attach_batch_features(batch_df, profile_dir))
            .select(*SUBMISSION.names)
            .distinct()
        )
        new_df = scored_df.subtract(
            _read_previous_batches(batch_df, by_day_dir, batch_id)
        )
        written_df = replace_table(new_df, _batch_dir(output_dir, batch_id))
        by_day_writer = written_df.withColumns(
            {"day": _day_partition_key(), "batch": F.lit(batch_id)}
        ).write
        by_day_writer.option("partitionOverwriteMode", "dynamic")
        by_day_writer.parquet(
            by_day_dir, mode="overwrite", partitionBy=["day", "batch"]
        )

    writer = candidates.writeStream.foreachBatch(write_batch)
    return [
        start(
            candidates.sparkSession, writer, join_path(output_dir, "checkpoint"), every
        )
    ]


def read_batches(spark: SparkSession, output_dir: str, schema: StructType) -> DataFrame:
    """Read the output of all micro-batches written so far."""
    num_batches = count_entries(spark, join_path(output_dir, "rows"))
    if not num_batches:
        return create_local_dataframe(spark, [], schema)
    paths = (_batch_dir(output_dir, batch_id) for batch_id in range(num_batches))
    return spark.read.schema(schema).parquet(*paths)


def _day_partition_key() -> Column:
    return F.coalesce(F.col("date_received").cast("string"), F.lit("unknown"))


def _read_previous_batches(
    batch_df: DataFrame, by_day_dir: str, batch_id: int
) -> DataFrame:
    """Read the rows that earlier batches wrote to this batch's date partitions."""
    spark = batch_df.sparkSession
    paths = [
        join_path(by_day_dir, f"day={day}")
        for (day,) in batch_df.select(_day_partition_key()).distinct().collect()
    ]
    if not (existing_paths := [path for path in paths if exists(spark, path)]):
        return create_local_dataframe(spark, [], SUBMISSION)
    reader = spark.read.schema(layout(SUBMISSION, day=TEXT, batch=LONG)).option(
        "basePath", by_day_dir
    )
    return (
        reader.parquet(*existing_paths)
        .filter(F.col("batch") < batch_id)
        .select(*SUBMISSION.names)
    )


def _attach_batch_features(batch_df: DataFrame, profile_dir: str) -> DataFrame:
    return add_features(
        batch_df,
        Profiles.load(batch_df.sparkSession, profile_dir).narrowed_to(batch_df),
    )


def _batch_dir(output_dir: str, batch_id: int) -> str:
    return join_path(output_dir, "rows", f"batch={batch_id}")

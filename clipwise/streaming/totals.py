"""Streaming aggregations that upsert changed rows into a table after every micro-batch.

Late data is always included. Partial aggregation runs before the shuffle, so a hot key produces
only one shuffled row per task and one state entry.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clipwise.functions.numbers import threshold_label
from clipwise.operators.events import count_daily_events, count_events
from clipwise.operators.metrics import filter_evaluable_rows
from clipwise.operators.profiles import compute_user_features
from clipwise.schemas import LOG, MERCHANT_KEYS, PAST_SCORES, USER_KEYS
from clipwise.sources.folders import join_path
from clipwise.sources.keyed_table import KeyedTable
from clipwise.streaming.arrivals import start


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregation that reduces input with the given ``schema`` to one row per key."""

    schema: StructType
    keys: Sequence[str]
    aggregate: Callable[[DataFrame], DataFrame]

    def maintain(
        self, stream_df: DataFrame, output_dir: str, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start upserting totals into the table in ``output_dir``, using batch IDs as versions."""
        table = self._table(stream_df.sparkSession, output_dir)

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(updates_df, batch_id):
                # The batch was committed before a restart, but must rerun to update the state store.
                updates_df.write.format("noop").mode("overwrite").save()

        writer = (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )
        return [
            start(
                stream_df.sparkSession,
                writer,
                join_path(output_dir, "checkpoint"),
                every,
            )
        ]

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the totals as of the last committed micro-batch."""
        return self._table(spark, output_dir).read()

    def _table(self, spark: SparkSession, output_dir: str) -> KeyedTable:
        return KeyedTable(spark, join_path(output_dir, "table"), self.keys)


def _aggregate_user_profiles(log: DataFrame) -> DataFrame:
    return compute_user_features(count_events(log, USER_KEYS))


def _aggregate_merchant_daily(log: DataFrame) -> DataFrame:
    counts_df = count_daily_events(log, MERCHANT_KEYS)
    return counts_df.withColumnRenamed("received", "issued").drop("fast_redeemed")


def _aggregate_model_daily(scored: DataFrame) -> DataFrame:
    is_correct = threshold_label(F.col("score")) == F.col("label")
    return (
        filter_evaluable_rows(scored)
        .groupBy("model_name", "scored_on")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("label").alias("positives"),
            F.avg("score").alias("mean_score"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )


USER_PROFILES = RunningTotals(LOG, USER_KEYS, _aggregate_user_profiles)
MERCHANT_DAILY_TOTALS = RunningTotals(
    LOG, (*MERCHANT_KEYS, "event_day"), _aggregate_merchant_daily
)
MODEL_DAILY_TOTALS = RunningTotals(
    PAST_SCORES, ("model_name", "scored_on"), _aggregate_model_daily
)

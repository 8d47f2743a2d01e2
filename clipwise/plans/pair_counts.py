"""Persisted event counts per user-merchant pair, updated incrementally from delivered lines.

Each merge creates one table version. Its input lines are recorded first, but only count as merged
once that version is committed. Merges are therefore idempotent: each line is counted exactly once,
even after a redelivery, a replayed batch or an interrupted merge.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clipwise import schemas
from clipwise.operators.events import sum_counts, count_events
from clipwise.schemas import LINE_POSITION, LOG, PAIR_KEYS
from clipwise.session import create_local_dataframe
from clipwise.sources.delivered_lines import LOADED, parse_lines
from clipwise.sources.folders import join_path
from clipwise.sources.keyed_table import KeyedTable
from clipwise.sources.scratch import create_temp_dir
from clipwise.sources.tables import read_log_table, read_table, replace_table


class PairCountStore:
    """Directory-backed store for pair counts, merged lines and quarantined lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._table = KeyedTable(spark, join_path(folder, "counts"), PAIR_KEYS)

    def initialise(self, log: DataFrame) -> None:
        """Write the initial counts from the log, unless the table already exists."""
        if not self._table.next_version():
            self._table.upsert(count_events(log, PAIR_KEYS), 0)

    def merge(self, lines: DataFrame) -> None:
        """Add event counts from new lines, upserting only the affected pairs."""
        version = self._table.next_version()
        if not version:
            raise FileNotFoundError(f"{self._folder} holds no counts to merge into")
        # Redelivered lines keep their original delivery date, so older records can be skipped.
        min_date = lines.agg(F.min("delivered_on")).first()[0]
        merged = self._of_complete_versions("lines", schemas.DELIVERED_LINES)
        merged = merged.filter(F.col("delivered_on") >= min_date)
        new_lines = lines.distinct().join(merged, LINE_POSITION.names, "left_anti")
        parsed = replace_table(
            parse_lines(new_lines, LOG), self._path("lines", version)
        )
        if parsed.isEmpty():
            return
        malformed = parsed.filter(F.col("reason").isNotNull()).select(
            *schemas.QUARANTINE.names
        )
        replace_table(malformed, self._path("quarantine", version))
        increments = count_events(parsed.filter(F.col("status") == LOADED), PAIR_KEYS)
        existing = self._table.read(only=increments.select(*PAIR_KEYS))
        self._table.upsert(
            sum_counts(existing.unionByName(increments), PAIR_KEYS), version
        )

    def read(self) -> DataFrame:
        """Return the counts as of the latest committed version."""
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from all committed merges, without duplicates."""
        return self._of_complete_versions("quarantine", schemas.QUARANTINE)

    def _path(self, dataset: str, version: int) -> str:
        return join_path(self._folder, dataset, f"version={version}")

    def _of_complete_versions(self, dataset: str, schema: StructType) -> DataFrame:
        paths = [
            self._path(dataset, version)
            for version in range(1, self._table.next_version())
        ]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)


def split_by_delivery_period(lines: DataFrame, periods: int) -> list[DataFrame]:
    """Split lines by delivery date into consecutive periods of near-equal length."""
    min_date, max_date = lines.agg(F.min("delivered_on"), F.max("delivered_on")).first()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    day = F.col("delivered_on")
    bounds = [
        min_date + timedelta(num_days * i // periods - 1) for i in range(periods + 1)
    ]
    return [
        lines.filter((day > bounds[i]) & (day <= bounds[i + 1])) for i in range(periods)
    ]


def merge_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise pair counts from the log, merge each delivery period and return the result."""
    store = PairCountStore(spark, create_temp_dir(spark, "pair-counts"))
    store.initialise(read_log_table(spark, data_dir))
    for batch in split_by_delivery_period(
        read_table(spark, data_dir, "log_lines"), periods=2
    ):
        store.merge(batch)
    return store.read()

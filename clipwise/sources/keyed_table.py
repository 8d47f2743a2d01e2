"""Upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise.sources import folders

_SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key and versions numbered from 0.

    Each version stores only the changed rows, so upsert cost scales with the size of the change.
    Every 16th version is a full snapshot, so a read merges at most 16 directories. A version is
    committed once its marker exists, so an interrupted write leaves the last commit readable.

    Each snapshot deletes the versions that this instance wrote before the previous snapshot, which
    gives readers a grace period of 16 versions. Versions from earlier runs are never deleted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    _written: list[int] = field(default_factory=list, init=False)

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        return folders.count_entries(
            self.spark, folders.join_path(self.path, "_complete")
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``only``."""
        return self._latest(self._history(only))

    def upsert(self, updates_df: DataFrame, version: int) -> bool:
        """Commit ``updates_df`` as ``version``, or return False if it is already the last commit."""
        expected_version = self.next_version()
        if version == expected_version - 1:
            return False
        if version != expected_version:
            raise ValueError(
                f"{self.path} expects version {expected_version}, not {version}"
            )
        if version and version % _SNAPSHOT_EVERY == 0:
            versioned_df = updates_df.withColumn("version", F.lit(version))
            updates_df = self._latest(versioned_df.unionByName(self._history()))
        updates_df.write.parquet(self._folder(version), mode="overwrite")
        folders.touch(
            self.spark, folders.join_path(self.path, "_complete", str(version))
        )
        self._written.append(version)
        while self._written[0] < version - version % _SNAPSHOT_EVERY - _SNAPSHOT_EVERY:
            fs, hadoop_path = folders.resolve_hadoop_path(
                self.spark, self._folder(self._written.pop(0))
            )
            fs.delete(hadoop_path, True)
        return True

    def _folder(self, version: int) -> str:
        return folders.join_path(self.path, f"version={version}")

    def _history(self, only: DataFrame | None = None) -> DataFrame:
        latest = self.next_version() - 1
        if latest < 0:
            raise FileNotFoundError(f"{self.path} has no complete version")
        versions = range(latest - latest % _SNAPSHOT_EVERY, latest + 1)
        df = self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )
        return df if only is None else df.join(only, list(self.keys), "left_semi")

    def _latest(self, history_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in history_df.columns if name not in (*self.keys, "version")
        ]
        return history_df.groupBy(*self.keys).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols)
        )

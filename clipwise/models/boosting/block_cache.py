"""Cache training blocks for speed and checkpoint them to recover from executor loss."""

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from clipwise.sources import folders
from clipwise.sources.scratch import get_checkpoint_dir

TREES_PER_CHECKPOINT = 16


class BlockCache:
    """Versioned cache of the block RDD. Each version is retained until the next is materialised."""

    def __init__(self, spark: SparkSession) -> None:
        get_checkpoint_dir(spark)
        self._spark, self._next_checkpoint = spark, 0
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._replicated: RDD | None = None

    @property
    def current(self) -> RDD:
        """The latest version of the block RDD."""
        return self._cached[-1]

    @property
    def replicated(self) -> RDD:
        """The latest version with all blocks replicated to every partition. For tiny data only."""
        if self._replicated is None:
            replicas = [self.current.coalesce(1)] * self.current.getNumPartitions()
            self._replicated = self._spark.sparkContext.union(replicas)
        return self._replicated

    def advance(self, blocks: RDD, trees: int) -> None:
        """Persist ``blocks`` as the current version and checkpoint it if due.

        ``trees`` is the number of trees included in the blocks' margins.
        """
        self._replicated = None
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        if trees >= self._next_checkpoint:
            blocks.checkpoint()
            self._checkpointed.append(blocks)
            self._next_checkpoint = trees + TREES_PER_CHECKPOINT

    def release(self, keep: int) -> None:
        """Release all but the latest ``keep`` cached RDDs and checkpoints owned by this cache."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if path := self._checkpointed.pop(0).getCheckpointFile():
                fs, hadoop_path = folders.resolve_hadoop_path(self._spark, path)
                fs.delete(hadoop_path, True)

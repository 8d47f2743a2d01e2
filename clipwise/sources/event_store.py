"""Event log storage, partitioned by event class and month so time splits can prune partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipwise import schemas
from clipwise.functions.events import event_class, event_date, in_window, is_event
from clipwise.splits import Split

PARTITION_COLUMNS = ("event_class", "event_month")
_EVENT_SCHEMA = schemas.layout(
    schemas.LOG, event_class=schemas.TEXT, event_month=schemas.TEXT
)


def write_events(log: DataFrame, path: str) -> None:
    """Overwrite the event store with the log's events, dropping rows with no event class."""
    month = F.coalesce(F.date_format(event_date(), "yyyy-MM"), F.lit("unknown"))
    (
        log.select(*schemas.LOG.names)
        .filter(is_event())
        .withColumns({"event_class": event_class(), "event_month": month})
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy=list(PARTITION_COLUMNS))
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored events, including the class and month partition columns."""
    return spark.read.schema(_EVENT_SCHEMA).parquet(path)


def read_window(spark: SparkSession, path: str, split: Split) -> DataFrame:
    """Read the log rows in a split's window, scanning only the relevant partitions."""
    is_unredeemed = F.col("event_class") == "unredeemed"
    partition_filter = (
        is_unredeemed & _month_range_filter(split.start, split.label_start)
    ) | (~is_unredeemed & _month_range_filter(split.start, split.label_end))
    return (
        read_events(spark, path)
        .filter(partition_filter & in_window(split))
        .drop(*PARTITION_COLUMNS)
    )


def _month_range_filter(start: date | None, end: date) -> Column:
    return F.col("event_month").between(
        (start or date.min).isoformat()[:7], end.isoformat()[:7]
    )

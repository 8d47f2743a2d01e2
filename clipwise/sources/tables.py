"""Read and write typed Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from clipwise import schemas
from clipwise.sources import folders

_TABLE_SCHEMAS = {
    "coupon_log": schemas.LOG,
    "candidates": schemas.CANDIDATES,
    "log_lines": schemas.DELIVERED_LINES,
    "candidate_lines": schemas.DELIVERED_LINES,
    "past_scores": schemas.PAST_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return folders.join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, selecting its schema's columns if one is defined."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*_TABLE_SCHEMAS[name].names) if name in _TABLE_SCHEMAS else df


def read_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of received coupons and purchases."""
    return read_table(spark, data_dir, "coupon_log")


def read_candidate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newly issued coupons to be scored."""
    return read_table(spark, data_dir, "candidates")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.parquet(path, mode="overwrite", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

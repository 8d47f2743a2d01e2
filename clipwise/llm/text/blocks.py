"""Helpers for applying NumPy functions to a DataFrame's texts in blocks of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwise.models.shipping import ship_package

BLOCK_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at ``BLOCK_BYTES`` unless a limit is already set."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)


def block_slices(texts: pa.Array) -> list[slice]:
    """Return evenly sized slices of about ``BLOCK_BYTES``, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    total_bytes = ends.max(initial=0)
    boundaries = np.linspace(
        0, total_bytes, max(round(total_bytes / BLOCK_BYTES), 1) + 1
    )
    return [
        slice(*span)
        for span in pairwise(np.unique(ends.searchsorted(boundaries, "right")))
    ]


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks based on the size of their ``text`` column."""
    for batch in batches:
        yield from (batch[block_slice] for block_slice in block_slices(batch["text"]))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each block of rows and return the columns it produces as a DataFrame."""
    prepare_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def apply_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.RecordBatch.from_pydict(func(block), arrow_schema)

    return df.mapInArrow(apply_to_blocks, output_schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that coerces texts to valid UTF-8 and applies ``func`` to them in blocks.

    ``func`` is broadcast along with any model it references, so each worker loads it only once.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(result_type)
    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[block_slice])
                for block_slice in block_slices(texts)
            ]
        )

    return lambda text: apply_to_blocks(F.make_valid_utf8(text))

"""Content-defined chunking, with a Bloom filter for detecting duplicate chunks.

A rolling gear hash (Xia et al. 2016) over the preceding 16 bytes selects chunk boundaries. A
passage is therefore split the same way in every document that contains it, regardless of offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.text.blocks import map_blocks
from clipwise.llm.text.hashing import GOLDEN_GAMMA, mix64
from clipwise.llm.text.sieve import (
    BLOOM_MASKS_SCHEMA,
    build_bloom_filter,
    compute_bloom_masks,
)
from clipwise.llm.text.words import TextBuffer, Words, is_continuation_byte

CHUNK_BYTES = 256

_WINDOW_BYTES = 16
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)


def chunk_by_content(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Words:
    """Split texts at character boundaries into chunks of about ``chunk_bytes``.

    An empty text yields one chunk. Boundaries are more than ``chunk_bytes // 4`` bytes from each
    other and from both ends of the text. They depend only on that text, so segments of duplicate
    rows line up even when they come from different batches.
    """
    buffer = TextBuffer(texts)
    rolling_hashes = _GEAR_TABLE.take(buffer.data)
    for shift in (1, 2, 4, 8):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << shift
    boundaries = (
        np.flatnonzero(
            rolling_hashes[: buffer.offsets[-1] - 1] < (1 << 16) // chunk_bytes
        )
        + 1
    )
    text_indices = buffer.offsets.searchsorted(boundaries, "right") - 1
    starts = buffer.offsets[:-1]
    ends = buffer.offsets[1:] - 1
    is_valid = (
        boundaries - starts[text_indices] >= _WINDOW_BYTES
    ) & ~is_continuation_byte(buffer.data[boundaries])
    boundaries = boundaries[is_valid]
    text_indices = text_indices[is_valid]
    gaps = [
        np.diff(boundaries, prepend=0),
        boundaries - starts[text_indices],
        ends[text_indices] - boundaries,
    ]
    boundaries = boundaries[np.minimum.reduce(gaps) > chunk_bytes // 4]
    return Words(buffer, np.union1d(starts, boundaries), np.union1d(ends, boundaries))


def build_repeated_chunk_filter(
    texts_df: DataFrame, chunk_bytes: int, num_cells: int
) -> np.ndarray:
    """Build a fixed-size Bloom filter of the chunks that occur more than once."""

    def compute_chunk_masks(batch: pa.RecordBatch) -> dict:
        return compute_bloom_masks(
            chunk_by_content(batch["text"], chunk_bytes).hashes, num_cells
        )

    counts_df = (
        map_blocks(texts_df.select("text"), compute_chunk_masks, BLOOM_MASKS_SCHEMA)
        .groupBy("cell", "bits")
        .count()
    )
    return build_bloom_filter(counts_df.filter(F.col("count") > 1), num_cells)

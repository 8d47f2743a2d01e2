"""A fixed-size blocked Bloom filter for dropping unmatched hashes before a shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default number of 64-bit cells (8 MB).
BLOOM_CELLS = 1 << 20
BLOOM_MASKS_SCHEMA = "cell long, bits long"


def compute_bloom_masks(hashes: np.ndarray, num_cells: int) -> dict[str, np.ndarray]:
    """Map each hash to a ``cell`` index and a ``bits`` mask with up to three bits set."""
    bits = [np.uint64(1) << (hashes >> shift & 63) for shift in (0, 6, 12)]
    return {
        "cell": ((hashes >> 18) % num_cells).astype(np.int64),
        "bits": np.bitwise_or.reduce(bits).view(np.int64),
    }


def build_bloom_filter(masks: DataFrame, num_cells: int) -> np.ndarray:
    """Build a filter from :func:`compute_bloom_masks` rows, collecting at most one row per cell."""
    cell_masks = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(num_cells, np.int64)
    bloom_filter[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test membership with no false negatives. False positives increase as the filter fills."""
    masks = compute_bloom_masks(hashes, len(bloom_filter))
    return bloom_filter[masks["cell"]] & masks["bits"] == masks["bits"]

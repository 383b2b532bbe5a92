"""A Bloom filter for pruning non-matching keys before a shuffle."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# Maximum number of 64-bit cells (32 MiB). Exceeding the filter's capacity only raises the false
# positive rate; there are never false negatives.
MAX_CELLS = 1 << 22
_KEYS_PER_CELL = 4


def build_bloom_filter(keys_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the hashes in ``key``. Scans the input twice."""
    num_cells = min(
        1 << max(keys_df.count() // _KEYS_PER_CELL, 1 << 14).bit_length(), MAX_CELLS
    )
    bitmask = expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    cell_index = shiftright("key", 12).bitwiseAND(num_cells - 1).cast("int")
    nonzero_cells = (
        keys_df.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(cells)


def might_contain(bloom_filter: Broadcast, keys: np.ndarray) -> np.ndarray:
    cells = bloom_filter.value
    keys = keys.view(np.int64)
    cell_bits = cells[(keys >> 12) & (len(cells) - 1)]
    return ((cell_bits >> (keys & 63)) & (cell_bits >> ((keys >> 6) & 63)) & 1).astype(
        bool
    )

"""Corpus-wide aggregation of high-cardinality keys, such as shingles (about one per word).

Each block pre-aggregates its keys, so even a hot key contributes only one entry per block. The
entries are then shuffled to *buckets*, which are equal-width hash ranges. There are as many buckets
as blocks, so a bucket is about the size of a block regardless of corpus size.

All entries from one block to one bucket are batched into a single row, a *request*, which avoids
most of Spark's per-row overhead. Responses return the values in the same order, without the keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright, shiftrightunsigned

from tallyhouse.llm.core.blocks import Blocks, build_block_batch
from tallyhouse.llm.core.ragged import (
    flatten_lists,
    group_hashes,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    expand_group_values,
)

# Returns a block's distinct keys in ascending order, and one value per key.
EntryExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)).view(np.int64) * num_buckets) >> 32


def bucket_column(key_col: str, num_buckets: int) -> Column:
    """Column equivalent of ``assign_buckets``, for keys stored as signed longs with the same bits."""
    return shiftright(shiftrightunsigned(key_col, 32) * num_buckets, 32)


def build_bucket_requests(
    block_id: int, bucket_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Batch a block's entries, which must be sorted by bucket, into one request per bucket."""
    bucket_starts = find_run_starts(bucket_ids)
    offsets = np.append(bucket_starts, len(bucket_ids))
    list_columns = {
        name: to_list_array(offsets, values) for name, values in columns.items()
    }
    return build_block_batch(block_id, bucket=bucket_ids[bucket_starts], **list_columns)


def build_responses(requests: pa.Table, values: np.ndarray | pa.Array) -> pa.Table:
    """Build a response for each request's source block, with one ``value`` per ``key``."""
    offsets = lengths_to_offsets(pc.list_value_length(requests["key"]).to_numpy())
    return requests.select(["block", "bucket"]).append_column(
        "value", to_list_array(offsets, values)
    )


def collect_response_values(responses: pa.Table, column: str = "value") -> np.ndarray:
    """Return the values from a block's responses, in the order of its keys."""
    return flatten_lists(responses.sort_by("bucket")[column])


def lookup_response_values(
    keys: np.ndarray, responses: pa.Table, column: str = "value"
) -> np.ndarray:
    """Look up the value for each of ``keys``, given the responses for its distinct keys."""
    return expand_group_values(
        *group_hashes(keys), collect_response_values(responses, column)
    )


def _reduce_by_key(
    blocks: Blocks,
    extract_entries: EntryExtractor,
    reducer: np.ufunc,
    dtype: type,
    sql_type: str,
) -> DataFrame:
    num_buckets = blocks.count

    def build_requests(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, values = extract_entries(batch)
        bucket_ids = assign_buckets(keys, num_buckets)
        return build_bucket_requests(
            block_id, bucket_ids, key=keys.astype(dtype), value=values.astype(dtype)
        )

    def reduce_bucket(requests: pa.Table) -> pa.Table:
        keys = flatten_lists(requests["key"])
        values = flatten_lists(requests["value"])
        order, group_starts = group_hashes(keys)
        reduced = reducer.reduceat(values[order], group_starts, dtype=np.int64).clip(
            max=np.iinfo(dtype).max
        )
        return build_responses(
            requests, expand_group_values(order, group_starts, reduced.astype(dtype))
        )

    requests_df = blocks.map(
        build_requests,
        f"block long, bucket long, key array<{sql_type}>, value array<{sql_type}>",
    )
    return requests_df.groupBy("bucket").applyInArrow(
        reduce_bucket, f"block long, bucket long, value array<{sql_type}>"
    )


def count_by_key(blocks: Blocks, extract_entries: EntryExtractor) -> DataFrame:
    """Return responses with each key's total count across all blocks, for candidate generation.

    Keys are truncated to 32 bits within a bucket, so collisions inflate about one count in ten
    thousand, by the same amount in every block. Counts are never underestimated.
    """
    return _reduce_by_key(blocks, extract_entries, np.add, np.int32, "int")


def min_by_key(blocks: Blocks, extract_entries: EntryExtractor) -> DataFrame:
    """Return responses with each key's minimum value across all blocks."""
    return _reduce_by_key(blocks, extract_entries, np.minimum, np.int64, "long")

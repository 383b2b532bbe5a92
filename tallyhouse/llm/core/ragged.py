"""Utilities for ragged arrays: variable-length lists stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the hashes (as unsigned) and each group's start index in it.

    A value sort is several times faster than an argsort, so each index is packed into the low bits
    of its hash. The few hashes that differ only in those bits are reordered in a second pass.
    """
    hashes = hashes.view(f"u{hashes.itemsize}")
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = np.left_shift(hashes, np.uint64(64 - 8 * hashes.itemsize))
    order &= ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, index_mask, out=order).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    return order, find_run_starts(sorted_hashes)


def expand_group_values(
    order: np.ndarray, group_starts: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Map per-group values back to the original positions of the ``group_hashes`` input."""
    expanded = np.empty(len(order), values.dtype)
    expanded[order] = np.repeat(values, np.diff(group_starts, append=len(order)))
    return expanded


def reduce_by_hash(
    keys: np.ndarray, values: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the reduced value of each distinct hash, in ascending hash order."""
    order, group_starts = group_hashes(keys)
    return order[group_starts], reducer.reduceat(
        values[order], group_starts, dtype=np.int64
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )

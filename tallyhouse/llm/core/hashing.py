"""Vectorized 64-bit hashing of words, shingles and byte ranges.

Hashes are deterministic across machines and runs. They are not cryptographic: two different
words or shingles collide with a probability of about one in 2**64.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.core.ragged import (
    concat_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

WHITE_SPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Number of windows per anchor selection batch; small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = values + np.uint64(_HASH_MULTIPLIER)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on the argument order."""
    combined = first.copy()
    for other in others:
        combined *= np.uint64(_HASH_MULTIPLIER)
        combined += other
    return mix64(combined)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a strided view of the zero-padded data with one uint64 starting at each byte offset."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def hash_byte_ranges(
    uint64_view: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks."""

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunk + remaining.view(np.uint64) * np.uint64(_HASH_MULTIPLIER))

    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_idx] - 1) >> 3
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_idx], n_tail_chunks) + chunk_offsets,
        np.repeat(lengths[long_idx], n_tail_chunks) - chunk_offsets,
    )
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1])
    )
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Byte offsets are relative to the concatenated texts."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains the words in the index range [bounds[i], bounds[i + 1]).
    bounds: np.ndarray
    data: bytes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts on ``separators`` and hash each word after lowercasing its ASCII letters."""
    data, offsets = concat_text_bytes(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    hashes = hash_byte_ranges(sliding_uint64_view(data.lower()), starts, ends - starts)
    return TokenizedTexts(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def hash_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash word ranges using prefix sums, so the cost per range is independent of its length."""
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), _HASH_MULTIPLIER_INVERSE, np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_shingles(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all word ranges and the number of shingles per range.

    A range with fewer than ``shingle_size`` words produces one shingle; an empty one produces none.
    """
    lengths = ends - starts
    counts = np.maximum(lengths - shingle_size + 1, np.minimum(lengths, 1))
    shingle_starts = concat_ranges(starts, counts)
    padded = np.append(hashes, np.zeros(shingle_size, np.uint64))
    shingles = combine_hashes(
        *(padded[i : i + len(hashes)] for i in range(shingle_size))
    )[shingle_starts]
    short_idx = np.flatnonzero((lengths > 0) & (lengths < shingle_size))
    masked_hashes = (
        padded[starts[short_idx] + i] * (i < lengths[short_idx])
        for i in range(shingle_size)
    )
    shingles[lengths_to_offsets(counts)[short_idx]] = combine_hashes(*masked_hashes)
    return shingles, counts


def iter_anchor_runs(
    values: np.ndarray, bounds: np.ndarray, window_size: int, choices: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Select an anchor for every window of each text and yield runs of windows that share one.

    The anchor (minimizer) is the position with the lowest hash among the window's first
    ``choices`` positions, so identical windows select the same relative position wherever they
    occur (Schleimer et al., "Winnowing", 2003). Runs are yielded in batches of a few thousand, as
    arrays of starts, ends and anchor positions. A run ends where its last window ends.
    """
    fits_window = np.diff(bounds) >= window_size
    # Valid window starts lie in the ranges [boundaries[2 * i], boundaries[2 * i + 1]).
    boundaries = np.column_stack(
        [bounds[:-1][fits_window], bounds[1:][fits_window] - window_size + 1]
    ).ravel()
    for batch_start in range(0, boundaries.max(initial=0), _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, boundaries[-1])
        minimizers = values[batch_start : batch_end + choices - 1] * np.uint64(
            _HASH_MULTIPLIER
        )
        minimizers &= ~_LOW_BYTE_MASKS[4]
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        splits = np.union1d(
            batch_start + find_run_starts(minimizers),
            [
                *boundaries[(boundaries > batch_start) & (boundaries < batch_end)],
                batch_end,
            ],
        )
        is_valid = np.searchsorted(boundaries, splits[:-1], "right") % 2 == 1
        starts = splits[:-1][is_valid]
        ends = splits[1:][is_valid] + window_size - 1
        yield starts, ends, batch_start + (
            minimizers[starts - batch_start] & _LOW_BYTE_MASKS[4]
        ).view(np.int64)

"""Sliding-window substring deduplication that ignores paragraph boundaries.

A word is removed if it falls in a window of ``min_words`` words that also occurs in an earlier
document. There is roughly one window per word, so windows are first filtered by anchor: only those
whose anchor occurs at least twice in the corpus are compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.core.blocks import Blocks, build_block_batch, serialize_batch
from tallyhouse.llm.core.exchange import (
    lookup_response_values,
    count_by_key,
    min_by_key,
)
from tallyhouse.llm.core.hashing import (
    TokenizedTexts,
    iter_anchor_runs,
    hash_word_ranges,
    split_words,
)
from tallyhouse.llm.core.ragged import reduce_by_hash, merge_spans, concat_ranges
from tallyhouse.llm.core.spans import BLOCK_SPANS_SCHEMA


def get_document_priority(rows: pa.RecordBatch) -> np.ndarray:
    """Return document ids as priorities. The lowest id keeps a passage, and nulls sort last."""
    return rows["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def _find_anchor_runs(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each run of windows that share an anchor.

    The hash covers half a window, starting at the anchor position.
    """
    anchor_words = (min_words + 1) // 2
    runs = iter_anchor_runs(
        words.hashes, words.bounds, min_words, min_words - anchor_words + 1
    )
    starts, ends, anchors = np.hstack(
        [np.empty((3, 0), np.int64), *map(np.stack, runs)]
    )
    return starts, ends, hash_word_ranges(words.hashes, anchors, anchors + anchor_words)


def _count_anchors(
    rows: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        _find_anchor_runs(split_words(rows["text"]), min_words)[2], return_counts=True
    )


def _extract_candidate_windows(
    block: int, rows: pa.RecordBatch, responses: pa.Table, min_words: int
) -> pa.RecordBatch:
    words = split_words(rows["text"])
    starts, ends, anchor_hashes = _find_anchor_runs(words, min_words)
    is_shared = lookup_response_values(anchor_hashes, responses) > 1
    window_starts = concat_ranges(
        starts[is_shared], (ends - starts - min_words + 1)[is_shared]
    )
    windows = {
        "hash": hash_word_ranges(
            words.hashes, window_starts, window_starts + min_words
        ),
        "seniority": get_document_priority(rows)[
            np.searchsorted(words.bounds, window_starts, "right") - 1
        ],
        "step": np.diff(words.starts[window_starts], prepend=0).astype(np.int32),
        "length": (
            words.ends[window_starts + min_words - 1] - words.starts[window_starts]
        ).astype(np.int32),
    }
    return build_block_batch(block, payload=serialize_batch(pa.record_batch(windows)))


def _min_doc_id_by_hash(windows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    hashes = windows["hash"].to_numpy()
    indices, min_doc_ids = reduce_by_hash(
        hashes, windows["seniority"].to_numpy(), np.minimum
    )
    return hashes[indices], min_doc_ids


def _find_duplicate_spans(
    block: int, windows: pa.RecordBatch, responses: pa.Table
) -> pa.RecordBatch:
    min_doc_ids = lookup_response_values(windows["hash"].to_numpy(), responses)
    is_duplicate = min_doc_ids < windows["seniority"].to_numpy()
    starts = np.cumsum(windows["step"].to_numpy(), dtype=np.int64)[is_duplicate]
    # Windows that touch without overlapping are in different texts. Exclude the last byte so that
    # they are not merged.
    starts, inclusive_ends = merge_spans(
        starts, starts + windows["length"].to_numpy()[is_duplicate] - 1
    )
    return build_block_batch(block, start=starts, end=inclusive_ends + 1)


def find_copied_passages(blocks: Blocks, min_words: int) -> DataFrame:
    """Return spans of at least ``min_words`` words duplicated from a document with a lower id."""
    anchor_counts = count_by_key(blocks, partial(_count_anchors, min_words=min_words))
    extract_candidates = partial(_extract_candidate_windows, min_words=min_words)
    windows = Blocks.stored(
        blocks.revisit(anchor_counts, extract_candidates, "block long, payload binary")
    )
    return windows.revisit(
        min_by_key(windows, _min_doc_id_by_hash),
        _find_duplicate_spans,
        BLOCK_SPANS_SCHEMA,
    )

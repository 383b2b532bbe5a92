"""Exact substring deduplication: remove long repeated byte strings using run-length indexes.

The corpus is too large to index on one machine, so it is sharded without losing any match. Every
window of ``min_bytes`` has an *anchor*, a shorter substring selected by its content. Consecutive
windows with the same anchor form a *segment*. Identical windows have identical anchors, so segments
are partitioned by anchor, and each shard's index finds their exact matches.

Three optimizations keep shards small. Anchors that occur only once cannot match and are filtered
out. Duplicate segments match each other in full, so they are indexed only once. Hot anchors, which
have too many distinct segments, are recursively repartitioned using longer anchors.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
)
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.llm.core.blocks import Blocks, build_block_batch
from tallyhouse.llm.core.exchange import collect_response_values, count_by_key
from tallyhouse.llm.core.hashing import (
    iter_anchor_runs,
    sliding_uint64_view,
    hash_byte_ranges,
)
from tallyhouse.llm.core.ragged import (
    reduce_by_hash,
    group_hashes,
    concat_text_bytes,
    merge_spans,
    expand_group_values,
)
from tallyhouse.llm.core.spans import (
    BLOCK_SPANS_SCHEMA,
    TEXT_SPANS_TYPE,
    span_totals,
    group_spans_by_text,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.run_length_index import RunLengthIndex
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources.scratch import materialize, temporary_steps

# Target bytes per shard index, and maximum bytes per anchor. They only affect partitioning.
SHARD_BYTES = 256 << 10
CROWDED_BYTES = 1 << 20

_MIN_ANCHOR_BYTES = 8
_SPAN_COLUMNS = ["block", "start", "end"]


def _iter_segments(
    data: bytes, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the starts, ends and anchor hashes of a block's segments in batches."""
    uint64_view = sliding_uint64_view(data)
    n_positions = min_bytes - anchor_bytes + 1
    for starts, ends, anchors in iter_anchor_runs(
        uint64_view, offsets, min_bytes, n_positions
    ):
        yield starts, ends, hash_byte_ranges(
            uint64_view, anchors, np.full(len(anchors), anchor_bytes)
        )


def _count_anchors(rows: pa.RecordBatch, **sizes: int) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for *_, anchors in _iter_segments(*concat_text_bytes(rows["text"]), **sizes):
        partial_counts.append(np.unique(anchors, return_counts=True))
    anchors, counts = map(np.concatenate, zip(*partial_counts))
    first_idx, counts = reduce_by_hash(anchors, counts, np.add)
    return anchors[first_idx], counts


def _extract_candidate_segments(
    block: int, rows: pa.RecordBatch, responses: pa.Table, **sizes: int
) -> pa.RecordBatch:
    """Return the first occurrence of each distinct segment in a block whose anchor is repeated.

    Rows with a null ``text`` hold the merged spans of their later duplicates within the block.
    """
    data, offsets = concat_text_bytes(rows["text"])
    block_anchors = _count_anchors(rows, **sizes)[0]
    is_repeated = collect_response_values(responses) > 1
    unique_segments, duplicate_spans = {}, []
    for starts, ends, anchors in _iter_segments(data, offsets, **sizes):
        is_candidate = is_repeated[np.searchsorted(block_anchors, anchors)]
        candidates = np.column_stack([starts, ends, anchors.view(np.int64)])[
            is_candidate
        ]
        for start, end, anchor in candidates.tolist():
            entry = unique_segments.setdefault(data[start:end], [start, end, anchor, 0])
            entry[3] += 1
            if entry[3] > 1 and duplicate_spans and start < duplicate_spans[-1][1]:
                duplicate_spans[-1][1] = end
            elif entry[3] > 1:
                duplicate_spans.append([start, end, 0, 0])
    numeric_columns = (
        np.array([*unique_segments.values(), *duplicate_spans], np.int64)
        .reshape(-1, 4)
        .T.copy()
    )
    digests = (blake2b(text, digest_size=16).digest() for text in unique_segments)
    nulls = [None] * len(duplicate_spans)
    return build_block_batch(
        block,
        **dict(zip(("start", "end", "anchor", "copies"), numeric_columns)),
        digest=pa.array([*digests, *nulls], pa.binary()),
        text=pa.array([*unique_segments, *nulls], pa.binary()),
    )


def _next_anchor_length(min_bytes: int, anchor_bytes: int) -> int:
    """Return the next anchor length, which reaches the full window size within a few steps."""
    return min_bytes - (min_bytes - anchor_bytes) // 8


def _filter_repeated_anchors(
    shard: pa.Table, min_bytes: int, anchor_bytes: int
) -> pa.Table:
    """Keep the segments with an anchor of length ``anchor_bytes`` that repeats within the shard."""
    data, offsets = concat_text_bytes(shard["text"])
    segment_columns = zip(*_iter_segments(data, offsets, min_bytes, anchor_bytes))
    starts, _, anchors = map(np.concatenate, segment_columns)
    order, group_starts = group_hashes(anchors)
    is_repeated = expand_group_values(
        order, group_starts, np.diff(group_starts, append=len(order)) > 1
    )
    return shard.take(
        np.unique(np.searchsorted(offsets, starts[is_repeated], "right") - 1)
    )


def _find_long_matches(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Index a shard's segments and return the spans of matches of at least ``min_bytes``."""
    if not len(shard):
        return shard.select(_SPAN_COLUMNS)
    data, offsets = concat_text_bytes(shard["text"])
    # Add one byte of padding between segments so that spans of adjacent segments are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = [], []
    for segment_idx, position, length in RunLengthIndex(
        data, offsets
    ).matching_statistics():
        is_long = length >= min_bytes
        starts.append(padded_offsets[segment_idx[is_long]] + position[is_long])
        ends.append(starts[-1] + length[is_long])
    starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
    segment_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    shift = shard["start"].to_numpy()[segment_idx] - padded_offsets[segment_idx]
    return pa.table(
        [shard["block"].to_numpy()[segment_idx], starts + shift, ends + shift],
        _SPAN_COLUMNS,
    )


def _find_cross_segment_matches(
    candidates: DataFrame, min_bytes: int, anchor_bytes: int
) -> list[DataFrame]:
    """Find the spans that match between distinct segments with the same anchor."""
    segment_bytes = col("end") - col("start")
    is_hot_anchor = col("anchor_load") > CROWDED_BYTES
    is_hot_anchor &= lit(anchor_bytes < min_bytes)
    totals = candidates.agg(
        coalesce_zero(sum_if(~is_hot_anchor, segment_bytes)), count_if(is_hot_anchor)
    )
    indexed_bytes, n_hot_segments = totals.first()
    shard_id = pmod("anchor", lit(indexed_bytes // SHARD_BYTES + 1)).alias("shard")
    next_anchor_bytes = _next_anchor_length(min_bytes, anchor_bytes)

    def search_shard(rows: pa.Table) -> pa.Table:
        return _find_long_matches(
            _filter_repeated_anchors(rows, min_bytes, next_anchor_bytes), min_bytes
        )

    shards = (
        candidates.where(~is_hot_anchor)
        .select(shard_id, *_SPAN_COLUMNS, "text")
        .groupBy("shard")
    )
    spans = [shards.applyInArrow(search_shard, BLOCK_SPANS_SCHEMA)]
    if n_hot_segments:
        hot_segments = (
            candidates.where(is_hot_anchor)
            .select("block", "start", "text")
            .hint("rebalance")
        )
        matches = _remove_repeated_spans(
            hot_segments, min_bytes, next_anchor_bytes
        ).withColumn("span", explode("removed"))
        start, end = (col("start") + col("span")[field] for field in ("start", "end"))
        spans.append(matches.select("block", start, end).toDF(*_SPAN_COLUMNS))
    return spans


def _find_repeated_spans(blocks: Blocks, **sizes: int) -> DataFrame:
    extracted = materialize(
        blocks.revisit(
            count_by_key(blocks, partial(_count_anchors, **sizes)),
            partial(_extract_candidate_segments, **sizes),
            f"{BLOCK_SPANS_SCHEMA}, anchor long, copies long, digest binary, text binary",
        ).withColumn("id", monotonically_increasing_id())
    )
    segments = extracted.where(col("copies") > 0)
    unique_segments = materialize(
        segments.groupBy("anchor", "digest").agg(
            F.min("id").alias("id"), (F.sum("copies") > 1).alias("has_copy")
        )
    )
    unresolved_anchors = (
        unique_segments.groupBy("anchor")
        .agg(count("*").alias("kinds"), bool_and("has_copy").alias("is_settled"))
        .where((col("kinds") > 1) & ~col("is_settled"))
    )
    max_segment_bytes = 2 * sizes["min_bytes"] - sizes["anchor_bytes"]
    candidate_ids = lookup(unique_segments, unresolved_anchors, "anchor").select(
        "id", (col("kinds") * max_segment_bytes).alias("anchor_load")
    )
    candidates = materialize(
        segments.select("id", *_SPAN_COLUMNS, "anchor", "text").join(
            candidate_ids, "id"
        )
    )
    duplicates = segments.join(
        unique_segments.where("has_copy"), "digest", "left_semi"
    ).select(*_SPAN_COLUMNS)
    in_block_duplicates = extracted.where(col("copies") == 0).select(*_SPAN_COLUMNS)
    return union_all(
        [
            duplicates,
            in_block_duplicates,
            *_find_cross_segment_matches(candidates, **sizes),
        ]
    )


def _remove_block_spans(
    _: int, rows: pa.RecordBatch, spans: pa.Table
) -> pa.RecordBatch:
    data, offsets = concat_text_bytes(rows["text"])
    removed_spans = group_spans_by_text(spans, offsets)
    kept_texts = []
    for text_start, text_end, text_spans in zip(
        offsets, offsets[1:], removed_spans.to_pylist()
    ):
        boundaries = [
            text_start,
            *(text_start + offset for span in text_spans for offset in span.values()),
            text_end,
        ]
        kept_texts.append(
            b"".join(
                data[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        )
    rows = rows.drop_columns("text").append_column(
        "kept", pa.array(kept_texts, pa.binary())
    )
    return rows.append_column("removed", removed_spans)


def _remove_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    blocks = Blocks.of(texts)
    with temporary_steps(texts.sparkSession) as persist_result:
        spans = persist_result(
            _find_repeated_spans(blocks, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
        )
    added_fields = DataType.fromDDL(f"kept binary, removed {TEXT_SPANS_TYPE}")
    return blocks.revisit(
        spans,
        _remove_block_spans,
        StructType([*texts.drop("text").schema, *added_fields]),
    )


def remove_exact_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap. All are removed, including the first, and
    matches never cross text boundaries. Returns, for each row, ``doc_id``, ``kept`` (the remaining
    UTF-8 bytes, which may be cut mid-character) and ``removed`` (the removed byte ranges). Null
    texts are treated as empty. Each row is a separate text regardless of its ID, so duplicate rows
    match each other. Other columns are ignored.
    """
    if min_bytes < _MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_ANCHOR_BYTES}")
    anchor_bytes = max(min_bytes // 4, _MIN_ANCHOR_BYTES)
    return _remove_repeated_spans(
        docs.select("doc_id", "text"), min_bytes, anchor_bytes
    )


def exact_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in repeats of 400 bytes or more, and a SHA-256 of the rest."""
    deduplicated = remove_exact_repeats(read_documents(spark, folder))
    return deduplicated.select("doc_id", "kept", *span_totals("removed")).select(
        "doc_id",
        (F.length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        sha2("kept", 256).alias("kept_sha256"),
    )

"""Remove near-duplicate paragraphs from documents, keeping the first occurrence.

Each line is a paragraph. Candidate pairs are found by MinHash LSH over word shingles and verified
by exact Jaccard similarity. One paragraph is kept per connected component of the verified pairs
(Broder, "On the Resemblance and Containment of Documents", 1997).

Paragraph-level comparison misses passages that are copied into the middle of a paragraph or span
several short ones. ``find_copied_passages`` detects those.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType, StructType

from tallyhouse.llm.core.blocks import (
    Blocks,
    build_block_batch,
    rename_columns_by_position,
)
from tallyhouse.llm.core.exchange import lookup_response_values, count_by_key
from tallyhouse.llm.core.hashing import (
    WHITE_SPACE,
    combine_hashes,
    mix64,
    hash_shingles,
    split_words,
)
from tallyhouse.llm.core.ragged import (
    concat_text_bytes,
    to_list_array,
    lengths_to_offsets,
)
from tallyhouse.llm.core.set_groups import SET_SCHEMA, cluster_sets, materialize_sets
from tallyhouse.llm.core.spans import (
    BLOCK_SPANS_SCHEMA,
    TEXT_SPANS_TYPE,
    span_totals,
    group_spans_by_text,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.pasted_passages import find_copied_passages, get_document_priority
from tallyhouse.sources.scratch import temporary_steps


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective LSH banding that achieves ``recall`` at this ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            miss_probability = 1 - similarity**rows
            for bands in range(1, max_hashes // rows + 1):
                if miss_probability**bands <= 1 - recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def keys(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of LSH band keys per set of ``tokens``. All sets must be non-empty."""
        tokens = tokens.astype(np.uint32)
        multipliers = (
            mix64(np.arange(math.prod(self), dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = [
            np.minimum.reduceat(tokens * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        signatures = np.array(minhashes, np.uint64).reshape(
            self.rows, self.bands, len(offsets) - 1
        )
        return combine_hashes(*signatures).T


class _Paragraphs:
    """A block's paragraphs of at least ``min_words`` words, with their shingles and band keys."""

    def __init__(
        self, rows: pa.RecordBatch, min_words: int, shingle_words: int, banding: Banding
    ):
        words = split_words(rows["text"])
        line_ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        bounds = np.union1d(np.searchsorted(words.starts, line_ends), words.bounds)
        has_min_words = np.diff(bounds) >= min_words
        start_words = bounds[:-1][has_min_words]
        end_words = bounds[1:][has_min_words]
        self.rows = np.searchsorted(words.bounds, start_words, "right") - 1
        self.starts = words.starts[start_words]
        self.ends = words.ends[end_words - 1]
        self.tokens, counts = hash_shingles(
            words.hashes, start_words, end_words, shingle_words
        )
        self.offsets = lengths_to_offsets(counts)
        self.keys = banding.keys(self.tokens, self.offsets)

    def token_set(self, index: int) -> np.ndarray:
        return np.unique(
            self.tokens[self.offsets[index] : self.offsets[index + 1]].view(np.int64)
        )


def _find_duplicate_paragraphs(
    blocks: Blocks, min_words: int, shingle_words: int, percent: int, recall: float
) -> DataFrame:
    """Return the spans of all paragraphs except the first in each connected component."""
    banding = Banding.tuned(percent / 100, recall)
    parse_paragraphs = partial(
        _Paragraphs, min_words=min_words, shingle_words=shingle_words, banding=banding
    )

    def count_band_keys(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(parse_paragraphs(rows).keys, return_counts=True)

    def select_candidates(
        block: int, rows: pa.RecordBatch, responses: pa.Table
    ) -> pa.RecordBatch:
        paragraphs = parse_paragraphs(rows)
        bucket_sizes = lookup_response_values(
            paragraphs.keys.ravel(), responses
        ).reshape(paragraphs.keys.shape)
        candidates = np.flatnonzero(bucket_sizes.max(axis=1) > 1)
        keys = paragraphs.keys[candidates].astype(np.int64)
        bucket_sizes = bucket_sizes[candidates].astype(np.int64)
        return build_block_batch(
            block,
            start=paragraphs.starts[candidates],
            end=paragraphs.ends[candidates],
            seniority=get_document_priority(rows)[paragraphs.rows[candidates]],
            text_start=concat_text_bytes(rows["text"])[1][paragraphs.rows[candidates]],
            tokens=pa.array(
                map(paragraphs.token_set, candidates), pa.list_(pa.int64())
            ),
            keys=to_list_array(
                lengths_to_offsets((bucket_sizes > 1).sum(axis=1)),
                keys[bucket_sizes > 1],
            ),
            reach=bucket_sizes.max(axis=1),
            label=keys[np.arange(len(keys)), bucket_sizes.argmax(axis=1)],
        )

    schema = f"{BLOCK_SPANS_SCHEMA}, seniority long, text_start long, {SET_SCHEMA}"
    sets_df = materialize_sets(
        blocks.revisit(count_by_key(blocks, count_band_keys), select_candidates, schema)
    )
    sort_key = struct("seniority", (col("start") - col("text_start")).alias("place"))
    clustered_df = cluster_sets(sets_df, percent, sort_key)
    return clustered_df.where(sort_key != col("first")).select("block", "start", "end")


def _remove_text_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove ``spans``, joining the remaining parts with a newline if one was adjacent, else a space."""
    parts, gap = [], b""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    for start, end in zip(starts, ends):
        segment = text[start:end]
        left_stripped = segment.lstrip(WHITE_SPACE) if start else segment
        stripped = left_stripped if end is None else left_stripped.rstrip(WHITE_SPACE)
        gap += segment[: len(segment) - len(left_stripped)]
        if stripped:
            parts += [b"\n" if b"\n" in gap else b" ", stripped]
            gap = left_stripped[len(stripped) :]
    return b"".join(parts[1:])


def _remove_block_spans(
    _: int, rows: pa.RecordBatch, spans: pa.Table
) -> pa.RecordBatch:
    removed_spans = group_spans_by_text(spans, concat_text_bytes(rows["text"])[1])
    texts = [
        _remove_text_spans(text, text_spans) if text_spans else text
        for text, text_spans in zip(
            rows["text"].cast(pa.binary()).to_pylist(), removed_spans.to_pylist()
        )
    ]
    text_index = rows.schema.get_field_index("text")
    rows = rows.set_column(
        text_index, "text", pa.array(texts, pa.binary()).view(pa.string())
    )
    return rows.append_column("removed", removed_spans)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.999,
) -> DataFrame:
    """Remove passages that duplicate earlier ``text``, and record their byte ranges in ``removed``.

    Two kinds of duplicate are removed if they have at least ``min_words`` words: paragraphs
    transitively linked to an earlier one by Jaccard similarities of at least ``percent``, and
    passages that appear word for word in an earlier document. Matching ignores ASCII case. The LSH
    bands are tuned to find a pair exactly at the threshold with probability ``recall``.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position. All rows and columns are
    returned, and an existing ``removed`` column is replaced. Duplicate rows count as one document
    and get the same result. Null text stays null, and fully removed text becomes an empty string.
    """
    docs = docs.drop("removed")
    renamed_df = rename_columns_by_position(docs, "doc_id", "text")
    blocks = Blocks.of(renamed_df)
    with temporary_steps(docs.sparkSession) as persist:
        paragraphs_df = persist(
            _find_duplicate_paragraphs(
                blocks, min_words, shingle_words, percent, recall
            )
        )
    with temporary_steps(docs.sparkSession) as persist:
        passages_df = persist(find_copied_passages(blocks, min_words))
    schema = StructType([*renamed_df.schema]).add(
        "removed", DataType.fromDDL(TEXT_SPANS_TYPE)
    )
    return blocks.revisit(
        paragraphs_df.union(passages_df), _remove_block_spans, schema
    ).toDF(*docs.columns, "removed")


def deduplicate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words from each document, and report removal totals."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated_df.select("doc_id", "text", *span_totals("removed"))

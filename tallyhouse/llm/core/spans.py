"""Schemas and helpers for the byte spans to remove from a block's texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, size

from tallyhouse.llm.core.ragged import to_list_array, merge_spans

# Half-open byte ranges, relative to the concatenated texts of a block. A span never crosses a
# text boundary.
BLOCK_SPANS_SCHEMA = "block long, start long, end long"
# The merged, sorted byte ranges of one text, relative to the start of that text.
TEXT_SPANS_TYPE = "array<struct<start: long, end: long>>"


def group_spans_by_text(spans: pa.Table, offsets: np.ndarray) -> pa.ListArray:
    """Convert ``BLOCK_SPANS_SCHEMA`` rows to one ``TEXT_SPANS_TYPE`` list per text in ``offsets``."""
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    # Add one byte of padding between texts so that spans of adjacent texts are not merged.
    padding = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + padding, ends + padding)
    offsets = offsets + np.arange(len(offsets))
    list_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(list_offsets, relative_spans)


def span_totals(spans_col: str) -> list[Column]:
    """Return ``n_removed`` (total bytes) and ``n_spans`` for a ``TEXT_SPANS_TYPE`` column."""
    total_bytes = aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return [
        total_bytes.alias("n_removed"),
        size(spans_col).cast("long").alias("n_spans"),
    ]

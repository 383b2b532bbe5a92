"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Shingles are globally ordered by ascending document frequency. Two sets can only reach the
threshold if their *prefixes* (their first few tokens) overlap (Chaudhuri et al., "A Primitive
Operator for Similarity Joins", 2006), so documents whose prefix tokens are all unique are pruned
up front. The rest are partitioned into groups of similar documents. A query's prefix tokens select
its candidate groups, and each group's token union gives an upper bound on the overlap before the
group is scanned (Li et al., "LES3: Learning-based Exact Set Similarity Search", 2021).

Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters
lowercased. A shorter text forms a single shingle. Null texts and texts with no words never match.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tallyhouse.llm.core.blocks import (
    Blocks,
    build_block_batch,
    rename_columns_by_position,
)
from tallyhouse.llm.core.exchange import collect_response_values, count_by_key
from tallyhouse.llm.core.hashing import mix64, hash_shingles, split_words
from tallyhouse.llm.core.ragged import (
    group_hashes,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
)
from tallyhouse.llm.core.set_groups import (
    SET_SCHEMA,
    cluster_sets,
    link_sets,
    materialize_sets,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.sources.scratch import temporary_steps


def _build_inverted_index(
    rows: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return a block's distinct tokens, their document counts and their flattened posting lists."""
    words = split_words(rows["text"])
    hashes, counts = hash_shingles(
        words.hashes, words.bounds[:-1], words.bounds[1:], shingle_words
    )
    order, group_starts = group_hashes(hashes)
    row_ids = get_parent_indices(counts)[order]
    is_new_posting = np.zeros(len(order), bool)
    is_new_posting[find_run_starts(row_ids)] = is_new_posting[group_starts] = True
    doc_counts = np.diff(
        lengths_to_offsets(is_new_posting)[np.append(group_starts, len(order))]
    )
    return hashes[order[group_starts]], doc_counts, row_ids[is_new_posting]


def _count_document_frequencies(
    rows: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, ...]:
    return _build_inverted_index(rows, shingle_words)[:2]


def _build_document_sets(
    block: int,
    rows: pa.RecordBatch,
    responses: pa.Table,
    shingle_words: int,
    percent: int,
) -> pa.RecordBatch:
    """Build one row per document, including tokens only if it passes the prefix filter."""
    vocabulary, doc_counts, row_ids = _build_inverted_index(rows, shingle_words)
    token_indices = get_parent_indices(doc_counts)
    frequencies = collect_response_values(responses)[token_indices].astype(np.int64)
    count_per_row = partial(np.bincount, minlength=len(rows))
    sizes = count_per_row(row_ids)
    prefix_lengths = sizes * (100 - percent) // 100 + 1
    is_candidate = count_per_row(row_ids[frequencies == 1]) < prefix_lengths

    selected = np.flatnonzero(is_candidate[row_ids])
    selected = selected[
        np.argsort(row_ids[selected] << 32 | frequencies[selected], kind="stable")
    ]
    row_ids = row_ids[selected]
    tokens = vocabulary[token_indices[selected]]
    frequencies = frequencies[selected]
    ranks = concat_ranges(0, count_per_row(row_ids))
    is_key = (ranks < prefix_lengths[row_ids]) & (frequencies > 1)
    max_key_frequencies, minhashes = np.zeros((2, len(rows)), np.int64)
    np.maximum.at(max_key_frequencies, row_ids[is_key], frequencies[is_key])
    # MinHash the middle 50% of tokens: the rarest are edits and the most frequent are boilerplate.
    is_mid_frequency = (ranks >= sizes[row_ids] // 4) & (
        ranks < sizes[row_ids] - sizes[row_ids] // 4
    )
    np.maximum.at(
        minhashes.view(np.uint64),
        row_ids[is_mid_frequency],
        mix64(tokens[is_mid_frequency]),
    )
    return build_block_batch(
        block,
        row=np.arange(len(rows)),
        doc_id=rows["doc_id"].cast(pa.int64()),
        n_shingles=sizes,
        tokens=to_list_array(
            lengths_to_offsets(count_per_row(row_ids)), tokens.view(np.int64)
        ),
        keys=to_list_array(
            lengths_to_offsets(count_per_row(row_ids[is_key])),
            tokens[is_key].view(np.int64),
        ),
        reach=max_key_frequencies,
        label=minhashes,
    )


def _cluster_documents(
    blocks: Blocks, shingle_words: int, percent: int, link_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return each row with its component's ``first`` row and any columns added by ``link_fn``."""
    frequencies = count_by_key(
        blocks, partial(_count_document_frequencies, shingle_words=shingle_words)
    )
    sets_df = materialize_sets(
        blocks.revisit(
            frequencies,
            partial(_build_document_sets, shingle_words=shingle_words, percent=percent),
            f"block long, row long, doc_id long, n_shingles long, {SET_SCHEMA}",
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"), "doc_id", "block", "row"
    )
    is_candidate = col("size") > 0
    singletons_df = sets_df.where(~is_candidate).withColumns(
        {"first": sort_key, "n_links": lit(0)}
    )
    linked_df = link_fn(sets_df.where(is_candidate), percent, sort_key)
    return linked_df.union(singletons_df.select(linked_df.columns))


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Link all document pairs whose Jaccard similarity is greater than or equal to ``percent``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id
    in its connected component) and ``n_links`` (the number of other rows directly linked to it).
    Duplicate rows link to each other. Rows with a null id are matched but never supply a component
    id. Other columns are ignored.

    Counting links is quadratic in the size of the largest cluster of distinct near-duplicates. With
    ``count_links=False``, the same components are found in linear time and ``n_links`` is omitted.
    """
    link_fn, count_columns = (
        (link_sets, ["n_links"]) if count_links else (cluster_sets, [])
    )
    with temporary_steps(docs.sparkSession) as persist:
        clustered_df = _cluster_documents(
            Blocks.of(docs.select("doc_id", "text")), shingle_words, percent, link_fn
        )
        component_id = col("first.doc_id").alias("component_id")
        return persist(
            clustered_df.select("doc_id", "n_shingles", component_id, *count_columns)
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row with the lowest id per ``jaccard_join`` component, preserving all columns."""

    def drop_rows(_: int, rows: pa.RecordBatch, duplicates: pa.Table) -> pa.RecordBatch:
        return rows.take(
            np.setdiff1d(np.arange(len(rows)), duplicates["row"].to_numpy())
        )

    renamed_df = rename_columns_by_position(docs, "doc_id", "text")
    blocks = Blocks.of(renamed_df)
    with temporary_steps(docs.sparkSession) as persist:
        clustered_df = _cluster_documents(blocks, shingle_words, percent, cluster_sets)
        is_canonical = (col("block") == col("first.block")) & (
            col("row") == col("first.row")
        )
        duplicates_df = persist(
            clustered_df.where(~is_canonical).select("block", "row")
        )
    return blocks.revisit(duplicates_df, drop_rows, renamed_df.schema).toDF(
        *docs.columns
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity on three-word shingles."""
    return jaccard_join(read_documents(spark, folder), shingle_words=3, percent=90)

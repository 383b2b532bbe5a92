"""Detect benchmark contamination in training documents, tolerating a few word substitutions.

A document overlaps an item if an ungapped alignment of ``window`` words has at most
``substitutions`` mismatches. Words are runs of letters and digits, compared case-insensitively.

A *spaced seed* hashes the words at fixed offsets and ignores those in between. The seeds are chosen
so that at least one avoids any placement of substitutions in a window, so there are no false
negatives (Kucherov et al., "Multiseed Lossless Filtration", 2005). Documents and items are joined
on the seed, and each hit is verified against the context words stored in the same row. Skewed
seeds, from phrases common to many items and documents, are distributed over a grid of tasks.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    least,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.llm.core.blocks import (
    get_block_bytes,
    split_batches_by_size,
    rename_columns_by_position,
)
from tallyhouse.llm.core.bloom import build_bloom_filter, might_contain
from tallyhouse.llm.core.hashing import TokenizedTexts, combine_hashes, split_words
from tallyhouse.llm.core.ragged import to_list_array
from tallyhouse.llm.corpus import read_benchmark, read_documents
from tallyhouse.operators.joins import fan_out_join
from tallyhouse.session import prepare
from tallyhouse.sources.scratch import materialize, temporary_steps

_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"
_SEED_SCHEMA = "seed long, position long, n_words long, around array<int>"


@dataclass(frozen=True)
class OverlapConfig:
    """Matching parameters for overlap detection.

    An item with fewer than ``window - substitutions`` words must match in full. Items with fewer
    than ``seed_words`` words are indistinguishable from common phrases and are ignored.
    """

    window: int = 13
    substitutions: int = 2
    seed_words: int = 7

    def masks(self) -> list[tuple[int, ...]]:
        """Return each seed's word offsets: the contiguous seed, then more by greedy set cover."""
        if not 0 < self.seed_words <= self.window - self.substitutions:
            raise ValueError(
                "A seed must fit into the words of a window that stay the same"
            )
        uncovered = set(combinations(range(self.window), self.substitutions))

        def get_covered_patterns(mask: tuple[int, ...]) -> set[tuple[int, ...]]:
            shifts = range(self.window - mask[-1])
            gaps = (
                [pos for pos in range(self.window) if pos - shift not in mask]
                for shift in shifts
            )
            return {
                pattern
                for gap in gaps
                for pattern in combinations(gap, self.substitutions)
            }

        candidates = [
            (0, *rest)
            for rest in combinations(range(1, self.window), self.seed_words - 1)
        ]
        coverage = {mask: get_covered_patterns(mask) for mask in candidates}
        selected = candidates[:1]
        while uncovered := uncovered - coverage[selected[-1]]:
            selected.append(
                max(candidates, key=lambda mask: len(coverage[mask] & uncovered))
            )
        return selected

    @property
    def offsets(self) -> range:
        """Word offsets, relative to a seed's start, that cover every window containing the seed."""
        return range(self.seed_words - self.window, self.window)


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    casefolded = pa.array(
        [text.decode(errors="replace").casefold() for text in raw_texts],
        pa.large_string(),
    )
    return split_words(
        pc.replace_substring_regex(casefolded, _OTHER_SEPARATORS, " "), _SEPARATORS
    )


def _extract_seeds(
    texts: DataFrame, config: OverlapConfig, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode ``text`` into one row per seed, optionally prefiltered by ``bloom_filter``.

    ``around`` holds the hashes of the context words at ``config.offsets``, null outside the text.
    """
    masks = config.masks()
    offsets = np.array(config.offsets)
    block_bytes = get_block_bytes(texts.sparkSession)

    def build_seed_batch(
        batch: pa.RecordBatch, words: TokenizedTexts, mask_idx: int
    ) -> pa.RecordBatch:
        mask = masks[mask_idx]
        n_seeds = max(len(words.hashes) - mask[-1], 0)
        seeds = combine_hashes(
            *(words.hashes[offset : offset + n_seeds] for offset in mask),
            np.uint64(mask_idx),
        )
        starts = (
            np.arange(n_seeds)
            if bloom_filter is None
            else np.flatnonzero(might_contain(bloom_filter, seeds))
        )
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + mask[-1] < words.bounds[row_idx + 1]
        starts = starts[in_bounds]
        row_idx = row_idx[in_bounds]
        text_start = words.bounds[row_idx]
        text_end = words.bounds[row_idx + 1]
        context_idx = starts[:, None] + offsets
        out_of_bounds = (context_idx < text_start[:, None]) | (
            context_idx >= text_end[:, None]
        )
        context_hashes = words.hashes.take(context_idx.ravel(), mode="clip").astype(
            np.int32
        )
        source_rows = batch.drop_columns("text").take(row_idx)
        seed_columns = {
            "seed": seeds[starts].view(np.int64),
            "position": starts - text_start,
            "n_words": text_end - text_start,
            "around": to_list_array(
                np.arange(len(starts) + 1) * len(offsets),
                pa.array(context_hashes, mask=out_of_bounds.ravel()),
            ),
        }
        return pa.record_batch(
            dict(zip(source_rows.column_names, source_rows.columns)) | seed_columns
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, block_bytes // 4):
            words = _tokenize_normalized(batch["text"])
            yield from (
                build_seed_batch(batch, words, mask_idx)
                for mask_idx in range(len(masks))
            )

    schema = StructType([*texts.drop("text").schema, *DataType.fromDDL(_SEED_SCHEMA)])
    return texts.mapInArrow(process_partition, schema)


def _build_match_bitmask(config: OverlapConfig) -> Column:
    """Build a bitmask of the context words that match within any window with enough matches."""
    window_starts = range(len(config.offsets) - config.window + 1)
    min_matches = least("item_words", lit(config.window - config.substitutions))
    verified_bits = lit(0)
    for start in window_starts:
        window_bits = col("equal").bitwiseAND((2**config.window - 1) << start)
        verified_bits = verified_bits.bitwiseOR(
            when(bit_count(window_bits) >= min_matches, window_bits).otherwise(0)
        )
    return verified_bits


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", xxhash64("text"))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlap between a document and a ``benchmark`` item.

    Each row has ``doc_id``, ``item_id``, and the overlap's zero-based ``first_word`` and
    ``last_word`` in the document. ``text_hash`` disambiguates texts with duplicate or null IDs.
    Null and empty texts never match, duplicate rows count once, and other columns are ignored.
    """
    prepare(docs.sparkSession)
    item_seeds = materialize(
        _extract_seeds(benchmark.select("item_id", "text").distinct(), config).toDF(
            "item_id", "seed", "item_position", "item_words", "item_around"
        )
    )
    texts = _with_text_hash(docs.select("doc_id", "text"))
    bloom_filter = build_bloom_filter(item_seeds.select(col("seed").alias("key")))
    doc_seeds = materialize(_extract_seeds(texts, config, bloom_filter))
    match_bits = sum(
        when(col("around")[i] == col("item_around")[i], 2**i).otherwise(0)
        for i in range(len(config.offsets))
    )
    verified_bits = col("verified")

    def highest_bit_to_position(bits: Column) -> Column:
        return col("position") + config.offsets[0] + length(F.bin(bits)) - 1

    alignment_shift = (col("position") - col("item_position")).alias("shift")
    return (
        fan_out_join(doc_seeds, item_seeds, ["seed"])
        .withColumn("equal", explode(array(match_bits)))
        .withColumn("verified", _build_match_bitmask(config))
        .where(verified_bits != 0)
        .groupBy("doc_id", "text_hash", "item_id", alignment_shift)
        .agg(
            F.min(
                highest_bit_to_position(verified_bits.bitwiseAND(-verified_bits))
            ).alias("first_word"),
            F.max(highest_bit_to_position(verified_bits)).alias("last_word"),
        )
        .drop("shift")
    )


def _join_overlap_summary(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, how: str
) -> DataFrame:
    overlap_length = col("last_word") - col("first_word") + 1
    with temporary_steps(docs.sparkSession) as persist_result:
        overlap_summary = persist_result(
            find_overlaps(docs, benchmark, config)
            .groupBy(struct("doc_id", "text_hash").alias("document"))
            .agg(
                count("*").alias("n_overlaps"),
                F.max(overlap_length).alias("longest_overlap"),
                F.min("item_id").alias("first_item_id"),
            )
        )
    keyed_docs = _with_text_hash(docs).withColumn(
        "document", struct("doc_id", "text_hash")
    )
    return keyed_docs.join(overlap_summary, "document", how).drop(
        "document", "text_hash"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and a summary of ``find_overlaps`` for each input row."""
    return _join_overlap_summary(
        docs.select("doc_id", "text"), benchmark, config, "left"
    ).select(
        "doc_id",
        col("n_overlaps").isNotNull().alias("contaminated"),
        coalesce_zero("n_overlaps").alias("n_overlaps"),
        coalesce_zero("longest_overlap").alias("longest_overlap"),
        "first_item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_overlaps``, preserving all input columns."""
    renamed_docs = rename_columns_by_position(docs, "doc_id", "text")
    return _join_overlap_summary(renamed_docs, benchmark, config, "left_anti").toDF(
        *docs.columns
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document in the corpus contains a benchmark passage."""
    return flag_contaminated(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )

"""A probabilistic suffix tree over words: a language model with variable-length contexts.

The root is a unigram model. The tree grows one level at a time: a frequent context becomes a
*state* if its next-token distribution diverges enough from that of its suffix, the context without
its oldest word. Each token is scored using the longest state that matches the preceding words
(Ron et al., "The Power of Amnesia", 1996).

A text is tokenized into ASCII-lowercased words followed by one end-of-text token, which also serves
as the context of the first word. The tree is stored as a table that grows with the corpus. It is
never broadcast or collected; each block of documents looks up only the nodes it needs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    crc32,
    lit,
    log,
    log10,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.llm.core.blocks import Blocks
from tallyhouse.llm.core.bloom import build_bloom_filter, might_contain
from tallyhouse.llm.core.exchange import (
    lookup_response_values,
    bucket_column,
    assign_buckets,
    build_bucket_requests,
    build_responses,
)
from tallyhouse.llm.core.hashing import combine_hashes, split_words
from tallyhouse.llm.core.ragged import (
    flatten_lists,
    reduce_by_hash,
    lengths_to_offsets,
    concat_ranges,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.scratch import materialize, temporary_steps

# An arbitrary hash value for the end-of-text token.
_END_OF_TEXT_TOKEN = np.uint64(0x5851F42D4C957F2D)
_NODES_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class SuffixTree:
    """The fitted model, stored as two tables that map a hash ``key`` to a ``value``.

    ``root`` holds the token counts. ``nodes`` maps each (state, token) pair to the token's log10
    probability. It also maps the bitwise complement of each state's hash to the log10 backoff weight
    that scales the suffix's probabilities for all other tokens. Both are 32-bit floats.
    """

    root: DataFrame
    nodes: DataFrame
    depth: int
    tokens: int
    vocabulary: int


def _tokenize(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts, and the token count of each text."""
    words = split_words(batch["text"])
    return (
        np.insert(words.hashes, words.bounds[1:], _END_OF_TEXT_TOKEN),
        np.diff(words.bounds) + 1,
    )


def _iter_context_levels(
    tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield four arrays over all token positions for each context length, starting at one.

    They hold whether a context of that length exists at the position, the context hash, the n-gram
    hash (context plus token), and the suffix hash (the n-gram without its oldest word).
    """
    ngrams = tokens
    n_preceding = concat_ranges(0, lengths)
    while True:
        contexts, suffixes = np.roll(ngrams, 1), ngrams
        ngrams = combine_hashes(contexts, suffixes)
        yield n_preceding >= 0, contexts, ngrams, suffixes
        n_preceding -= 1


def _count_tokens(blocks: Blocks) -> DataFrame:
    n_buckets = blocks.count

    def count_block(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = np.unique(_tokenize(batch)[0], return_counts=True)
        return build_bucket_requests(
            block,
            assign_buckets(keys, n_buckets),
            key=keys.view(np.int64),
            count=counts,
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys = flatten_lists(partial_counts["key"])
        unique_indices, counts = reduce_by_hash(
            keys, flatten_lists(partial_counts["count"]), np.add
        )
        return pa.table({"key": keys[unique_indices], "count": counts})

    partial_counts_df = blocks.map(
        count_block, "block long, bucket long, key array<long>, count array<long>"
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "key long, count long"
    )


def _count_ngrams(
    blocks: Blocks, depth: int, candidate_filter: Broadcast, min_count: int
) -> DataFrame:
    """Count n-grams with ``depth`` context tokens, keeping those seen at least ``min_count`` times.

    An n-gram is only relevant if its context is frequent and its suffix is in the tree, so the
    Bloom filter ``candidate_filter`` prunes the others before the shuffle.
    """
    n_buckets = blocks.count

    def count_block(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        has_context, contexts, ngrams, suffixes = next(
            islice(_iter_context_levels(*_tokenize(batch)), depth - 1, None)
        )
        positions = np.flatnonzero(
            has_context & might_contain(candidate_filter, ~contexts)
        )
        positions = positions[might_contain(candidate_filter, suffixes[positions])]
        unique_indices, counts = reduce_by_hash(
            ngrams[positions], np.ones(len(positions), np.int8), np.add
        )
        positions = positions[unique_indices]
        return build_bucket_requests(
            block,
            assign_buckets(ngrams[positions], n_buckets),
            context=contexts[positions].view(np.int64),
            suffix=suffixes[positions].view(np.int64),
            count=counts.astype(np.int32),
        )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        contexts = flatten_lists(partial_counts["context"])
        suffixes = flatten_lists(partial_counts["suffix"])
        keys = combine_hashes(contexts.view(np.uint64), suffixes.view(np.uint64)).view(
            np.int64
        )
        unique_indices, counts = reduce_by_hash(
            keys, flatten_lists(partial_counts["count"]), np.add
        )
        frequent = unique_indices[counts >= min_count]
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "key": keys[frequent],
                "context": contexts[frequent],
                "suffix": suffixes[frequent],
                "count": counts,
            }
        )

    partial_counts_df = blocks.map(
        count_block,
        "block long, bucket long, context array<long>, suffix array<long>, count array<int>",
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        merge_counts, "key long, context long, suffix long, count long"
    )


def _select_states(estimates_df: DataFrame, min_divergence: float) -> DataFrame:
    """Return the contexts that pass the divergence test, with their backoff weights."""
    context_prob = col("probability")
    suffix_prob = col("inherited")
    remaining_mass = 1 - F.sum(context_prob)
    backoff_weight = remaining_mass / (1 - F.sum(suffix_prob))
    divergence = F.sum(
        context_prob * log(context_prob / suffix_prob)
    ) + remaining_mass * log(backoff_weight)
    is_significant = 2 * col("seen") * divergence >= min_divergence * count("*")
    return (
        estimates_df.groupBy("context", "seen")
        .agg(backoff_weight.alias("weight"), is_significant.alias("passes"))
        .where("passes")
        .select("context", "weight")
    )


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_context: int = 16,
    min_count: int = 4,
    discount: float = 0.75,
    min_divergence: float = 6.0,
) -> SuffixTree:
    """Fit a suffix tree on the ``text`` column of ``docs``.

    A context of up to ``max_depth`` tokens is tested if it occurs at least ``min_context`` times and
    its suffix is a state. Tokens that follow it at least ``min_count`` times get an explicit
    probability from their count minus ``discount``. All other tokens back off to the suffix and
    share the remaining probability mass. The context becomes a state if the G statistic of the two
    distributions (their Kullback-Leibler divergence times twice the context count) reaches
    ``min_divergence`` per explicit probability. The root uses add-one smoothing, with a single class
    for unknown words.

    Null text is treated as empty, and duplicate rows are counted each time they occur.
    """
    if not 0 < discount < min_count <= min_context:
        raise ValueError("Needs 0 < discount < min_count <= min_context")
    with temporary_steps(docs.sparkSession) as persist:
        blocks = Blocks.of(docs.select("text"))
        counts_df = materialize(_count_tokens(blocks))
        n_tokens, vocab_size = counts_df.agg(
            coalesce_zero(F.sum("count")), count("*")
        ).first()
        level_df = counts_df.withColumn(
            "probability", (col("count") + 1) / (n_tokens + vocab_size + 1)
        )
        root, depth = persist(counts_df.toDF("key", "value")), 0
        nodes = [root.limit(0)]
        state_key = bitwise_not("context").alias("key")
        while depth < max_depth:
            contexts_df = counts_df.where(col("count") >= min_context).select(
                "key", "count"
            )
            contexts_df = contexts_df.toDF("context", "seen")
            candidate_filter = build_bloom_filter(
                level_df.select("key").union(contexts_df.select(state_key))
            )
            counts_df = materialize(
                _count_ngrams(blocks, depth + 1, candidate_filter, min_count)
            )
            candidate_filter.destroy()
            suffixes_df = level_df.select("key", "probability").toDF(
                "suffix", "inherited"
            )
            estimates_df = materialize(
                counts_df.join(suffixes_df, "suffix")
                .join(contexts_df, "context")
                .withColumn("probability", (col("count") - discount) / col("seen"))
                .drop("suffix", "count")
            )
            states_df = materialize(_select_states(estimates_df, min_divergence))
            if states_df.isEmpty():
                break
            level_df = materialize(
                estimates_df.join(states_df, "context", "left_semi").select(
                    "key", "probability"
                )
            )
            nodes.append(level_df.select("key", log10("probability").alias("value")))
            nodes.append(states_df.select(state_key, log10("weight").alias("value")))
            depth += 1
        nodes = persist(
            union_all(nodes).withColumn("value", col("value").cast("float"))
        )
        return SuffixTree(root, nodes, depth, n_tokens, vocab_size)


def _iter_lookup_keys(
    tokens: np.ndarray, lengths: np.ndarray, depth: int, in_tree: Broadcast
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (positions, lookup keys) for each level: first its states, then its n-grams."""
    state_positions = ngram_positions = np.arange(len(tokens))
    for has_context, contexts, ngrams, _ in islice(
        _iter_context_levels(tokens, lengths), depth
    ):
        state_positions = state_positions[
            has_context[state_positions]
            & might_contain(in_tree, ~contexts[state_positions])
        ]
        yield state_positions, ~contexts[state_positions]
        ngram_positions = ngram_positions[
            has_context[ngram_positions]
            & might_contain(in_tree, ngrams[ngram_positions])
        ]
        yield ngram_positions, ngrams[ngram_positions]


def _lookup_block_keys(
    blocks: Blocks,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    lookup_df: DataFrame,
) -> DataFrame:
    """Look up each block's distinct keys in ``lookup_df``, returning null for missing keys.

    The responses are materialized so that one lookup's shuffle is freed before the next begins.
    """
    # Scale buckets with the table too, so a small input does not pull a large table into few tasks.
    n_buckets = max(blocks.count, lookup_df.count() // _NODES_PER_BUCKET + 1)

    def build_requests(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, _ = np.unique(extract_keys(batch), return_counts=True)
        return build_bucket_requests(
            block, assign_buckets(keys, n_buckets), key=keys.view(np.int64)
        )

    def resolve_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
        indices = pc.index_in(
            pc.list_flatten(requests["key"]), entries["key"].combine_chunks()
        )
        return build_responses(
            requests, entries["value"].take(indices).combine_chunks()
        )

    grouped_requests = blocks.map(
        build_requests, "block long, bucket long, key array<long>"
    ).groupBy("bucket")
    grouped_entries = lookup_df.withColumn(
        "bucket", bucket_column("key", n_buckets)
    ).groupBy("bucket")
    schema = f"block long, bucket long, value array<{dict(lookup_df.dtypes)['value']}>"
    return materialize(
        grouped_requests.cogroup(grouped_entries).applyInArrow(resolve_requests, schema)
    )


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its ``text`` as ``score``.

    ``base_score`` is the unigram score from the root alone. ``n_tokens`` includes the end-of-text
    token, and ``n_known`` counts in-vocabulary tokens. Null or empty text is a single end-of-text
    token. Null ids and duplicate rows pass through, and other columns are ignored. A tree fitted on
    no rows treats every token as the unknown word, with probability 1.
    """
    blocks = Blocks.of(docs.select(col("doc_id").cast("long"), "text"))
    log_total = math.log10(tree.tokens + tree.vocabulary + 1)
    iter_lookups = partial(
        _iter_lookup_keys, depth=tree.depth, in_tree=build_bloom_filter(tree.nodes)
    )

    def concat_keys(lookups: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *(keys for _, keys in lookups)])

    def score_block(
        _: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> pa.RecordBatch:
        tokens, lengths = _tokenize(batch)
        counts = lookup_response_values(tokens, responses, "count")
        lookups = list(iter_lookups(tokens, lengths))
        values = lookup_response_values(concat_keys(lookups), responses)
        base_scores = np.log10(np.nan_to_num(counts) + 1) - log_total
        scores = base_scores.copy()
        for i, (positions, _) in enumerate(lookups):
            level_values, values = np.split(values, [len(positions)])
            positions = positions[~np.isnan(level_values)]
            level_values = level_values[~np.isnan(level_values)]
            # A longer state applies its backoff weight unless it has an explicit probability.
            scores[positions] = (
                level_values if i % 2 else scores[positions] + level_values
            )
        doc_starts = lengths_to_offsets(lengths)[:-1]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(base_scores, doc_starts),
            "score": np.add.reduceat(scores, doc_starts),
        }
        return pa.record_batch(columns)

    counts_df = _lookup_block_keys(blocks, lambda batch: _tokenize(batch)[0], tree.root)
    values_df = _lookup_block_keys(
        blocks, lambda batch: concat_keys(iter_lookups(*_tokenize(batch))), tree.nodes
    )
    responses_df = union_all([counts_df.withColumnRenamed("value", "count"), values_df])
    return blocks.revisit(
        responses_df,
        score_block,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a suffix tree trained on six sevenths of the corpus.

    The ``held_out`` split is based on a checksum of the id. Documents with a null id are held out.
    """
    docs = read_documents(spark, folder)
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 7
    held_out = coalesce(fold == 2, lit(True))
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

"""Exact Jaccard similarity self-join that avoids an all-pairs comparison.

When sets are sorted by ascending element frequency, two similar sets must overlap within a short
prefix, because each can have only a few unmatched elements. The prefix elements are the join keys.
This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Small sets from a small vocabulary have no rare elements, so they use composite keys.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.operators.joins import fan_out_join, lookup
from tallyhouse.sources.scratch import materialize

# Maximum set size for composite keys, and maximum elements per key. Both bound the keys per set.
_SMALL_SET_SIZE = 19
_MAX_KEY_WIDTH = 4


def _sort_elements_by_frequency(
    sets_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    elements = sets_df.select(
        *group_columns, "id", explode("elements").alias("element")
    )
    frequencies = elements.groupBy(*group_columns, "element").count()
    sorted_elements = sort_array(collect_list(struct("count", "element")))
    return (
        lookup(elements, frequencies, [*group_columns, "element"])
        .groupBy(*group_columns, "id")
        .agg(sorted_elements["element"].alias("elements"))
    )


def _build_join_keys(threshold: Fraction, max_unmatched_ratio: Fraction) -> Column:
    """Build join keys for a set whose match may lack up to ``max_unmatched_ratio`` of its elements."""
    elements = col("elements")
    size = F.size("elements")
    max_unmatched = floor_div(
        size * max_unmatched_ratio.numerator, max_unmatched_ratio.denominator
    ).cast("int")
    # Two distinct sets need at least this many common elements to reach the threshold.
    key_width = min(_MAX_KEY_WIDTH, ceil(threshold / (1 - threshold)))
    prefix_length = key_width + floor(_SMALL_SET_SIZE * max_unmatched_ratio)
    index_combinations = lit(
        [list(indices) for indices in combinations(range(prefix_length), key_width)]
    )
    composite_keys = transform(
        F.filter(
            index_combinations,
            lambda indices: indices[key_width - 1]
            < least(max_unmatched + key_width, size),
        ),
        lambda indices: xxhash64(*[elements[indices[i]] for i in range(key_width)]),
    )
    single_keys = transform(
        F.slice(elements, 1, max_unmatched + 1), lambda element: xxhash64(element)
    )
    # A small set that could match a large one needs both composite and single-element keys.
    return flatten(
        array_compact(
            array(
                when(size <= _SMALL_SET_SIZE, composite_keys),
                when(size >= ceil((_SMALL_SET_SIZE + 1) * threshold), single_keys),
            )
        )
    )


def find_similar_sets(
    sets_df: DataFrame, group_columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return all pairs (``id_a``, ``id_b``) whose Jaccard ``similarity`` is at least ``threshold``.

    ``sets_df`` has a unique ``id`` and an array of distinct ``elements``. Rows are paired only
    within the same ``group_columns`` values, and a group must not contain duplicate sets.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    exact_threshold = Fraction(threshold).limit_denominator(1000)
    sorted_sets = materialize(_sort_elements_by_frequency(sets_df, group_columns))

    def explode_keys(side: str, max_unmatched_ratio: Fraction) -> DataFrame:
        rank = struct(F.size("elements").alias("size"), "id").alias(side)
        return sorted_sets.select(
            *group_columns,
            rank,
            explode(_build_join_keys(exact_threshold, max_unmatched_ratio)).alias("key")
        )

    # The smaller set of a pair can have fewer unmatched elements, so it uses a shorter prefix.
    candidates = (
        fan_out_join(
            explode_keys("a", (1 - exact_threshold) / (1 + exact_threshold)),
            explode_keys("b", 1 - exact_threshold),
            [*group_columns, "key"],
        )
        .where(col("a") < col("b"))
        .where(
            col("a.size") * exact_threshold.denominator
            >= col("b.size") * exact_threshold.numerator
        )
        .select(col("a.id").alias("id_a"), col("b.id").alias("id_b"))
        .distinct()
    )
    intersection_size = F.size(array_intersect("elements_a", "elements_b"))
    union_size = F.size("elements_a") + F.size("elements_b") - intersection_size
    elements_by_id = sorted_sets.select("id", "elements")
    return (
        candidates.join(elements_by_id.toDF("id_a", "elements_a"), "id_a")
        .join(elements_by_id.toDF("id_b", "elements_b"), "id_b")
        .where(
            intersection_size * exact_threshold.denominator
            >= union_size * exact_threshold.numerator
        )
        .select("id_a", "id_b", (intersection_size / union_size).alias("similarity"))
    )

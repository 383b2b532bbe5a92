"""Exact Jaccard similarity join over candidate sets, computed on groups of sets.

Similar sets are packed into groups of bounded size, each stored with the union of its tokens. Two
groups form a candidate pair if they share a blocking *key*. A member's overlap with the other
group's union is an upper bound on its overlap with any set in that group, so exact similarities
are computed only for members whose bound reaches the threshold.

Pairs of sets are never materialized as rows, and identical sets are deduplicated into one node. A
large cluster of near-duplicates spans many groups, whose comparisons are distributed across tasks
and emit one row per member. Counting links requires comparing all pairs of these groups. Finding
connected components does not, so ``cluster_sets`` runs in time linear in the cluster size.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.functions.numbers import ceil_div, coalesce_zero
from tallyhouse.llm.core.ragged import get_parent_indices
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.sources.scratch import materialize, temporary_steps

# Input schema of ``materialize_sets``. ``tokens``: the distinct tokens, in a canonical order.
# ``keys``: blocking keys; sets that should be compared must share at least one.
# ``reach``: an upper bound on the number of sets that have any one of these keys.
# ``label``: a grouping hint that similar sets tend to share.
SET_SCHEMA = "tokens array<long>, keys array<long>, reach long, label long"

# Approximate limits on the sets and tokens per group. They only affect how work is partitioned.
GROUP_SETS = 256
TOKENS_PER_GROUP = 32_768
# A key with more groups than this is a hot key; ``cluster_sets`` first tries to merge them cheaply.
CROWDED_GROUPS = 32

_GROUP_PAIRS_PER_BATCH = 256


def materialize_sets(sets: DataFrame) -> DataFrame:
    """Materialize ``SET_SCHEMA`` rows, adding a node ID, the set size and a token fingerprint."""
    fingerprint_fields = xxhash64("tokens").alias("high"), xxhash64(
        lit(1), "tokens"
    ).alias("low")
    derived_columns = {
        "node": monotonically_increasing_id(),
        "size": size("tokens").cast("long"),
        "fingerprint": struct(*fingerprint_fields),
    }
    return materialize(sets.withColumns(derived_columns))


def _build_groups(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Hash-partition each label's nodes into groups of bounded size and materialize them.

    If ``kin`` is not null, the label identifies a known connected component of that many nodes,
    and all its groups share one ``family`` ID. Any other group has a ``family`` ID of its own.
    """
    n_groups = greatest(
        ceil_div(count("*"), GROUP_SETS), ceil_div(F.sum("size"), TOKENS_PER_GROUP)
    )
    group_id = xxhash64("label", pmod("fingerprint.low", "parts"))
    nodes_with_counts = lookup(
        nodes, nodes.groupBy("label").agg(n_groups.alias("parts")), "label"
    )
    members = sets.select("node", "size", "tokens", "keys").join(
        nodes_with_counts.select(
            "node", "copies", "label", "kin", group_id.alias("group")
        ),
        "node",
    )
    grouped_members = members.groupBy("group", "label", "kin").agg(
        collect_list(struct("node", "copies", "size", "tokens", "keys")).alias(
            "members"
        )
    )
    tokens = flatten("members.tokens")
    content = struct(
        col("members.node").alias("nodes"),
        col("members.copies").alias("copies"),
        col("members.size").alias("sizes"),
        tokens.alias("tokens"),
        sort_array(array_distinct(tokens)).alias("union"),
    )
    groups = grouped_members.select(
        "group",
        nvl2("kin", "label", "group").alias("family"),
        coalesce("kin", size("members")).alias("family_size"),
        array_min("members.size").alias("smallest"),
        array_max("members.size").alias("largest"),
        array_distinct(flatten("members.keys")).alias("keys"),
        content.alias("content"),
    )
    return materialize(groups)


def _build_key_matrix(groups: DataFrame, visits: Column) -> DataFrame:
    """Return one row per shared ``key`` and group (``side``), with the key's group ``count``.

    ``visits`` marks the probe groups, which are compared with all other groups that have the key.
    It may reference the ``leader`` column, the largest ``family`` with that key.
    """
    group_info = struct(
        "group", "family", "smallest", "largest", visits.alias("visits")
    )
    largest_family = F.max(struct("family_size", "family"))["family"]
    key_matrix = groups.withColumn("key", explode("keys"))
    key_stats = key_matrix.groupBy("key").agg(
        count("*").alias("count"), largest_family.alias("leader")
    )
    key_matrix = lookup(key_matrix, key_stats.where(col("count") > 1), "key")
    return materialize(key_matrix.select("key", "count", group_info.alias("side")))


def _meetings(groups: DataFrame, key_matrix: DataFrame, percent: int) -> DataFrame:
    """Pair each probe group (``left``) with the groups (``right``) that pass the size filter.

    A group is also paired with itself, unless its members are already known to be connected.
    """
    probe_groups = key_matrix.where("side.visits").withColumnRenamed("side", "left")
    candidate_groups = key_matrix.withColumnRenamed("side", "right")
    pairs = (
        tiled_join(probe_groups, candidate_groups, ["key"], "count", col("right.group"))
        .where(col("left.family") != col("right.family"))
        .where(~col("right.visits") | (col("left.group") < col("right.group")))
        .where(100 * col("left.largest") >= percent * col("right.smallest"))
        .where(100 * col("right.largest") >= percent * col("left.smallest"))
        .select(col("left.group").alias("left"), col("right.group").alias("right"))
    )
    self_join_groups = groups.where(
        (col("family") == col("group")) & (col("family_size") > 1)
    )
    return pairs.distinct().union(self_join_groups.select("group", "group"))


def _filter_candidate_members(
    group: dict, common_tokens: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members with enough ``common_tokens`` to match, and their incidence matrix."""
    token_idx = np.searchsorted(common_tokens, group["tokens"]).clip(
        max=len(common_tokens) - 1
    )
    token_mask = common_tokens[token_idx] == group["tokens"]
    member_idx = get_parent_indices(group["sizes"])
    max_overlap = np.bincount(member_idx[token_mask], minlength=len(group["sizes"]))
    is_candidate = 100 * max_overlap >= percent * group["sizes"]
    token_mask &= is_candidate[member_idx]
    exact_dtype = np.float32 if len(common_tokens) < 2**24 else np.float64
    incidence = np.zeros((is_candidate.sum(), len(common_tokens)), exact_dtype)
    incidence[
        np.cumsum(is_candidate)[member_idx[token_mask]] - 1, token_idx[token_mask]
    ] = 1
    return np.flatnonzero(is_candidate), incidence


def _find_component_roots(
    adjacency: np.ndarray, left_roots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite adjacency matrix with its lowest connected left node."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right_roots = np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        updated_roots = np.minimum(
            left_roots, np.where(adjacency, right_roots, sentinel).min(axis=1)
        )
        if np.array_equal(updated_roots, left_roots):
            return left_roots, right_roots
        left_roots = updated_roots


def _compare_groups(left: dict, right: dict, percent: int) -> Iterator[np.ndarray]:
    """Compare two groups and yield three-row arrays of node IDs, component roots and link counts."""
    common_tokens = np.intersect1d(left["union"], right["union"], assume_unique=True)
    if not len(common_tokens):
        return
    left_idx, left_incidence = _filter_candidate_members(left, common_tokens, percent)
    if not len(left_idx):
        return
    right_idx, right_incidence = _filter_candidate_members(
        right, common_tokens, percent
    )
    if not len(right_idx):
        return
    intersection_size = (left_incidence @ right_incidence.T).astype(np.int64)
    union_size = (
        left["sizes"][left_idx, None] + right["sizes"][right_idx] - intersection_size
    )
    adjacency = 100 * intersection_size >= percent * union_size
    left_nodes = left["nodes"][left_idx]
    right_nodes = right["nodes"][right_idx]
    left_roots, right_roots = _find_component_roots(adjacency, left_nodes)
    adjacency &= left_nodes[:, None] != right_nodes
    yield np.stack([left_nodes, left_roots, adjacency @ right["copies"][right_idx]])
    if left["nodes"][0] != right["nodes"][0]:
        yield np.stack([right_nodes, right_roots, left["copies"][left_idx] @ adjacency])


def _build_spanning_edges(
    groups: DataFrame, key_matrix: DataFrame, percent: int
) -> DataFrame:
    """Return edges that span the components, each with a partial ``links`` count for its ``source``."""

    def to_numpy_dict(content: pa.StructScalar) -> dict:
        return {name: values.values.to_numpy() for name, values in content.items()}

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for left, right in zip(*batch.columns)
            for result in _compare_groups(
                to_numpy_dict(left), to_numpy_dict(right), percent
            )
        )
        for chunk in batched(results, _GROUP_PAIRS_PER_BATCH):
            edges = np.hstack(chunk)
            edges = np.ascontiguousarray(edges[:, edges[2] > 0])
            yield pa.record_batch(list(edges), ["source", "target", "links"])

    group_pairs = _meetings(groups, key_matrix, percent)
    # One probe group can have very many pairs. Join the left side last, when the rows are large
    # enough for Spark to split the skewed partitions.
    for side in ("right", "left"):
        contents = groups.select("group", "content").toDF(side, f"{side}_content")
        group_pairs = group_pairs.join(contents, side)
    return group_pairs.select("left_content", "right_content").mapInArrow(
        compare_batches, "source long, target long, links long"
    )


def _deduplicate_sets(
    sets: DataFrame, percent: int, order: Column
) -> tuple[DataFrame, DataFrame]:
    """Return one node per distinct set, and the candidate nodes that share a key with another."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    nodes = materialize(
        sets.groupBy("fingerprint").agg(
            *[F.min(name).alias(name) for name in ("node", "size", "reach", "label")],
            count("*").alias("copies"),
            F.min(order).alias("first"),
        )
    )
    candidates = nodes.where(col("reach") > col("copies"))
    return nodes, candidates.withColumn("kin", lit(None).cast("long"))


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _with_representative(
    sets: DataFrame, nodes: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Join each set with its component's minimum ``first`` and its node's ``extra_columns``."""
    nodes = materialize(
        nodes.select("fingerprint", "first", "component", *extra_columns)
    )
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    assignments = lookup(nodes.drop("first"), representatives, "component").drop(
        "component"
    )
    return sets.join(assignments, "fingerprint")


def _relabel_large_components(nodes: DataFrame) -> DataFrame:
    """Assign one label to all nodes of each large ``component`` and store its size in ``kin``."""
    component_sizes = nodes.groupBy("component").agg(count("*").alias("kin"))
    large_components = component_sizes.where(col("kin") > CROWDED_GROUPS)
    nodes = lookup(nodes.drop("kin"), large_components, "component", "left")
    return materialize(
        nodes.withColumn("label", nvl2("kin", xxhash64("component"), "label"))
    )


def link_sets(sets: DataFrame, percent: int, order: Column) -> DataFrame:
    """Link the sets from ``materialize_sets`` whose Jaccard similarity is at least ``percent``.

    Sets must be non-empty. Adds ``n_links``, the number of other rows that a row is linked to,
    and ``first``, the minimum ``order`` in its connected component, including the row itself.
    """
    nodes, candidates = _deduplicate_sets(sets, percent, order)
    groups = _build_groups(sets, candidates)
    edges = materialize(
        _build_spanning_edges(
            groups, _build_key_matrix(groups, visits=lit(True)), percent
        )
        .groupBy("source", "target")
        .agg(F.sum("links").alias("links"))
    )
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes = _with_component(nodes, connected_components(edges)).join(
        degrees, "node", "left"
    )
    return _with_representative(
        sets, nodes, (col("copies") - 1 + coalesce_zero("links")).alias("n_links")
    )


def cluster_sets(sets: DataFrame, percent: int, order: Column) -> DataFrame:
    """Compute the same ``first`` as ``link_sets``, skipping comparisons that cannot change it.

    For a hot key, the first pass compares groups only with the largest one, which connects most
    of a near-duplicate cluster. The second pass regroups their members by connected component and
    compares all candidate group pairs except those within the same ``family``.
    """
    nodes, candidates = _deduplicate_sets(sets, percent, order)
    is_hot_key = col("count") > CROWDED_GROUPS
    is_leader = col("family") == col("leader")
    with temporary_steps(sets.sparkSession) as persist_result:
        groups = _build_groups(sets, candidates)
        key_matrix = _build_key_matrix(groups, visits=is_leader | ~is_hot_key)
        components = persist_result(
            connected_components(_build_spanning_edges(groups, key_matrix, percent))
        )
        hot_groups = groups.join(
            key_matrix.where(is_hot_key).select("side.group"), "group", "left_semi"
        )
        unresolved_nodes = persist_result(
            hot_groups.select(explode("content.nodes").alias("node"))
        )
    if not unresolved_nodes.isEmpty():
        relabeled_nodes = _relabel_large_components(
            _with_component(candidates.join(unresolved_nodes, "node"), components)
        )
        groups = _build_groups(sets, relabeled_nodes)
        edges = _build_spanning_edges(
            groups, _build_key_matrix(groups, visits=~is_leader), percent
        )
        components = connected_components(
            edges.select("source", "target").union(components)
        )
    return _with_representative(sets, _with_component(nodes, components))

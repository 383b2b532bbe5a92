"""Graph algorithms implemented as iterative joins on edges with ``source`` and ``target`` columns.

They run to convergence with no depth limit. Each iteration is materialized to shared storage,
which keeps query plans short and limits recomputation after executor loss to part of one iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import strict_sum
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.sources.scratch import materialize

# A node with more rows than this is treated as a hub.
_HUB_ROW_THRESHOLD = 64
# Iterations after which shortcut edges double in length, and the per-node limit for each length.
_DOUBLING_PASSES = range(6, 26)
_MAX_SHORTCUTS_PER_NODE = 4


def _expand_open_paths(paths: DataFrame) -> DataFrame:
    """Extend each open path with its target's paths, unless the target is a hub with open paths."""
    node_stats = paths.groupBy("source").agg(
        F.count("*").alias("rows"), bool_or("open").alias("open")
    )
    expandable_nodes = node_stats.where(
        ~col("open") | (col("rows") <= _HUB_ROW_THRESHOLD)
    )
    suffixes = lookup(paths, expandable_nodes, "source", "left_semi").select(
        col("source").alias("target"),
        struct("target", "open", "weight", "length").alias("rest"),
    )
    empty_suffix = struct(
        "target", "open", lit(1).alias("weight"), lit(0).alias("length")
    )
    extended_paths = (
        lookup(paths.where("open"), suffixes, "target", "left")
        .withColumn("rest", coalesce("rest", empty_suffix))
        .select(
            "source",
            "rest.target",
            "rest.open",
            try_multiply("weight", "rest.weight").alias("weight"),
            try_add("length", "rest.length").alias("length"),
        )
    )
    return union_all([paths.where(~col("open")), extended_paths])


def sum_path_weights(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return path totals from each node to each sink, and every ``node`` that can reach a cycle.

    Nodes that can reach a cycle are excluded from the totals. Edge ``weight`` is multiplied along
    each path and summed over all paths; it is null on 64-bit overflow. ``length`` is the length of
    the longest path.

    A path is *open* while its target is not a sink. Expanding all open paths at once doubles the
    depth covered in each iteration. A hub is not expanded until it is fully resolved, since that
    would cross join its parents with its children. Each iteration resolves at least one node that
    cannot reach a cycle, so once none is resolved, the open nodes are exactly those that can.
    """
    non_sinks = edges.select(
        col("source").alias("target"), lit(True).alias("open")
    ).distinct()
    paths = lookup(edges, non_sinks, "target", "left").fillna({"open": False})
    paths = paths.withColumn("length", lit(1))
    previous_open_count = None
    while True:
        paths = materialize(
            paths.groupBy("source", "target", "open").agg(
                strict_sum("weight").alias("weight"), F.max("length").alias("length")
            )
        )
        open_nodes = paths.where("open").select("source").distinct()
        open_count = open_nodes.count()
        if open_count in (0, previous_open_count):
            resolved_paths = lookup(paths, open_nodes, "source", "left_anti").drop(
                "open"
            )
            return resolved_paths, open_nodes.toDF("node")
        paths = _expand_open_paths(paths)
        previous_open_count = open_count


def _concat_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Extend each path in ``first`` with every path in ``second`` that starts at its target."""
    suffixes = second.select("source", "target", "distance").toDF(
        "via", "target", "further"
    )
    return (
        first.withColumnRenamed("target", "via")
        .join(suffixes, "via")
        .select(
            "source", "target", (col("distance") + col("further")).alias("distance")
        )
    )


def _limit_paths_per_node(paths: DataFrame) -> DataFrame:
    row_num = row_number().over(Window.partitionBy("source").orderBy("target"))
    return (
        paths.withColumn("place", row_num)
        .where(col("place") <= _MAX_SHORTCUTS_PER_NODE)
        .drop("place")
    )


def compute_shortest_distances(
    seed_edges: DataFrame, edges: DataFrame, admit: Column
) -> DataFrame:
    """Run a shortest-path search from many sources at once, starting with ``seed_edges``.

    Returns a ``distance`` for the ``source`` and ``target`` pairs that satisfy the predicate
    ``admit``. Each distance is the length of an actual path. No path that passes only through
    admitted pairs is shorter or missed.

    Deep searches also use shortcut edges, which double in length each iteration. Shortcuts only
    speed up convergence, so they are capped per node to prevent fan-out at hubs.
    """

    def to_unit_paths(df: DataFrame) -> DataFrame:
        return df.select("source", "target", lit(1).alias("distance"))

    paths = to_unit_paths(edges)
    candidates = to_unit_paths(seed_edges).withColumn("before", lit(None))
    shortcuts = _limit_paths_per_node(paths)
    for iteration in count(1):
        distances = materialize(
            candidates.where(admit)
            .groupBy("source", "target")
            .agg(
                F.min("distance").alias("distance"),
                (~F.min("distance").eqNullSafe(F.min("before"))).alias("improved"),
            )
        )
        frontier = distances.where("improved")
        distances = distances.drop("improved")
        if frontier.isEmpty():
            return distances
        if iteration in _DOUBLING_PASSES:
            shortcuts = materialize(
                _limit_paths_per_node(_concat_paths(shortcuts, shortcuts).distinct())
            )
            paths = union_all([paths, shortcuts])
        previous_distances = distances.withColumn("before", col("distance"))
        candidates = union_all([previous_distances, _concat_paths(frontier, paths)])


def _symmetrize_with_degree_rank(edges: DataFrame) -> DataFrame:
    """Return the edges in both directions, with nodes encoded as structs that sort by degree."""
    endpoints = edges.select(explode(array("source", "target")).alias("id"))
    degrees = endpoints.groupBy("id").count()
    for end in ("source", "target"):
        edges = lookup(edges, degrees.toDF(end, f"{end}_degree"), end)

    def build_node(end: str, forward: bool) -> Column:
        return struct(
            lit(forward).alias("forward"),
            col(f"{end}_degree").alias("degree"),
            xxhash64(end).alias("lot"),
            col(end).alias("id"),
        )

    def build_edge(start: str, end: str, forward: bool) -> Column:
        return struct(
            build_node(start, forward).alias("source"),
            build_node(end, forward).alias("target"),
        )

    both_directions = array(
        build_edge("source", "target", True), build_edge("target", "source", False)
    )
    return edges.select(inline(both_directions))


def find_shortest_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its shortest cycle ``length`` and its ``component``.

    ``component`` is the minimum node id in the strongly connected component.

    Every cycle has one highest-ranked node, so the forward and backward searches from each node
    only need to visit lower-ranked nodes. Hubs rank highest, which avoids the fan-out through hubs
    that an all-pairs search would cause.
    """
    ranked_edges = materialize(_symmetrize_with_degree_rank(edges))
    round_trips = (
        compute_shortest_distances(
            ranked_edges, ranked_edges, admit=col("target") <= col("source")
        )
        .groupBy(col("source").dropFields("forward").alias("top"), "target.id")
        .agg(F.count("*").alias("ways"), F.sum("distance").alias("there_and_back"))
        .where(col("ways") == 2)
    )
    # For the start node, the cycle is counted twice: once in each direction.
    traversal_count = when(col("top.id") == col("id"), 2).otherwise(1)
    nodes = materialize(
        round_trips.groupBy(col("id").alias("node")).agg(
            F.min(col("there_and_back") / traversal_count).cast("int").alias("length"),
            F.max("top").alias("top"),
        )
    )
    components = nodes.groupBy("top").agg(F.min("node").alias("component"))
    return lookup(nodes, components, "top").drop("top")


def _with_min_neighbour(links: DataFrame, end: str) -> DataFrame:
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF(end, "lowest")
    return lookup(links, min_neighbours, end, "left")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, omitting the minimum node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations and never increase the edge count.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("lowest")
    links = edges.select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    while True:
        links = materialize(links.where(high != low).distinct())
        if _is_star_forest(links):
            return links.select(high.alias("node"), low.alias("component"))
        large_star = _with_min_neighbour(links, "low").select(
            high, coalesce(min_neighbour, low).alias("low")
        )
        links = _with_min_neighbour(large_star, "high").select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )

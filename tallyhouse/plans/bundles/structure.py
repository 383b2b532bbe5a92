"""Bundle graph structure: flattening bundles into leaf products and detecting cycles.

A *bundle* is any ID with components, regardless of product type; any other ID is a *leaf*.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.graph import sum_path_weights, find_shortest_cycles
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store, replace
from tallyhouse.sources.tables import Source, Tables, open_tables

BUNDLE_LEAVES = "bundle_leaves"
CYCLIC_BUNDLES = "cyclic_bundles"


def bundle_edges(tables: Tables) -> DataFrame:
    """Return bundle-to-component edges, excluding rows without a positive quantity."""
    return tables.product_bundles.where(col("quantity") > 0).select(
        col("bundle_id").alias("source"),
        col("component_id").alias("target"),
        col("quantity").alias("weight"),
    )


def flatten_bundles(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the ``bundle_leaves`` and the bundles excluded from them for reaching a cycle."""
    paths, cyclic_nodes = sum_path_weights(bundle_edges(tables))
    return paths.toDF("bundle_id", "leaf_id", "quantity", "depth"), cyclic_nodes.toDF(
        "bundle_id"
    )


def bundle_leaves(tables: Tables) -> DataFrame:
    """Return each leaf's ``quantity`` per bundle unit, excluding bundles that reach a cycle."""
    return flatten_bundles(tables)[0]


def explode_bundles(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Flatten nested bundles into the leaf product quantities required per bundle unit.

    ``depth`` is the length of the longest path from the bundle to the leaf. Bundles that reach a
    cycle cannot be flattened; they are written to ``cyclic_bundles`` in the ``target`` store,
    alongside the result.
    """
    store = Store(spark, target)
    leaves, cyclic_bundles = flatten_bundles(open_tables(spark, source))
    store.commit(
        {BUNDLE_LEAVES: replace(leaves), CYCLIC_BUNDLES: replace(cyclic_bundles)}
    )
    return store.read(BUNDLE_LEAVES)


def bundle_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find bundles that contain themselves at any depth, and their ancestors.

    For a bundle with ``on_cycle`` set, ``cycle_length`` is the length of its shortest cycle and
    ``cycle_group`` is the lowest ID in its strongly connected component.
    """
    edges = bundle_edges(open_tables(spark, source))
    non_leaf_edges = lookup(
        edges, edges.select("source").distinct().toDF("target"), "target", "left_semi"
    )
    _, cyclic_nodes = sum_path_weights(non_leaf_edges)
    cyclic_edges = lookup(edges, cyclic_nodes.toDF("target"), "target", "left_semi")
    cycles = find_shortest_cycles(
        materialize(cyclic_edges.select("source", "target").distinct())
    )
    return cyclic_nodes.join(cycles, "node", "left").select(
        col("node").alias("bundle_id"),
        col("length").isNotNull().alias("on_cycle"),
        col("length").alias("cycle_length"),
        col("component").alias("cycle_group"),
    )

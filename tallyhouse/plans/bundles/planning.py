"""Bundle planning: buildable quantities, cost rollups, component demand and alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_add,
    try_multiply,
    when,
)

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.functions.numbers import (
    cast_amount,
    clip_at_zero,
    floor_div,
    coalesce_zero,
    strict_sum,
)
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.graph import compute_shortest_distances
from tallyhouse.operators.joins import fan_out_join, lookup, union_all
from tallyhouse.operators.ordered import Ordering, previous_non_null
from tallyhouse.plans.alerts.low_stock import filter_active_products, get_open_alerts
from tallyhouse.plans.bundles.structure import bundle_edges, bundle_leaves
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    sales_in_lookback,
    units_sold,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables


def buildable_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Return how many of each bundle a warehouse can assemble, and the limiting component.

    Covers warehouses with an inventory row for at least one of the bundle's leaves. To avoid a
    cross join of leaves and warehouses, missing leaves are not all enumerated. The lowest missing
    leaf ID is either the bundle's first leaf or the successor of a leaf that is present, so only
    those candidates are checked.
    """
    tables = open_tables(spark, source)
    leaves = bundle_leaves(tables)
    bundle_stats = leaves.groupBy("bundle_id").agg(
        count("*").alias("leaves"), F.min("leaf_id").alias("first_leaf")
    )
    descending_order = Ordering.fit(leaves, ["bundle_id"], ["leaf_id"]).reversed()
    leaves_with_next = descending_order.scan(
        leaves, next_leaf=previous_non_null(col("leaf_id"))
    )
    stock = tables.inventory.groupBy(
        col("product_id").alias("leaf_id"), "warehouse_id"
    ).agg(clip_at_zero(F.sum("quantity")).alias("stock"))

    def make_candidate(leaf_col: str, units: Column) -> Column:
        return struct(col(leaf_col).alias("leaf"), units.cast("bigint").alias("units"))

    buildable_units = when(
        col("stock") > 0, coalesce_zero(floor_div(col("stock"), col("quantity")))
    )
    no_stock = lit(None)
    candidates = [
        make_candidate("leaf_id", buildable_units),
        make_candidate("next_leaf", no_stock),
        make_candidate("first_leaf", no_stock),
    ]
    group_key = ["bundle_id", "warehouse_id"]
    limiting_leaf = F.min(struct(coalesce_zero("units").alias("units"), "leaf"))
    return (
        fan_out_join(
            materialize(lookup(leaves_with_next, bundle_stats, "bundle_id")),
            stock,
            ["leaf_id"],
        )
        .select(*group_key, "leaves", inline(array(*candidates)))
        .where(col("leaf").isNotNull())
        .groupBy(*group_key, "leaves", "leaf")
        .agg(F.max("units").alias("units"))
        .groupBy(*group_key)
        .agg(
            limiting_leaf["units"].alias("units"),
            limiting_leaf["leaf"].alias("limiting_leaf_id"),
            (F.max("leaves") - count("units")).alias("missing_leaves"),
        )
    )


def bundle_cost_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up leaf product costs through nested bundles to identify bundles sold at a loss.

    ``margin`` is null if any leaf has no cost price. Both ``margin`` and ``component_cost`` are
    null if any leaf quantity overflows a 64-bit integer.
    """
    tables = open_tables(spark, source)
    costs = tables.products.select(col("id").alias("leaf_id"), "cost_price")
    prices = tables.products.select(col("id").alias("bundle_id"), "price")
    margin = when(col("uncosted_leaves") == 0, col("price") - col("component_cost"))
    component_cost = cast_amount(
        coalesce_zero(F.sum(col("quantity") * col("cost_price")))
    )
    return (
        bundle_leaves(tables)
        .join(costs, "leaf_id", "left")
        .groupBy("bundle_id")
        .agg(
            count("*").alias("leaves"),
            count_if(col("cost_price").isNull()).alias("uncosted_leaves"),
            when(count("quantity") == count("*"), component_cost).alias(
                "component_cost"
            ),
        )
        .join(prices, "bundle_id")
        .withColumn("margin", cast_amount(margin))
    )


def component_demand(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each leaf product's total recent demand: direct sales plus units sold in bundles.

    On 64-bit overflow, quantities are null rather than undercounted.
    """
    tables = open_tables(spark, source)
    sales = materialize(
        units_sold(sales_in_lookback(tables.ledger, as_of, days), POSITION_KEY)
    )
    bundle_ids = (
        bundle_edges(tables).select(col("source").alias("product_id")).distinct()
    )
    direct_demand = lookup(sales, bundle_ids, "product_id", "left_anti")
    bundle_demand = (
        sales.withColumnRenamed("product_id", "bundle_id")
        .transform(fan_out_join, bundle_leaves(tables), ["bundle_id"])
        .select(
            col("leaf_id").alias("product_id"),
            "warehouse_id",
            try_multiply("total_sold", "quantity").alias("sold_inside"),
        )
    )
    return (
        union_all([direct_demand.withColumn("sold_inside", lit(0)), bundle_demand])
        .groupBy(*POSITION_KEY)
        .agg(
            coalesce_zero(F.sum("total_sold")).alias("direct_units"),
            strict_sum("sold_inside").alias("bundle_units"),
        )
        .withColumn("total_units", try_add("direct_units", "bundle_units"))
    )


def bundle_component_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return per-warehouse alerts for active bundles with a low-stock component at any depth.

    The traversal starts only from products with alerts, follows reversed edges and is cycle-safe.
    ``first_component_id`` is the component that runs out first.
    """
    tables = open_tables(spark, source)
    alerts = materialize(
        get_open_alerts(tables, as_of, days)
        .groupBy(col("product_id").alias("source"), "warehouse_id")
        .agg(F.min("days_until_stockout").alias("days_left"))
    )
    reversed_edges = (
        bundle_edges(tables)
        .select("target", "source")
        .toDF("source", "target")
        .distinct()
    )
    seed_edges = lookup(
        reversed_edges, alerts.select("source").distinct(), "source", "left_semi"
    )
    active_product_ids = filter_active_products(tables.products).select(
        col("id").alias("target")
    )
    stockout_sort_key = struct(*nulls_last_sort_keys("days_left"), "source")
    return (
        compute_shortest_distances(
            seed_edges, reversed_edges, admit=col("source") != col("target")
        )
        .join(active_product_ids, "target")
        .transform(fan_out_join, alerts, ["source"])
        .groupBy(col("target").alias("bundle_id"), "warehouse_id")
        .agg(
            count("*").alias("low_components"),
            F.min("days_left").alias("days_until_stockout"),
            min_by("source", stockout_sort_key).alias("first_component_id"),
        )
    )

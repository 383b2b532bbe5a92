"""Exact, level-wise (Apriori-style) frequent itemset mining over customer orders.

Baskets are never collected into a single row. Very large baskets, such as sales booked under a
placeholder order number, are not expanded into all their pairs.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    count,
    desc,
    inline,
    row_number,
    struct,
)

from tallyhouse.operators.joins import fan_out_join, lookup, tiled_join, union_all
from tallyhouse.plans.movements import is_movement_type
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

# Baskets with more frequent products than this are probed for candidate pairs, not self-joined.
LARGE_BASKET_SIZE = 32


def _frequent_items(basket_products: DataFrame, min_baskets: int) -> DataFrame:
    """Return the basket items that can be part of a frequent pair, with the basket's ``size``.

    ``item`` is a struct of support count and product id, so items sort by ascending support.
    """
    support_counts = basket_products.groupBy("product_id").agg(
        count("*").alias("baskets")
    )
    items = lookup(
        basket_products,
        support_counts.where(col("baskets") >= min_baskets),
        "product_id",
    ).select("basket", struct("baskets", "product_id").alias("item"))
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    return lookup(items, basket_sizes.where(col("size") > 1), "basket")


def _pair_occurrences(items: DataFrame, min_baskets: int, large: int) -> DataFrame:
    """Return ``basket``, ``rarer`` and ``commoner`` rows, complete for every frequent pair.

    For each product, up to ``min_baskets - 1`` of its largest baskets above size ``large`` are
    excluded from the self-join. A frequent pair shares more baskets than that, so the smallest of
    them still yields it as a candidate. The excluded baskets are then probed for candidates only.
    """
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    deferred_items = materialize(
        items.where(col("size") > large)
        .withColumn("place", row_number().over(largest_first))
        .where(col("place") < min_baskets)
        .select("basket", "item")
    )
    self_join_items = items.join(deferred_items, ["basket", "item"], "left_anti")
    candidate_pairs = (
        tiled_join(
            self_join_items.withColumnRenamed("item", "rarer"),
            self_join_items.withColumnRenamed("item", "commoner"),
            on=["basket"],
            right_rows="size",
            spread_by=col("commoner"),
        )
        .where(col("rarer") < col("commoner"))
        .select("basket", "rarer", "commoner")
    )
    if deferred_items.isEmpty():
        return candidate_pairs

    pair_permutations = array(
        struct(col("rarer").alias("item"), col("commoner").alias("partner")),
        struct(col("commoner").alias("item"), col("rarer").alias("partner")),
    )
    probed_pairs = (
        candidate_pairs.select("rarer", "commoner")
        .distinct()
        .select("*", inline(pair_permutations))
        .join(deferred_items, "item")
        .join(
            items.withColumnRenamed("item", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
        .select("basket", "rarer", "commoner")
        .distinct()
    )
    return union_all([candidate_pairs, probed_pairs])


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 5,
    large: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Find product pairs and triples in at least ``min_baskets`` baskets, as bundle candidates.

    A basket is the set of products in one customer order from one warehouse. ``confidence`` is the
    itemset's support divided by that of its most frequent product (all-confidence). ``large``
    affects only performance.
    """
    ledger = open_tables(spark, source).ledger
    is_order_sale = (
        is_movement_type("sale")
        & (col("quantity_change") < 0)
        & col("reference_id").isNotNull()
    )
    basket_key = struct("warehouse_id", "reference_id").alias("basket")
    basket_products = (
        ledger.where(is_order_sale).select(basket_key, "product_id").distinct()
    )
    items = materialize(_frequent_items(basket_products, min_baskets))
    occurrences = materialize(_pair_occurrences(items, min_baskets, large))

    def count_frequent_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        support_counts = df.groupBy(*item_cols).agg(count("*").alias("baskets"))
        return support_counts.where(col("baskets") >= min_baskets)

    pairs = materialize(count_frequent_itemsets(occurrences, "rarer", "commoner"))
    # Build triples from two frequent pairs that share their lowest-support item, to limit fan-out.
    frequent_occurrences = materialize(
        occurrences.join(pairs, ["rarer", "commoner"], "left_semi")
    )
    candidate_triples = fan_out_join(
        frequent_occurrences.withColumnRenamed("commoner", "middle"),
        frequent_occurrences,
        ["basket", "rarer"],
    )
    triples = count_frequent_itemsets(
        candidate_triples.where(col("middle") < col("commoner")),
        "rarer",
        "middle",
        "commoner",
    )
    product_ids = array_sort(
        array("rarer.product_id", "middle.product_id", "commoner.product_id")
    )
    return union_all([pairs, triples]).select(
        product_ids[0].alias("product_a"),
        product_ids[1].alias("product_b"),
        product_ids[2].alias("product_c"),
        "baskets",
        (col("baskets") / col("commoner.baskets")).alias("confidence"),
    )

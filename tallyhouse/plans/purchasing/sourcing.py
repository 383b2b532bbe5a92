"""Supplier selection, lead times and sole-supplier risk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.functions.numbers import cast_amount, coalesce_zero, sum_if
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.movements import LOOKBACK_DAYS, sales_in_lookback, units_sold
from tallyhouse.sources.tables import Source, open_tables


def supplier_links(product_suppliers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join product-supplier links to supplier details, dropping links to unknown suppliers."""
    links = product_suppliers.withColumnsRenamed(
        {"id": "link_id", "lead_time_days": "link_lead_days"}
    )
    supplier_details = suppliers.select(
        col("id").alias("supplier_id"),
        col("name").alias("supplier_name"),
        col("contact_email").alias("supplier_email"),
        col("lead_time_days").alias("supplier_lead_days"),
    )
    return links.join(supplier_details, "supplier_id")


def supplier_candidates(
    product_suppliers: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the links to active suppliers, which are the only ones eligible for ordering."""
    return supplier_links(product_suppliers, suppliers.where("is_active"))


def _supplier_preference_order() -> list[Column]:
    """Return the sort keys that rank a product's supplier links.

    As in the service's database, a null ``is_preferred`` sorts before true, and the supplier's
    lead time is used even when the link overrides it. The ids break ties deterministically.
    """
    return [
        ~col("is_preferred"),
        *nulls_last_sort_keys("supplier_lead_days", "supplier_name"),
        col("supplier_id"),
        col("link_id"),
    ]


def preferred_supplier(candidates: DataFrame) -> DataFrame:
    """Return the top-ranked link per product. Each task applies the limit before the shuffle."""
    preference_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(*_supplier_preference_order())
    )
    top_ranked = candidates.withColumn("choice", preference_rank).where(
        col("choice") == 1
    )
    return top_ranked.select(
        "product_id",
        "supplier_id",
        "supplier_name",
        "supplier_email",
        "supplier_lead_days",
    )


def compare_supplier_choices(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the supplier used in each product's alerts with its cheapest active supplier.

    ``unit_saving`` is the saving per unit from switching; it is null if either price is unknown.
    """
    tables = open_tables(spark, source)
    offer = struct("supplier_id", "supply_price")
    price = col("supply_price")
    price_sort_key = when(
        price.isNotNull(), struct(price, *_supplier_preference_order())
    )
    return (
        supplier_candidates(tables.product_suppliers, tables.suppliers)
        .groupBy("product_id")
        .agg(
            count_distinct("supplier_id").alias("active_suppliers"),
            min_by(offer, struct(*_supplier_preference_order())).alias("chosen"),
            min_by(offer, price_sort_key).alias("cheapest"),
        )
        .select(
            "product_id",
            "active_suppliers",
            col("chosen.supplier_id").alias("chosen_supplier_id"),
            col("chosen.supply_price").alias("chosen_price"),
            col("cheapest.supplier_id").alias("cheapest_supplier_id"),
            col("cheapest.supply_price").alias("cheapest_price"),
            (col("chosen.supply_price") - col("cheapest.supply_price")).alias(
                "unit_saving"
            ),
        )
    )


def effective_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supplier link's lead time, falling back to the supplier's if it is null."""
    tables = open_tables(spark, source)
    return supplier_links(tables.product_suppliers, tables.suppliers).select(
        "link_id",
        "product_id",
        "supplier_id",
        coalesce("link_lead_days", "supplier_lead_days").alias("lead_time_days"),
        when(col("link_lead_days").isNotNull(), "link")
        .when(col("supplier_lead_days").isNotNull(), "supplier")
        .otherwise("none")
        .alias("taken_from"),
    )


def sole_supplier_exposure(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count each active supplier's sole-sourced products and sum their recent revenue."""
    tables = open_tables(spark, source)
    product_supplier_pairs = (
        supplier_candidates(tables.product_suppliers, tables.suppliers)
        .select("product_id", "supplier_id")
        .distinct()
    )
    product_sales = units_sold(
        sales_in_lookback(tables.ledger, as_of, days), ["product_id"]
    )
    products = (
        tables.products.where("is_active")
        .select(col("id").alias("product_id"), "price")
        .join(
            product_supplier_pairs.groupBy("product_id").agg(
                (count("*") == 1).alias("sole")
            ),
            "product_id",
        )
        .join(product_sales, "product_id", "left")
    )
    exposure = (
        lookup(product_supplier_pairs, products, "product_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("linked_products"),
            count_if("sole").alias("sole_products"),
            sum_if(col("sole"), col("total_sold") * col("price")).alias("revenue"),
        )
    )
    return (
        tables.suppliers.where("is_active")
        .select(col("id").alias("supplier_id"))
        .join(exposure, "supplier_id", "left")
        .select(
            "supplier_id",
            coalesce_zero("linked_products").alias("linked_products"),
            coalesce_zero("sole_products").alias("sole_products"),
            cast_amount(coalesce_zero("revenue")).alias("revenue_at_risk"),
        )
    )

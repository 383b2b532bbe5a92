"""Availability, aging and valuation of stock on hand."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    least,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import cast_amount, coalesce_zero
from tallyhouse.functions.times import (
    AS_OF,
    age_in_days,
    subtract_days,
    timestamp_ntz_literal,
)
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import last_non_null, running_sum
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    created_before,
    deduplicate_movements,
    is_movement_type,
    chronological_ordering,
)
from tallyhouse.sources.tables import Source, open_tables


def available_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock available to sell after subtracting reservations.

    ``oversold`` flags rows with more units reserved than on hand. ``hidden_low`` flags rows that
    fall below the low-stock threshold only because of reservations, which alerts do not detect.
    """
    tables = open_tables(spark, source)
    thresholds = tables.products.select(
        col("id").alias("product_id"), "low_stock_threshold"
    )
    threshold = col("low_stock_threshold")
    available = col("quantity").cast("bigint") - col("reserved_qty")
    hidden_low = (available < threshold) & (col("quantity") >= threshold)
    return tables.inventory.join(thresholds, "product_id", "left").select(
        col("id").alias("inventory_id"),
        *POSITION_KEY,
        available.alias("available"),
        (available < 0).alias("oversold"),
        coalesce(hidden_low, lit(False)).alias("hidden_low"),
    )


def dormant_stock(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return stock with no sales in the last ``days`` days, with its idle days and value at cost."""
    tables = open_tables(spark, source)
    last_sales = (
        tables.ledger.where(is_movement_type("sale"))
        .groupBy(*POSITION_KEY)
        .agg(F.max("created_at").alias("last_sale_at"))
    )
    costs = tables.products.select(col("id").alias("product_id"), "cost_price")
    last_sale = col("last_sale_at")
    return (
        lookup(
            tables.inventory.where(col("quantity") > 0),
            last_sales,
            POSITION_KEY,
            "left",
        )
        .where(
            last_sale.isNull()
            | (last_sale < timestamp_ntz_literal(subtract_days(as_of, days)))
        )
        .join(costs, "product_id")
        .select(
            col("id").alias("inventory_id"),
            *POSITION_KEY,
            "quantity",
            "last_sale_at",
            age_in_days(last_sale, as_of).alias("idle_days"),
            cast_amount(col("quantity") * col("cost_price")).alias("stock_value"),
        )
    )


def stock_aging(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Split each inventory row's quantity into age buckets, assuming FIFO consumption.

    Under FIFO, the stock on hand consists of the most recently received units. Each inbound
    movement is a layer that starts at a cumulative unit offset (``depth``), counted from the
    newest, and an inventory row's depth is its quantity. Sorting both by depth and forward-filling
    matches each inventory row to its oldest remaining layer without joining it to every movement.
    """
    tables = open_tables(spark, source)
    inbound = tables.ledger.where((col("quantity_change") > 0) & created_before(as_of))
    age = age_in_days("created_at", as_of)
    stock = tables.inventory.where(col("quantity") > 0).select(
        *POSITION_KEY,
        col("quantity").alias("depth"),
        col("id").alias("inventory_id"),
        "quantity",
    )
    ordering = chronological_ordering(union_all([inbound, stock]))
    layers = (
        ordering.reversed()
        .scan(
            deduplicate_movements(inbound, *POSITION_KEY, "created_at"),
            to_30=running_sum(when(age <= 30, signed_quantity())),
            to_90=running_sum(when(age <= 90, signed_quantity())),
            in_all=running_sum(signed_quantity()),
        )
        .select(
            *POSITION_KEY,
            (col("in_all") - signed_quantity() + 1).alias("depth"),
            struct("to_30", "to_90", "in_all", "created_at").alias("layer"),
        )
    )
    # Layers have a null inventory_id, so they sort before an inventory row of the same depth.
    matched = ordering.by(["depth", "inventory_id"]).scan(
        union_all([layers, stock]), oldest=last_non_null(col("layer"))
    )
    within_30_days, within_90_days, total_matched = (
        least(coalesce_zero(f"oldest.{name}"), "quantity")
        for name in ("to_30", "to_90", "in_all")
    )
    return matched.where(col("inventory_id").isNotNull()).select(
        "inventory_id",
        "quantity",
        within_30_days.alias("units_to_30"),
        (within_90_days - within_30_days).alias("units_31_to_90"),
        (total_matched - within_90_days).alias("units_over_90"),
        (col("quantity") - total_matched).alias("units_unexplained"),
        col("oldest.created_at").alias("oldest_inbound_at"),
    )


def stock_valuation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stock value at cost and retail price by warehouse, category, tenant and overall."""
    tables = open_tables(spark, source)
    products = tables.products.select(
        col("id").alias("product_id"), "category_id", "price", "cost_price"
    )
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    group_columns = ["company_id", "warehouse_id", "category_id"]
    # Grouping sets duplicate each input row once per set, so pre-aggregate to the finest grain.
    pre_aggregated = (
        tables.inventory.join(products, "product_id")
        .join(warehouses, "warehouse_id")
        .groupBy(*group_columns)
        .agg(
            count("*").alias("stock_rows"),
            F.sum(col("quantity") * col("cost_price")).alias("cost_value"),
            F.sum(col("quantity") * col("price")).alias("retail_value"),
            count_if(col("cost_price").isNull()).alias("uncosted_rows"),
        )
    )
    measures = [
        coalesce_zero(F.sum("stock_rows")).alias("stock_rows"),
        cast_amount(coalesce_zero(F.sum("cost_value"))).alias("cost_value"),
        cast_amount(coalesce_zero(F.sum("retail_value"))).alias("retail_value"),
        coalesce_zero(F.sum("uncosted_rows")).alias("uncosted_rows"),
    ]
    grain = (
        when(grouping("warehouse_id") == 0, "warehouse")
        .when(grouping("category_id") == 0, "category")
        .when(grouping("company_id") == 0, "company")
        .otherwise("total")
    )
    grouping_sets = [
        ["company_id", "warehouse_id"],
        ["company_id", "category_id"],
        ["company_id"],
        [],
    ]
    rollup = pre_aggregated.groupingSets(grouping_sets, *group_columns).agg(
        grain.alias("grain"), *measures
    )
    return rollup.select("grain", *[name for name in rollup.columns if name != "grain"])

"""Deduct bundle sales from component stock."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_multiply, when

from tallyhouse.functions.numbers import clip_at_zero, coalesce_zero, strict_sum
from tallyhouse.functions.times import AS_OF, subtract_days
from tallyhouse.operators.joins import fan_out_join, lookup, union_all
from tallyhouse.plans.alerts.low_stock import (
    with_daily_sales_rate,
    with_days_until_stockout,
)
from tallyhouse.plans.bundles.structure import bundle_edges, flatten_bundles
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    created_on_or_after,
    deduplicate_movements,
    is_movement_type,
    sales_in_lookback,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import replace
from tallyhouse.sources.tables import Source, Tables, open_for_update

COMPONENT_MOVEMENTS = "component_movements"
COMPONENT_STOCK = "component_stock"
CYCLIC_BUNDLE_SALES = "cyclic_bundle_sales"


def _component_stock_after_deduction(
    movements: DataFrame, tables: Tables, as_of: datetime, days: int
) -> DataFrame:
    direct_sales = deduplicate_movements(
        sales_in_lookback(tables.ledger, as_of, days), *POSITION_KEY
    )
    is_deduction = col("sale_id").isNotNull()
    is_recent = ~is_deduction | created_on_or_after(subtract_days(as_of, days))
    totals = (
        union_all([movements, direct_sales])
        .groupBy(*POSITION_KEY)
        .agg(
            count("sale_id").alias("movements"),
            strict_sum(when(is_deduction, -signed_quantity()).otherwise(0)).alias(
                "deducted_units"
            ),
            F.abs(strict_sum(when(is_recent, signed_quantity()).otherwise(0))).alias(
                "total_sold"
            ),
        )
        .where(col("movements") > 0)
    )
    stock = tables.inventory.groupBy(*POSITION_KEY).agg(
        F.sum("quantity").alias("stock")
    )
    remaining = coalesce_zero("stock") - col("deducted_units")
    adjusted_stock = totals.join(stock, POSITION_KEY, "left").withColumn(
        "current_stock", clip_at_zero(remaining)
    )
    return with_days_until_stockout(with_daily_sales_rate(adjusted_stock, days)).select(
        *POSITION_KEY,
        "movements",
        "deducted_units",
        coalesce_zero("stock").alias("stock_before"),
        col("current_stock").alias("stock_after"),
        clip_at_zero(-remaining).alias("shortfall"),
        col("total_sold").alias("sold"),
        "days_until_stockout",
    )


def deduct_bundle_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Deduct all bundle sales from component stock and estimate days until stockout.

    Each sale generates one movement per leaf product in the sale's warehouse, and a void reverses
    them. Writes ``component_movements``, ``component_stock`` (also returned) and
    ``cyclic_bundle_sales`` (sales that cannot be deducted) to the ``target`` store. The ledger and
    inventory are not modified, so reruns are idempotent. Quantities are null on 64-bit overflow.
    """
    tables, store = open_for_update(spark, source, target)
    leaves, cyclic_bundles = flatten_bundles(tables)
    bundle_ids = (
        bundle_edges(tables).select(col("source").alias("product_id")).distinct()
    )
    sale_rows = lookup(
        tables.ledger.where(is_movement_type("sale")),
        bundle_ids,
        "product_id",
        "left_semi",
    )
    sales = materialize(
        deduplicate_movements(
            sale_rows, *POSITION_KEY, "created_at"
        ).withColumnsRenamed({"id": "sale_id", "product_id": "bundle_id"})
    )
    movements = materialize(
        fan_out_join(sales, leaves, ["bundle_id"]).select(
            "sale_id",
            "bundle_id",
            col("leaf_id").alias("product_id"),
            "warehouse_id",
            try_multiply(signed_quantity(), "quantity").alias("quantity_change"),
            "created_at",
        )
    )
    store.commit(
        {
            COMPONENT_MOVEMENTS: replace(movements),
            COMPONENT_STOCK: replace(
                _component_stock_after_deduction(movements, tables, as_of, days)
            ),
            CYCLIC_BUNDLE_SALES: replace(
                lookup(sales, cyclic_bundles, "bundle_id", "left_semi")
            ),
        }
    )
    return store.read(COMPONENT_STOCK)

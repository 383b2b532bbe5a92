"""Reconcile purchase orders against their lines, receipts and expected delivery dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, median, when

from tallyhouse.functions.numbers import cast_amount, coalesce_zero, sum_if
from tallyhouse.functions.times import AS_OF, days_between, timestamp_ntz_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    is_movement_type,
    purchase_order_id,
)
from tallyhouse.sources.tables import Source, Tables, open_tables


def order_lines(tables: Tables, *statuses: str) -> DataFrame:
    """Join order lines to their orders, keeping those that exactly match one of ``statuses``."""
    orders = tables.purchase_orders.where(col("status").isin(*statuses))
    lines = tables.purchase_order_items.withColumnRenamed("id", "line_id")
    return lines.join(orders.withColumnRenamed("id", "po_id"), "po_id")


def delivery_days() -> Column:
    """Return calendar days from order to receipt; null unless received on or after ordering."""
    is_delivered = (col("status") == "received") & (
        col("received_date") >= col("order_date")
    )
    return when(is_delivered, days_between("order_date", "received_date"))


def purchase_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the total entered on each purchase order with the sum of its priced lines."""
    tables = open_tables(spark, source)
    line_stats = tables.purchase_order_items.groupBy("po_id").agg(
        count("*").alias("line_count"),
        count_if(col("unit_price").isNull()).alias("unpriced_lines"),
        F.sum(col("quantity") * col("unit_price")).alias("line_total"),
    )
    line_total = cast_amount(coalesce_zero("line_total"))
    return (
        tables.purchase_orders.withColumnRenamed("id", "po_id")
        .join(line_stats, "po_id", "left")
        .select(
            "po_id",
            "total_amount",
            coalesce_zero("line_count").alias("line_count"),
            coalesce_zero("unpriced_lines").alias("unpriced_lines"),
            line_total.alias("line_total"),
            cast_amount(col("total_amount") - line_total).alias("difference"),
        )
    )


def match_purchase_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile ordered quantities with ledger receipts, by order and product.

    ``misdelivered_units`` counts units received at a warehouse other than the order's destination.
    """
    tables = open_tables(spark, source)
    receipts = deduplicate_movements(
        tables.ledger.where(is_movement_type("purchase")),
        *POSITION_KEY,
        purchase_order_id().alias("po_id")
    )
    lines = tables.purchase_order_items.select("po_id", "product_id", "quantity")
    orders = tables.purchase_orders.select(
        col("id").alias("po_id"), col("warehouse_id").alias("destination")
    )
    is_misdelivered = col("warehouse_id") != col("destination")
    ordered = col("ordered_units")
    received = col("received_units")
    return (
        union_all([lines, receipts])
        .join(orders, "po_id")
        .groupBy("po_id", "product_id")
        .agg(
            F.sum("quantity").alias("ordered_units"),
            F.sum(signed_quantity()).alias("received_units"),
            coalesce_zero(sum_if(is_misdelivered, signed_quantity())).alias(
                "misdelivered_units"
            ),
        )
        .withColumn(
            "state",
            when(ordered.isNull(), "unordered")
            .when(received.isNull(), "not_received")
            .when(received < ordered, "short")
            .when(received == ordered, "complete")
            .otherwise("over"),
        )
    )


def supplier_scorecard(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute delivery time, on-time rate, overdue orders and spend for every supplier.

    The median is exact. Spark keeps one counter per distinct number of days, so memory use does
    not grow with a supplier's order count.
    """
    tables = open_tables(spark, source)
    status, days = col("status"), delivery_days()
    is_on_time = when(
        days.isNotNull(), days_between("expected_date", "received_date") <= 0
    )
    is_overdue = (status == "submitted") & (
        col("expected_date") < timestamp_ntz_literal(as_of)
    )
    metrics = tables.purchase_orders.groupBy("supplier_id").agg(
        count("*").alias("order_count"),
        count(days).alias("deliveries"),
        median(days).alias("median_days"),
        avg(is_on_time.cast("int")).alias("on_time_rate"),
        count_if(is_overdue).alias("overdue_orders"),
        sum_if(status == "received", col("total_amount")).alias("spend"),
    )
    return (
        tables.suppliers.select(col("id").alias("supplier_id"))
        .join(metrics, "supplier_id", "left")
        .fillna(0, ["order_count", "deliveries", "overdue_orders"])
        .withColumn("spend", cast_amount(coalesce_zero("spend")))
    )

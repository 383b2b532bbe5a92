"""Replenish low stock: project stockouts, draft reorders and propose warehouse transfers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.numbers import cast_amount, clip_at_zero, coalesce_zero
from tallyhouse.functions.times import AS_OF, days_since, timestamp_ntz_literal
from tallyhouse.operators.allocation import allocate_fifo
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import Ordering, assign_ids
from tallyhouse.plans.alerts.low_stock import (
    filter_active_products,
    attach_supplier,
    get_open_alerts,
)
from tallyhouse.plans.movements import LOOKBACK_DAYS, POSITION_KEY
from tallyhouse.plans.purchasing.orders import order_lines
from tallyhouse.schema import DEFAULT_LEAD_DAYS, MONEY
from tallyhouse.sources.feeds import apply_defaults, downcast_to_int
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import extend, replace
from tallyhouse.sources.tables import Source, Tables, open_for_update, open_tables

UNORDERABLE_ALERTS = "unorderable_alerts"
_ORDER_KEY = ["supplier_id", "warehouse_id"]


def _on_order_quantities(tables: Tables, as_of: datetime, *statuses: str) -> DataFrame:
    """Return the units ``on_order`` and the next ``due`` date for each position."""
    upcoming_date = when(
        col("expected_date") >= timestamp_ntz_literal(as_of), col("expected_date")
    )
    return (
        order_lines(tables, *statuses)
        .where(col("quantity") > 0)
        .groupBy(*POSITION_KEY)
        .agg(F.sum("quantity").alias("on_order"), F.min(upcoming_date).alias("due"))
    )


def stockout_before_delivery(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Estimate the number of out-of-stock days before the next delivery for each alert.

    The next delivery is the earliest submitted order that is not overdue, falling back to an order
    placed now with the alert's supplier. ``basis`` records which one was used.
    """
    tables = open_tables(spark, source)
    alerts = get_open_alerts(tables, as_of, days).where(
        col("days_until_stockout").isNotNull()
    )
    on_order = _on_order_quantities(tables, as_of, "submitted")
    has_order = col("due").isNotNull()
    has_supplier = col("supplier_id").isNotNull()
    days_to_delivery = when(has_order, days_since(as_of.date(), "due")).when(
        has_supplier, coalesce("supplier_lead_days", lit(DEFAULT_LEAD_DAYS))
    )
    return lookup(
        attach_supplier(alerts, tables), on_order, POSITION_KEY, "left"
    ).select(
        "inventory_id",
        "days_until_stockout",
        coalesce_zero("on_order").alias("on_order"),
        when(has_order, "order")
        .when(has_supplier, "lead_time")
        .otherwise("none")
        .alias("basis"),
        days_to_delivery.alias("days_to_delivery"),
        clip_at_zero(days_to_delivery - clip_at_zero(col("days_until_stockout"))).alias(
            "uncovered_days"
        ),
    )


def _find_shortages(tables: Tables, as_of: datetime, days: int) -> DataFrame:
    """Return alerts not covered by open orders, with the reorder ``quantity`` and unit price."""
    list_prices = tables.product_suppliers.groupBy("product_id", "supplier_id").agg(
        F.min("supply_price").alias("list_price")
    )
    required_units = col("total_sold") + col("threshold") - col("current_stock")
    return (
        get_open_alerts(tables, as_of, days)
        .transform(
            lookup,
            _on_order_quantities(tables, as_of, "draft", "submitted"),
            POSITION_KEY,
            "left",
        )
        .withColumn("quantity", required_units - coalesce_zero("on_order"))
        .where(col("quantity") > 0)
        .transform(attach_supplier, tables)
        .transform(lookup, list_prices, ["product_id", "supplier_id"], "left")
        .select(
            "inventory_id",
            "company_id",
            *_ORDER_KEY,
            "product_id",
            "quantity",
            coalesce("list_price", "cost_price").alias("unit_price"),
        )
    )


def draft_reorders(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Draft one purchase order per supplier and warehouse from alerts, and return the lines.

    Each line brings stock up to the threshold plus sales in the lookback window, less units on
    order. Drafts are appended to the ``target`` store and then count as on order, so a rerun
    orders nothing. Alerts without a supplier or a price are written to ``unorderable_alerts``.
    """
    tables, store = open_for_update(spark, source, target)
    max_ids = tables.highest_ids("purchase_orders", "purchase_order_items")
    reject_reason = when(col("supplier_id").isNull(), "no_supplier").when(
        col("unit_price").isNull(), "no_price"
    )
    shortages = materialize(_find_shortages(tables, as_of, days))
    unorderable = shortages.withColumn("reason", reject_reason).where(
        reject_reason.isNotNull()
    )
    orderable = shortages.where(reject_reason.isNull())

    totals = orderable.groupBy("company_id", *_ORDER_KEY).agg(
        cast_amount(F.sum(col("quantity") * col("unit_price"))).alias("order_total")
    )
    orders = assign_ids(totals, _ORDER_KEY, id=max_ids["purchase_orders"])
    lines = assign_ids(
        lookup(
            orderable,
            orders.drop("company_id").withColumnRenamed("id", "po_id"),
            _ORDER_KEY,
        ),
        ["po_id", "inventory_id"],
        id=max_ids["purchase_order_items"],
    )
    headers = orders.withColumn("total_amount", col("order_total").try_cast(MONEY))
    lines = materialize(lines)
    items = downcast_to_int(lines, "quantity")
    store.commit(
        {
            "purchase_orders": extend(
                apply_defaults(headers, "purchase_orders", as_of)
            ),
            "purchase_order_items": extend(
                apply_defaults(items, "purchase_order_items", as_of)
            ),
            UNORDERABLE_ALERTS: replace(unorderable),
        }
    )
    return lines.select(
        "inventory_id",
        "po_id",
        "company_id",
        *_ORDER_KEY,
        "product_id",
        "quantity",
        "unit_price",
        "order_total",
    )


def rebalance_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Propose transfers that replenish low-stock warehouses from the same tenant's surplus.

    The largest deficit is filled first, from the largest surplus. No source warehouse falls below
    the product's threshold, and no destination warehouse rises above it.
    """
    tables = open_tables(spark, source)
    thresholds = filter_active_products(tables.products).select(
        col("id").alias("product_id"), "low_stock_threshold"
    )
    active_warehouses = tables.warehouses.where("is_active").select(
        col("id").alias("warehouse_id"), "company_id"
    )
    surplus = col("available") - col("low_stock_threshold")
    imbalances = materialize(
        tables.inventory.groupBy(*POSITION_KEY)
        .agg((F.sum("quantity") - F.sum("reserved_qty")).alias("available"))
        .join(thresholds, "product_id")
        .where(surplus != 0)
        .join(active_warehouses, "warehouse_id")
        .select(
            *POSITION_KEY,
            "company_id",
            (surplus > 0).alias("is_supply"),
            F.abs(surplus).alias("units"),
        )
    )
    largest_first = Ordering.fit(
        imbalances, ["product_id", "company_id"], [-col("units"), "warehouse_id"]
    )
    return (
        allocate_fifo(imbalances, largest_first, carry=["warehouse_id"])
        .where(col("units") > 0)
        .select(
            "product_id",
            col("supply.warehouse_id").alias("from_warehouse_id"),
            col("demand.warehouse_id").alias("to_warehouse_id"),
            "company_id",
            "units",
        )
    )

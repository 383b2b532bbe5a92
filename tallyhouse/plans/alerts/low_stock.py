"""Low-stock alerts for positions with recent sales, computed for all tenants in one run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, try_divide

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.plans.alerts.arguments import DAYS_ARG
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    sales_in_lookback,
    units_sold,
)
from tallyhouse.plans.purchasing.sourcing import preferred_supplier, supplier_candidates
from tallyhouse.schema import LEDGER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, Tables, open_tables

ALERT_COLUMNS = [
    "company_id",
    "alert_rank",
    "inventory_id",
    "product_id",
    "product_name",
    "sku",
    "warehouse_id",
    "warehouse_name",
    "current_stock",
    "threshold",
    "days_until_stockout",
    "supplier_id",
    "supplier_name",
    "supplier_email",
]


def filter_active_products(products: DataFrame) -> DataFrame:
    """Return active products. Rows with a null ``is_active`` are excluded."""
    return products.where("is_active")


def build_stock_positions(
    inventory: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Join inventory to products and warehouses. ``company_id`` comes from the warehouse."""
    stock = inventory.select(
        col("id").alias("inventory_id"),
        *POSITION_KEY,
        col("quantity").alias("current_stock"),
    )
    product_details = products.select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        "sku",
        "cost_price",
        col("low_stock_threshold").alias("threshold"),
    )
    warehouse_details = warehouses.select(
        col("id").alias("warehouse_id"),
        col("name").alias("warehouse_name"),
        "company_id",
    )
    return stock.join(product_details, "product_id").join(
        warehouse_details, "warehouse_id"
    )


def filter_below_threshold(positions: DataFrame) -> DataFrame:
    """Keep positions strictly below a non-null threshold. Reservations are ignored."""
    return positions.where(col("current_stock") < col("threshold"))


def scope_to_company(rows: DataFrame, company_id: int | None) -> DataFrame:
    return rows if company_id is None else rows.where(col("company_id") == company_id)


def scope_to_warehouse(rows: DataFrame, warehouse_id: int | None) -> DataFrame:
    return (
        rows
        if warehouse_id is None
        else rows.where(col("warehouse_id") == warehouse_id)
    )


def scope_tables(
    tables: Tables, company_id: int | None, warehouse_id: int | None
) -> Tables:
    """Filter the large tables to one tenant or warehouse before any shuffle."""
    warehouses = scope_to_company(tables.warehouses, company_id)

    def scope_table(name: str, rows: DataFrame) -> DataFrame:
        if name not in ("inventory", LEDGER):
            return warehouses if name == "warehouses" else rows
        rows = scope_to_warehouse(rows, warehouse_id)
        warehouse_ids = warehouses.select(col("id").alias("warehouse_id"))
        return (
            rows
            if company_id is None
            else rows.join(warehouse_ids, "warehouse_id", "left_semi")
        )

    return tables.narrowed(scope_table)


def get_monitored_positions(tables: Tables) -> DataFrame:
    """Return positions eligible for alerts: active products in any warehouse, active or not."""
    return build_stock_positions(
        tables.inventory, filter_active_products(tables.products), tables.warehouses
    )


def recent_sales(sale_rows: DataFrame) -> DataFrame:
    return units_sold(sale_rows, POSITION_KEY)


def get_positions_with_sales(sale_rows: DataFrame) -> DataFrame:
    return sale_rows.select(*POSITION_KEY).distinct()


def with_recent_sales(positions: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``total_sold``, dropping positions with no sales in their own warehouse."""
    return lookup(positions, sales, POSITION_KEY)


def filter_with_recent_sales(positions: DataFrame, sale_rows: DataFrame) -> DataFrame:
    """Keep positions with at least one sale. The semi join needs no ledger deduplication."""
    return lookup(
        positions, get_positions_with_sales(sale_rows), POSITION_KEY, "left_semi"
    )


def attach_supplier(positions: DataFrame, tables: Tables) -> DataFrame:
    """Add the preferred supplier's columns, which are null for products without a supplier."""
    candidates = supplier_candidates(tables.product_suppliers, tables.suppliers)
    return lookup(positions, preferred_supplier(candidates), "product_id", "left")


def with_daily_sales_rate(rows: DataFrame, days: Column | int) -> DataFrame:
    """Add the average units sold per day over the lookback, including days without sales."""
    return rows.withColumn("daily_sales_rate", col("total_sold") / lit(days))


def with_days_until_stockout(rows: DataFrame) -> DataFrame:
    """Add current stock divided by the daily sales rate, rounded up; null if net sales are zero.

    The service performs two floating-point divisions, so 11 in stock with 11 sold in 30 days gives
    31 days. Simplifying this to ``stock * days / sold`` would change existing user-facing results.
    """
    days = ceil(try_divide("current_stock", "daily_sales_rate"))
    return rows.withColumn("days_until_stockout", days)


def with_urgency_ratio(positions: DataFrame) -> DataFrame:
    """Add the ``ratio`` of current stock to threshold; null if the threshold is 0."""
    return positions.withColumn("ratio", try_divide("current_stock", "threshold"))


def urgency_order() -> list[Column | str]:
    """Return sort keys: lowest ratio, then product name. IDs break ties for stable pagination."""
    return [
        *nulls_last_sort_keys("ratio", "product_name"),
        *POSITION_KEY,
        "inventory_id",
    ]


def rank_by_urgency(alerts: DataFrame) -> DataFrame:
    """Add ``alert_rank``, the row number within each tenant by ``urgency_order``."""
    alerts = with_urgency_ratio(materialize(alerts))
    return scan(alerts, ["company_id"], urgency_order(), alert_rank=row_number())


def build_alerts_from_sales(tables: Tables, sales: DataFrame, days: int) -> DataFrame:
    """Build unranked alerts from each position's ``total_sold`` over ``days``."""
    low_stock_with_sales = with_recent_sales(
        filter_below_threshold(get_monitored_positions(tables)), sales
    )
    return with_days_until_stockout(with_daily_sales_rate(low_stock_with_sales, days))


def get_open_alerts(tables: Tables, as_of: datetime, days: int) -> DataFrame:
    """Return alerts without supplier or rank columns, for use by downstream jobs."""
    days = DAYS_ARG.value(days)
    sales = recent_sales(sales_in_lookback(tables.ledger, as_of, days))
    return build_alerts_from_sales(tables, sales, days)


def build_ranked_alerts(alerts: DataFrame, tables: Tables) -> DataFrame:
    return rank_by_urgency(attach_supplier(alerts, tables)).select(ALERT_COLUMNS)


def low_stock_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    company_id: int | None = None,
    warehouse_id: int | None = None,
) -> DataFrame:
    """Return each tenant's ranked low-stock alerts, with days until stockout and supplier.

    Returns one row per inventory row of an active product that is below the product's threshold
    and has sales in that warehouse within ``days`` before ``as_of``. Filters are applied before
    ranking. Filtering on another tenant's warehouse returns no rows.
    """
    tables = scope_tables(open_tables(spark, source), company_id, warehouse_id)
    return build_ranked_alerts(get_open_alerts(tables, as_of, days), tables)

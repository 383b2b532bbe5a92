"""Views of the alert pipeline's intermediate results, for tracing an alert back to its inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.alerts import low_stock, requests
from tallyhouse.plans.alerts.arguments import DAYS_ARG
from tallyhouse.plans.movements import LOOKBACK_DAYS, POSITION_KEY, sales_in_lookback
from tallyhouse.plans.purchasing import sourcing
from tallyhouse.sources.tables import Source, open_tables

_STOCK_COLUMNS = [
    "inventory_id",
    "company_id",
    *POSITION_KEY,
    "sku",
    "current_stock",
    "threshold",
]


def stock_positions(spark: SparkSession, source: Source) -> DataFrame:
    """List inventory rows with their tenant, product and warehouse, excluding orphaned rows."""
    tables = open_tables(spark, source)
    positions = low_stock.build_stock_positions(
        tables.inventory, tables.products, tables.warehouses
    )
    return positions.select(*_STOCK_COLUMNS, "product_name", "warehouse_name")


def below_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """List active products' low-stock rows and stock-to-threshold ratios, regardless of sales."""
    positions = low_stock.filter_below_threshold(
        low_stock.get_monitored_positions(open_tables(spark, source))
    )
    return low_stock.with_urgency_ratio(positions).select(*_STOCK_COLUMNS, "ratio")


def recent_sales(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return net units sold and daily sales rate for each position with sales in the lookback."""
    days = DAYS_ARG.value(days)
    sale_rows = sales_in_lookback(open_tables(spark, source).ledger, as_of, days)
    return low_stock.with_daily_sales_rate(low_stock.recent_sales(sale_rows), days)


def supplier_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """List the product-supplier links available for ordering, each with its active supplier."""
    tables = open_tables(spark, source)
    return sourcing.supplier_candidates(tables.product_suppliers, tables.suppliers)


def preferred_supplier(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's preferred supplier, which alerts recommend for reordering."""
    return sourcing.preferred_supplier(supplier_candidates(spark, source))


def unknown_companies(spark: SparkSession, source: Source) -> DataFrame:
    """List the unknown tenants referenced by alert requests, with their request counts."""
    tables = open_tables(spark, source)
    parsed_requests = requests.parse_alert_requests(tables.api_requests)
    return (
        requests.find_unknown_company_requests(parsed_requests, tables.companies)
        .groupBy("company_id")
        .agg(count("*").alias("requests"), F.max("request_id").alias("last_request_id"))
    )


def explain_alerts(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Label each inventory row as an alert, or with the first reason it is excluded.

    Days until stockout is also computed for excluded rows. This reveals fast-selling products
    that will run out soon even though they are not below their threshold.
    """
    tables = open_tables(spark, source)
    stock = tables.inventory.select(
        col("id").alias("inventory_id"),
        *POSITION_KEY,
        col("quantity").alias("current_stock")
    )
    products = tables.products.select(
        col("id").alias("product_id"),
        coalesce("is_active", lit(False)).alias("is_active"),
        col("low_stock_threshold").alias("threshold"),
    )
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    verdict = (
        when(col("company_id").isNull(), "unknown_warehouse")
        .when(col("is_active").isNull(), "unknown_product")
        .when(~col("is_active"), "inactive_product")
        .when(col("threshold").isNull(), "no_threshold")
        .when(col("current_stock") >= col("threshold"), "enough_stock")
        .when(col("total_sold").isNull(), "not_selling")
        .otherwise("alert")
    )
    return (
        lookup(
            stock,
            recent_sales(spark, tables, as_of=as_of, days=days),
            POSITION_KEY,
            "left",
        )
        .transform(low_stock.with_days_until_stockout)
        .join(products, "product_id", "left")
        .join(warehouses, "warehouse_id", "left")
        .select(
            "inventory_id",
            "company_id",
            "current_stock",
            "threshold",
            "total_sold",
            "days_until_stockout",
            verdict.alias("verdict"),
        )
    )

"""Build the purchase price history and update supplier price lists from the prices paid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import (
    Ordering,
    assign_ids,
    previous_non_null,
    running_sum,
)
from tallyhouse.plans.purchasing.orders import order_lines
from tallyhouse.schema import TABLES
from tallyhouse.sources.feeds import apply_defaults
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import replace
from tallyhouse.sources.tables import Source, Tables, open_for_update, open_tables

_PRODUCT_SUPPLIER_KEY = ["product_id", "supplier_id"]
_LINK_TABLE = "product_suppliers"


def purchase_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 price history for each product and supplier.

    A version covers consecutive order lines at the same price and is valid until the next version
    starts. Returning to an earlier price starts a new version.
    """
    lines = materialize(
        order_lines(open_tables(spark, source), "submitted", "received")
        .select(*_PRODUCT_SUPPLIER_KEY, "order_date", "line_id", "unit_price")
        .dropna()
    )
    ordering = Ordering.fit(lines, _PRODUCT_SUPPLIER_KEY, ["order_date", "line_id"])
    price = col("unit_price")
    with_previous_price = ordering.scan(lines, price_before=previous_non_null(price))
    is_new_version = ~price.eqNullSafe(col("price_before"))
    versions = materialize(
        ordering.scan(
            with_previous_price, version=running_sum(is_new_version.cast("int"))
        )
        .groupBy(
            *_PRODUCT_SUPPLIER_KEY,
            col("version").cast("int").alias("version"),
            "unit_price",
        )
        .agg(
            F.max(when(is_new_version, col("price_before"))).alias("previous_price"),
            F.min("order_date").alias("valid_from"),
            count("*").alias("line_count"),
        )
    )
    end_dates = versions.select(
        *_PRODUCT_SUPPLIER_KEY,
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_dates, [*_PRODUCT_SUPPLIER_KEY, "version"], "left").select(
        *_PRODUCT_SUPPLIER_KEY,
        "version",
        "unit_price",
        "previous_price",
        "valid_from",
        "valid_to",
        "line_count",
    )


def _last_paid_prices(tables: Tables) -> DataFrame:
    products = tables.products.select(col("id").alias("product_id"))
    suppliers = tables.suppliers.select(col("id").alias("supplier_id"))
    return (
        order_lines(tables, "received")
        .where((col("unit_price") > 0) & col("order_date").isNotNull())
        .groupBy(*_PRODUCT_SUPPLIER_KEY)
        .agg(max_by("unit_price", struct("order_date", "line_id")).alias("paid_price"))
        .join(products, "product_id", "left_semi")
        .join(suppliers, "supplier_id", "left_semi")
    )


def upsert_supply_prices(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Update each product-supplier link to the last paid price and insert missing links.

    Once the ``target`` store contains the links, later runs merge into that copy, so no link is
    inserted twice. Returns every link with the ``action`` that this run took.
    """
    tables, store = open_for_update(spark, source, target)
    links = tables[_LINK_TABLE]
    max_id = tables.highest_ids(_LINK_TABLE)[_LINK_TABLE]
    paid_prices = materialize(_last_paid_prices(tables))

    new_price = coalesce("paid_price", "supply_price")
    is_unchanged = new_price.eqNullSafe(col("supply_price"))
    existing_links = lookup(
        links, paid_prices, _PRODUCT_SUPPLIER_KEY, "left"
    ).withColumns(
        {
            "old_link_id": col("id"),
            "supply_price": new_price,
            "action": when(is_unchanged, "unchanged").otherwise("updated"),
        }
    )
    unmatched = paid_prices.join(
        links.select(*_PRODUCT_SUPPLIER_KEY).distinct(),
        _PRODUCT_SUPPLIER_KEY,
        "left_anti",
    )
    new_links = assign_ids(
        unmatched.withColumnRenamed("paid_price", "supply_price"),
        _PRODUCT_SUPPLIER_KEY,
        id=max_id,
    )
    new_links = apply_defaults(new_links, _LINK_TABLE).withColumn(
        "action", lit("inserted")
    )

    merged = union_all([existing_links, new_links])
    store.commit({_LINK_TABLE: replace(merged.select(TABLES[_LINK_TABLE].columns))})
    return merged.select(
        *_PRODUCT_SUPPLIER_KEY,
        "old_link_id",
        col("id").alias("link_id"),
        "supply_price",
        "lead_time_days",
        "is_preferred",
        "action",
    )

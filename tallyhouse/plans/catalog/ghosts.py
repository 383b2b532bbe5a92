"""Detection of products that have no inventory row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators.joins import union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables


def ghost_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find products with no inventory row, as left behind by a partially completed create.

    Includes counts of the movements, order lines and bundles that reference each product. These
    products are rare, so they are identified first and only rows referencing them are counted.
    """
    tables = open_tables(spark, source)
    products_without_inventory = materialize(
        tables.products.select(
            col("id").alias("product_id"), "company_id", "sku", "is_active"
        ).join(
            tables.inventory.select("product_id").distinct(), "product_id", "left_anti"
        )
    )
    references = {
        "movements": tables.ledger.select("product_id", "id"),
        "order_lines": tables.purchase_order_items.select("product_id", "id"),
        "parent_bundles": tables.product_bundles.select("component_id", "bundle_id"),
    }
    reference_counts = (
        union_all(df.toDF("product_id", name) for name, df in references.items())
        .join(products_without_inventory, "product_id", "left_semi")
        .distinct()
        .groupBy("product_id")
        .agg(*[count(name).alias(name) for name in references])
    )
    return products_without_inventory.join(
        reference_counts, "product_id", "left"
    ).fillna(0, list(references))

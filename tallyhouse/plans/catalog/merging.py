"""Merging of duplicate supplier records into a single surviving record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.catalog.duplicates import duplicate_supplier_groups
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import replace
from tallyhouse.sources.tables import Source, Tables, open_for_update


def _build_survivor_mapping(spark: SparkSession, tables: Tables) -> DataFrame:
    """Map each supplier that has duplicates to its group's surviving record, ``kept_id``."""
    supplier_status = tables.suppliers.select(
        col("id").alias("supplier_id"),
        (~col("is_active").eqNullSafe(True)).alias("is_idle"),
    )
    groups = duplicate_supplier_groups(spark, tables).where(col("group_size") > 1)
    members = materialize(groups.join(supplier_status, "supplier_id"))
    survivors = members.groupBy("group_id").agg(
        min_by("supplier_id", struct("is_idle", "supplier_id")).alias("kept_id")
    )
    return lookup(members, survivors, "group_id").select("supplier_id", "kept_id")


def _remap_supplier_ids(
    df: DataFrame, survivor_mapping: DataFrame, how: str
) -> DataFrame:
    resolved_id = coalesce("kept_id", "supplier_id")
    return df.join(survivor_mapping, "supplier_id", how).withColumn(
        "supplier_id", resolved_id
    )[df.columns]


def _merge_supplier_links(links: DataFrame, survivor_mapping: DataFrame) -> DataFrame:
    """Keep one link per product and merged supplier, ranking preferred first, then cheapest."""
    sort_key = struct(
        ~col("is_preferred").eqNullSafe(True),
        *nulls_last_sort_keys("supply_price"),
        "id",
    )
    merged_links = (
        _remap_supplier_ids(links, survivor_mapping, "inner")
        .groupBy("product_id", "supplier_id")
        .agg(min_by(struct(*links.columns), sort_key).alias("link"))
    )
    unchanged_links = links.join(survivor_mapping, "supplier_id", "left_anti")
    return union_all([merged_links.select("link.*"), unchanged_links])


def merge_duplicate_suppliers(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Merge each ``duplicate_supplier_groups`` group into its active supplier with the lowest id.

    Purchase orders and product links of the duplicates are reassigned to the surviving supplier.
    All three tables are written to the ``target`` store in one commit, and the job is idempotent.
    Returns one row per removed supplier, with counts of its reassigned links and orders.
    """
    tables, store = open_for_update(spark, source, target)
    survivor_mapping = materialize(_build_survivor_mapping(spark, tables))
    removed = survivor_mapping.where(col("supplier_id") != col("kept_id"))
    removed_ids = removed.select(col("supplier_id").alias("id"))
    store.commit(
        {
            "suppliers": replace(tables.suppliers.join(removed_ids, "id", "left_anti")),
            "product_suppliers": replace(
                _merge_supplier_links(tables.product_suppliers, survivor_mapping)
            ),
            "purchase_orders": replace(
                _remap_supplier_ids(tables.purchase_orders, survivor_mapping, "left")
            ),
        },
        **tables.retiring("suppliers", "product_suppliers"),
    )
    child_tables = {"links": tables.product_suppliers, "orders": tables.purchase_orders}
    for name, df in child_tables.items():
        counts = df.groupBy("supplier_id").agg(count("*").alias(name))
        removed = removed.join(counts, "supplier_id", "left")
    return removed.fillna(0, list(child_tables))

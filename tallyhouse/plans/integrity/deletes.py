"""Bulk deletes that apply the ON DELETE actions of the declared foreign keys.

Rows are identified by ``table_name`` and ``row_id``. The ``cause`` column identifies independent
deletes, each evaluated in isolation against the original tables. Cascades are applied first, so
only the remaining rows can block a delete, and a blocked delete removes nothing. Jobs that write
their result operate on the tables as previous jobs left them in the target store.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tallyhouse.functions.text import normalize_label
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.integrity.audits import (
    find_referencing_rows,
    row_identifier_columns,
)
from tallyhouse.schema import CATCH_ALL_CATEGORY, LEDGER, TABLES, OnDelete
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, replace
from tallyhouse.sources.tables import (
    Source,
    Tables,
    open_for_update,
    open_tables,
    table_change,
)

BLOCKED_PRODUCTS = "blocked_products"
_SOFT_DELETED_TABLES = ("warehouses", "products", "suppliers")
# These tables are never referenced and all their foreign keys cascade, so they cannot block.
_LINK_TABLES = ("product_bundles", "product_suppliers")


def ids_for_table(row_ids: DataFrame, table_name: str) -> DataFrame:
    """Filter ``row_ids`` to one table and rename ``row_id`` to ``id`` for use as a join key."""
    table_row_ids = row_ids.where(col("table_name") == table_name)
    return table_row_ids.drop("table_name").withColumnRenamed("row_id", "id")


def exclude_rows(tables: Tables, row_ids: DataFrame) -> Tables:
    return tables.narrowed(
        lambda name, df: df.join(ids_for_table(row_ids, name), "id", "left_anti")
    )


def nullify_foreign_key(
    df: DataFrame, foreign_key: str, deleted_ids: DataFrame
) -> DataFrame:
    """Set ``foreign_key`` to null where it matches a deleted id, and flag the row ``detached``."""
    deleted_keys = deleted_ids.select(
        col("id").alias(foreign_key), lit(True).alias("detached")
    ).distinct()
    is_detached = col("detached").isNotNull()
    return (
        lookup(df, deleted_keys, foreign_key, "left")
        .withColumns(
            {foreign_key: when(~is_detached, col(foreign_key)), "detached": is_detached}
        )
        .select(*df.columns, "detached")
    )


@dataclass(frozen=True)
class CascadePlan:
    """The rows that a set of deletes would remove, before checking for blocking references."""

    tables: Tables
    # Names of the tables reachable by the cascade.
    reached: tuple[str, ...]
    # Delete candidates as ``table_name``, ``row_id`` and ``cause``, deduplicated across paths.
    doomed: DataFrame

    def blockers(self) -> DataFrame:
        """Return the NO ACTION references from rows that a delete retains to rows it removes."""
        no_action_keys = [
            (name, key)
            for name, table in TABLES.items()
            for key in table.foreign_keys(OnDelete.NO_ACTION)
            if key.parent in self.reached
        ]
        # Materialize parents separately from the ledger rows so Spark can tell if they are small.
        is_parent_table = col("table_name").isin(
            *{key.parent for _, key in no_action_keys}
        )
        parents = materialize(self.doomed.where(is_parent_table))
        references = union_all(
            find_referencing_rows(
                self.tables[name], name, key, ids_for_table(parents, key.parent)
            )
            for name, key in no_action_keys
        )
        return references.join(
            self.doomed, ["table_name", "row_id", "cause"], "left_anti"
        ).distinct()

    def unblocked(self, blockers: DataFrame) -> DataFrame:
        """Return the delete candidates whose ``cause`` does not appear in ``blockers``."""
        return self.doomed.join(blockers.select("cause"), "cause", "left_anti")

    def survivors(self, deleted_rows: DataFrame) -> dict[str, TableChange]:
        """Return the new contents of each table affected by removing ``deleted_rows``."""
        remaining = exclude_rows(self.tables, deleted_rows)
        changes = {}
        for name, table in TABLES.items():
            set_null_keys = [
                k
                for k in table.foreign_keys(OnDelete.SET_NULL)
                if k.parent in self.reached
            ]
            if name in self.reached or set_null_keys:
                df = remaining[name]
                for key in set_null_keys:
                    deleted_ids = ids_for_table(deleted_rows, key.parent)
                    df = nullify_foreign_key(df, key.name, deleted_ids).drop("detached")
                changes[name] = table_change(replace, name, df)
        return changes


def cascade_delete(
    tables: Tables, targets: Mapping[str, DataFrame], skip: Collection[str] = ()
) -> CascadePlan:
    """Plan a cascading delete of ``targets``, which maps table names to ``id`` and ``cause`` rows.

    A dry run can use ``skip`` to omit tables that do not affect its result.
    """
    candidates: dict[str, DataFrame] = {}
    for name, table in TABLES.items():
        cascade_paths = [targets[name].select("id", "cause")] if name in targets else []
        cascade_paths += [
            tables[name]
            .join(candidates[key.parent].withColumnRenamed("id", key.name), key.name)
            .select("id", "cause")
            for key in table.foreign_keys(OnDelete.CASCADE)
            if key.parent in candidates
        ]
        if cascade_paths and name not in skip:
            candidates[name] = union_all(cascade_paths)
    row_ids = union_all(
        df.select(*row_identifier_columns(name), "cause")
        for name, df in candidates.items()
    )
    return CascadePlan(tables, tuple(candidates), materialize(row_ids.distinct()))


def _with_self_as_cause(df: DataFrame) -> DataFrame:
    return df.withColumn("cause", col("id"))


def _soft_deleted(df: DataFrame) -> DataFrame:
    return df.where(~col("is_active"))


def blocked_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """List references that would block hard-deleting inactive warehouses, products and suppliers.

    This is a dry run that treats all of them as a single delete and commits nothing.
    """
    tables = open_tables(spark, source)
    targets = {
        name: _soft_deleted(tables[name]).withColumn("cause", lit(0))
        for name in _SOFT_DELETED_TABLES
    }
    blockers = cascade_delete(tables, targets, skip=_LINK_TABLES).blockers()
    return blockers.select(
        "table_name", "row_id", "column_name", "parent_table", "parent_id"
    )


def cascade_delete_products(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Delete inactive products with their bundle edges, supplier links, inventory and movements.

    A product is retained if it is referenced by an order line or by a movement outside its
    cascade. Writes the five updated tables and ``blocked_products`` to the ``target`` store.
    Returns the deleted rows, each with the lowest product id that caused its deletion.
    """
    tables, store = open_for_update(spark, source, target)
    plan = cascade_delete(
        tables, {"products": _with_self_as_cause(_soft_deleted(tables.products))}
    )
    blocker_counts = materialize(_count_blockers(plan))
    deleted_rows = plan.unblocked(blocker_counts)
    store.commit(
        {
            **plan.survivors(deleted_rows),
            BLOCKED_PRODUCTS: replace(
                blocker_counts.withColumnRenamed("cause", "product_id")
            ),
        },
        **tables.retiring(*plan.reached),
    )
    return deleted_rows.groupBy("table_name", "row_id").agg(
        F.min("cause").alias("cause_product_id")
    )


def _count_blockers(plan: CascadePlan) -> DataFrame:
    row_count = count_distinct("table_name", "row_id").alias("blocking_rows")
    return plan.blockers().groupBy("cause").agg(row_count)


def purge_tenants(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Delete every tenant that has no active warehouse, along with all of its data.

    A tenant is retained and reported as 'blocked' if rows outside its cascade still reference
    its records. Writes all eleven tables, without the deleted tenants, to the ``target`` store.
    Returns one row per candidate tenant, with counts of rows to delete and of blocking rows.
    """
    tables, store = open_for_update(spark, source, target)
    active_tenant_ids = tables.warehouses.where("is_active").select(
        col("company_id").alias("id")
    )
    inactive_tenants = tables.companies.join(
        active_tenant_ids.distinct(), "id", "left_anti"
    )
    plan = cascade_delete(tables, {"companies": _with_self_as_cause(inactive_tenants)})
    blocker_counts = materialize(_count_blockers(plan))
    unchanged_tables = {
        name: replace(tables[name]) for name in TABLES if name not in plan.reached
    }
    updated_tables = plan.survivors(plan.unblocked(blocker_counts))
    store.commit(unchanged_tables | updated_tables, **tables.retiring(*plan.reached))

    candidate_counts = plan.doomed.groupBy("cause").agg(
        count("*").alias("doomed_rows"),
        count_if(col("table_name") == "products").alias("doomed_products"),
        count_if(col("table_name") == LEDGER).alias("doomed_movements"),
    )
    return (
        candidate_counts.join(blocker_counts, "cause", "left")
        .fillna(0, ["blocking_rows"])
        .select(
            col("cause").alias("company_id"),
            when(col("blocking_rows") > 0, "blocked")
            .otherwise("deleted")
            .alias("outcome"),
            "doomed_rows",
            "doomed_products",
            "doomed_movements",
            "blocking_rows",
        )
    )


def detach_categories(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    name: str = CATCH_ALL_CATEGORY,
) -> DataFrame:
    """Delete categories matching ``name`` (case-insensitive) and null out references to them.

    Writes both tables to the ``target`` store. Returns every product's resulting category.
    """
    tables, store = open_for_update(spark, source, target)
    matches_name = normalize_label("name").eqNullSafe(normalize_label(lit(name)))
    products = nullify_foreign_key(
        tables.products, "category_id", tables.product_categories.where(matches_name)
    )
    store.commit(
        {
            "product_categories": replace(
                tables.product_categories.where(~matches_name)
            ),
            "products": replace(products.drop("detached")),
        },
        **tables.retiring("product_categories"),
    )
    return products.select(col("id").alias("product_id"), "category_id", "detached")

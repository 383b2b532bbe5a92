"""Split the shared tables into one self-contained dataset per tenant.

Rows are validated on their key columns only, parent tables first, so that rejecting a row cascades
to all rows that depend on it.

Most tenants are small, so one file per tenant and table would cause a small-files problem. Each
table is instead partitioned into hash buckets of whole tenants, and sorted by tenant within each::

    <split>/<table>/tenant_group=<CRC-32 of the id as a string, modulo the table's bucket count>/
"""

from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, struct, when

from tallyhouse.operators.joins import split_by_bloom_filter, union_all
from tallyhouse.plans.integrity.audits import row_identifier_columns
from tallyhouse.plans.integrity.quarantine import row_as_json
from tallyhouse.plans.movements import once_each
from tallyhouse.schema import ID, LEDGER, TABLES, Field, Table
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, temporary_steps
from tallyhouse.sources.store import Store, replace
from tallyhouse.sources.tables import Source, Tables, open_for_update

HELD_ROWS = "held_rows"
SPLIT_COUNTS = "tenant_split_counts"
# Target number of rows per tenant bucket. A bucket with a large tenant can exceed it.
GROUP_ROWS = 100_000
_SPLIT = "tenants"
_GROUPS = "tenant_groups"
_GROUP = "tenant_group"

# The foreign key that determines a row's tenant, for tables where it is not ``company_id``.
_TENANT_FOREIGN_KEYS = {
    "product_bundles": "bundle_id",
    "product_suppliers": "product_id",
    "inventory": "warehouse_id",
    LEDGER: "warehouse_id",
    "purchase_order_items": "po_id",
}


def _foreign_key_rejection_reason(key: Field) -> Column:
    """Return the reason this foreign key blocks a row's export, or null if it does not."""
    parent = col(f"{key.name}_parent")
    violation = (
        when(parent.isNull(), "missing")
        .when(parent["tenant"] != col("tenant"), "other_tenant")
        .when(parent["reason"].isNotNull(), "held_back")
    )
    return when(col(key.name).isNotNull(), concat(violation, lit(f":{key.name}")))


def _resolve_row_tenants(
    df: DataFrame, table: Table, parents: dict[str, DataFrame]
) -> DataFrame:
    """Add each row's ``tenant`` and its first rejection ``reason``, which is null for valid rows."""
    foreign_keys = table.foreign_keys()
    tenant = col("id")
    columns = df.columns
    for key in foreign_keys:
        parent_status = parents[key.parent].select("id", struct("tenant", "reason"))
        df = df.join(
            parent_status.toDF(key.name, f"{key.name}_parent"), key.name, "left"
        )
    if foreign_keys:
        tenant = col(
            f"{_TENANT_FOREIGN_KEYS.get(table.name, 'company_id')}_parent.tenant"
        )
    reason = coalesce(
        when(col("tenant").isNull(), "no_owner"),
        *map(_foreign_key_rejection_reason, foreign_keys),
    )
    return df.withColumn("tenant", tenant).select(
        *columns, "tenant", reason.alias("reason")
    )


def _resolve_movement_tenants(
    ledger: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate the ledger and add each movement's ``tenant`` and rejection ``reason``.

    Many movements share the same foreign keys, so the distinct combinations are validated first.
    Only movements that may have an invalid one, according to a Bloom filter, are then joined to
    all their parent tables.
    """
    table = TABLES[LEDGER]
    tenant_key = _TENANT_FOREIGN_KEYS[LEDGER]
    key_columns = [key.name for key in table.foreign_keys()]
    invalid_keys = _resolve_row_tenants(
        ledger.select(key_columns).distinct(), table, parents
    ).dropna(subset="reason")
    valid_rows, suspect_rows = map(
        once_each, split_by_bloom_filter(ledger, invalid_keys, key_columns)
    )
    tenant_lookup = parents[table.field(tenant_key).parent].select(
        col("id").alias(tenant_key), "tenant"
    )
    checked_rows = materialize(_resolve_row_tenants(suspect_rows, table, parents))
    return union_all([checked_rows, valid_rows.join(tenant_lookup, tenant_key)])


def _export_by_tenant(df: DataFrame, path: str, num_buckets: int) -> DataFrame:
    """Write the rows partitioned by tenant bucket, and read back their ``tenant`` column."""
    df = df.withColumn("tenant", col("tenant").cast(ID))
    bucketed = df.withColumn(
        _GROUP, F.crc32(col("tenant").cast("string")) % num_buckets
    )
    # Rebalancing writes one file per typical bucket and splits a large tenant across many tasks.
    sorted_df = bucketed.hint("rebalance", _GROUP).sortWithinPartitions(
        _GROUP, "tenant"
    )
    sorted_df.write.partitionBy(_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select("tenant")


def split_tenants(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Export a separate dataset for each tenant, with referential integrity.

    A row belongs to its company, or to that of its bundle, product, warehouse or order. It is
    rejected if it has no tenant, or references a missing, cross-tenant or rejected row. All other
    rows are exported unchanged, with movements deduplicated; read them with ``open_tenant``.
    Rejected rows and their reasons are written to ``held_rows`` in the ``target`` store, and a
    rerun replaces the previous split. Returns exported and rejected counts per tenant and table.
    """
    tables, store = open_for_update(spark, source, target)
    folder = store.new_folder_name(_SPLIT)
    resolved = {}
    bucket_counts = {}
    status_dfs = []
    rejected_dfs = []
    is_rejected = col("reason").isNotNull()
    company_id = col("tenant").alias("company_id")
    with temporary_steps(spark):
        for name, table in TABLES.items():
            df = tables[name].select(table.columns)
            bucket_counts[name] = df.count() // GROUP_ROWS + 1
            if name == LEDGER:
                df = _resolve_movement_tenants(df, resolved)
            else:
                key_columns = [key.name for key in table.foreign_keys()]
                row_status = _resolve_row_tenants(
                    df.select("id", *key_columns), table, resolved
                )
                resolved[name] = materialize(row_status.drop(*key_columns))
                df = df.join(resolved[name], "id")
            path, rejected = f"{store.root}/{folder}/{name}", df.where(is_rejected)
            exported = _export_by_tenant(
                df.where(~is_rejected).drop("reason"), path, bucket_counts[name]
            )
            rows_to_count = (
                union_all([exported, rejected]) if name == LEDGER else resolved[name]
            )
            status_dfs.append(
                rows_to_count.select(
                    lit(name).alias("table_name"), company_id, "reason"
                )
            )
            rejected_dfs.append(
                rejected.select(
                    *row_identifier_columns(name),
                    company_id,
                    "reason",
                    row_as_json(table),
                )
            )
        count_exprs = count_if(~is_rejected).alias("exported_rows"), count_if(
            is_rejected
        ).alias("held_rows")
        counts = (
            union_all(status_dfs).groupBy("company_id", "table_name").agg(*count_exprs)
        )
        changes = {
            HELD_ROWS: replace(union_all(rejected_dfs)),
            SPLIT_COUNTS: replace(counts),
        }
        store.commit(changes, **{_SPLIT: folder, _GROUPS: bucket_counts})
    return store.read(SPLIT_COUNTS)


def open_tenant(spark: SparkSession, target: str, company_id: int) -> Tables:
    """Return one tenant's tables from the latest split, usable as the source of any job.

    Only the tenant's partition is opened, and only the Parquet pages with its rows are read.
    """
    store = Store(spark, target)

    def read_table(name: str) -> DataFrame:
        bucket = crc32(str(company_id).encode()) % store.progress[_GROUPS][name]
        partition_path = (
            f"{store.root}/{store.progress[_SPLIT]}/{name}/{_GROUP}={bucket}"
        )
        existing_paths = [partition_path] if files.exists(spark, partition_path) else []
        df = spark.read.schema(TABLES[name].struct.add("tenant", ID)).parquet(
            *existing_paths
        )
        return df.where(col("tenant") == company_id).drop("tenant")

    return Tables(read_table)

"""Write accepted products with their opening stock, and a receipt for every request.

Each batch's products, inventory rows and receipts are committed atomically. As in the service, no
ledger row is written for opening stock.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.loads import DEFAULT_LOADS, split_into_loads, filter_new_rows
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.plans.onboarding.decisions import CREATED, decide_requests
from tallyhouse.plans.onboarding.parsing import select_create_requests
from tallyhouse.sources.feeds import apply_defaults
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, Store, append, extend, replace
from tallyhouse.sources.tables import Source, Tables, open_tables, load_request_log

RECEIPTS = "receipts"
_CATALOG_TABLES = ("products", "inventory")


def build_receipts(decisions: DataFrame, accepted: DataFrame) -> DataFrame:
    """Build one receipt per request. Product details are populated only for accepted requests."""
    reply_columns = ["request_id", "status", "message"]
    return union_all(
        [
            accepted.select(
                *reply_columns, "product_id", "sku", "warehouse_id", "quantity"
            ),
            decisions.where(col("status") != CREATED).select(*reply_columns),
        ]
    )


def unprocessed_requests(request_log: DataFrame, store: Store) -> DataFrame:
    """Return the create requests in ``request_log`` that have no receipt yet."""
    requests = select_create_requests(request_log)
    return (
        filter_new_rows(requests, store.read(RECEIPTS), "request_id")
        if RECEIPTS in store
        else requests
    )


def build_onboarding_changes(
    requests: DataFrame,
    tables: Tables,
    max_ids: Mapping[str, int],
    as_of: datetime,
    sku_scope: str,
) -> dict[str, TableChange]:
    """Build a batch's product, inventory and receipt changes, assigning ids above ``max_ids``."""
    decisions = materialize(decide_requests(requests, tables, sku_scope))
    accepted = assign_ids(
        decisions.where(col("status") == CREATED),
        ["request_id"],
        product_id=max_ids["products"],
        inventory_id=max_ids["inventory"],
    ).withColumn("quantity", col("initial_quantity").cast("int"))
    products = accepted.select(
        col("product_id").alias("id"), "company_id", "name", "sku", "price"
    )
    inventory = accepted.select(
        col("inventory_id").alias("id"), "product_id", "warehouse_id", "quantity"
    )
    return {
        "products": extend(apply_defaults(products, "products", as_of)),
        "inventory": extend(apply_defaults(inventory, "inventory", as_of)),
        RECEIPTS: append(build_receipts(decisions, accepted)),
    }


class OnboardingProcessor:
    """Converts successive batches of a request log into table changes for ``store``."""

    def __init__(self, source: Tables, store: Store, sku_scope: str):
        self._source = source
        self._store = store
        self._sku_scope = sku_scope
        self._taken: dict[str, int] = {}

    def changes(
        self, request_log: DataFrame, as_of: datetime
    ) -> dict[str, TableChange]:
        tables = self._source.updated_by(self._store)
        if self._taken:
            # Only the first batch scans the large tables for ids referenced by foreign keys.
            last_ids = tables.last_ids(*_CATALOG_TABLES)
            self._taken = {
                name: max(self._taken[name], last_ids[name]) for name in _CATALOG_TABLES
            }
        else:
            self._taken = tables.highest_ids(*_CATALOG_TABLES)
        requests = unprocessed_requests(request_log, self._store)
        return build_onboarding_changes(
            requests, tables, self._taken, as_of, self._sku_scope
        )


def create_products(
    spark: SparkSession,
    source: Source,
    *,
    requests: str | DataFrame | None = None,
    target: str | None = None,
    as_of: datetime = AS_OF,
    sku_scope: str = "global",
) -> DataFrame:
    """Onboard products in bulk and return a receipt for every request.

    ``requests`` is a request log and defaults to the one in ``source``. New products, their opening
    stock and the receipts are added to the ``target`` store. Requests that already have a receipt
    there are skipped, so replaying a log is idempotent. ``sku_scope`` is 'global' for SKUs that
    are unique across the platform, or 'company' for SKUs that are unique per tenant.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    request_log = load_request_log(spark, tables, requests)
    store.commit(
        OnboardingProcessor(tables, store, sku_scope).changes(request_log, as_of)
    )
    return store.read(RECEIPTS)


def store_onboarded_products(
    spark: SparkSession,
    source: Source,
    *,
    requests: str | DataFrame | None = None,
    target: str | None = None,
    as_of: datetime = AS_OF,
    sku_scope: str = "global",
    loads: int = DEFAULT_LOADS,
    rehearse_stop_in: int | None = None,
) -> DataFrame:
    """Process a request backlog in batches, writing to stored copies of products and inventory.

    The first run copies both tables into ``target``; later runs resume with the requests that have
    no receipt there. To simulate a failure, set ``rehearse_stop_in`` to a 1-based batch number:
    that batch is staged without being committed, then rerun. Returns the products that have a
    receipt, each with its opening inventory row.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    if tables_to_copy := [
        name for name in _CATALOG_TABLES if name not in store or store.is_partial(name)
    ]:
        catalog = tables.updated_by(store)
        store.commit({name: replace(catalog[name]) for name in tables_to_copy})

    request_log = load_request_log(spark, tables, requests)
    processor = OnboardingProcessor(tables, store, sku_scope)
    batches = [
        batch for _, batch in split_into_loads(request_log, "request_id", loads)
    ] or [request_log]
    for batch_number, batch in enumerate(batches, start=1):
        if batch_number == rehearse_stop_in:
            store.stage(processor.changes(batch, as_of))
        store.commit(processor.changes(batch, as_of))

    created_ids = (
        store.read(RECEIPTS).where(col("status") == CREATED).select("product_id")
    )
    inventory = store.read("inventory").withColumnRenamed("id", "inventory_id")
    opening_row = F.min(
        struct("inventory_id", "warehouse_id", "quantity", "reserved_qty")
    )
    inventory = (
        inventory.join(created_ids, "product_id")
        .groupBy("product_id")
        .agg(opening_row.alias("opening"))
    )
    return (
        store.read("products")
        .withColumnRenamed("id", "product_id")
        .join(inventory.select("product_id", "opening.*"), "product_id")
        .select(
            "sku",
            "product_id",
            "company_id",
            "name",
            "price",
            "product_type",
            "low_stock_threshold",
            "unit",
            "is_active",
            "created_at",
            "inventory_id",
            "warehouse_id",
            "quantity",
            "reserved_qty",
        )
    )

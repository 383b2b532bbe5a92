"""Restartable nightly pipeline, from raw extracts to draft purchase orders."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, when

from tallyhouse.functions.numbers import cast_amount, coalesce_zero
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.alerts.report import export_alert_pages, read_report_json
from tallyhouse.plans.integrity.quarantine import load_tables_with_quarantine
from tallyhouse.plans.ledger.reconciliation import post_movements_to_stock
from tallyhouse.plans.onboarding.creation import RECEIPTS, create_products
from tallyhouse.plans.purchasing.replenishment import draft_reorders
from tallyhouse.sources.scratch import temporary_steps
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import RETIRED_IDS, Source, open_tables, load_request_log

_NIGHT = "night"
_STAGES_DONE = "night_stages_done"


def _build_tenant_summary(store: Store) -> DataFrame:
    """Aggregate per-tenant metrics from the tables in ``store``."""
    tables = open_tables(store.spark, store.root)
    one = lit(1)
    created_ids = store.read(RECEIPTS).select(col("product_id").alias("id"))
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    # The load stage recorded the max order id in the extracts, so higher ids are new drafts.
    is_drafted = col("id") > store.progress[RETIRED_IDS]["purchase_orders"]
    orders = tables.purchase_orders.where(is_drafted).withColumnRenamed("id", "po_id")
    first_alert = when(col("page") == 1, get("alerts.product_id", 0))

    def select_metrics(df: DataFrame, **metrics) -> DataFrame:
        return df.select(
            "company_id", *(value.alias(name) for name, value in metrics.items())
        )

    def sum_columns(*names: str) -> list:
        return [coalesce_zero(F.sum(name)).alias(name) for name in names]

    quantity = col("quantity")
    stock = tables.inventory.join(warehouses, "warehouse_id")
    order_lines = tables.purchase_order_items.join(orders, "po_id")
    return (
        union_all(
            [
                tables.companies.select(col("id").alias("company_id")),
                select_metrics(
                    tables.products.join(created_ids, "id", "left_semi"),
                    new_products=one,
                ),
                select_metrics(stock, stock_rows=one, units_on_hand=quantity),
                select_metrics(
                    read_report_json(store),
                    alerts=size("alerts"),
                    first_alert=first_alert,
                ),
                select_metrics(orders, draft_orders=one),
                select_metrics(
                    order_lines,
                    draft_lines=one,
                    draft_value=quantity * col("unit_price"),
                ),
            ]
        )
        .groupBy("company_id")
        .agg(
            *sum_columns("new_products", "stock_rows", "units_on_hand", "alerts"),
            F.max("first_alert").alias("most_urgent_product_id"),
            *sum_columns("draft_orders", "draft_lines"),
            cast_amount(coalesce_zero(F.sum("draft_value"))).alias("draft_value"),
        )
    )


def nightly_replenishment(
    spark: SparkSession,
    source: Source,
    *,
    requests: str | DataFrame | None = None,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load, onboard, post movements, publish alerts and draft reorders; return a tenant summary.

    Each stage reads the previous stage's output from the ``target`` store and checkpoints its
    completion there. Stages are idempotent, and a restarted job resumes at the first incomplete
    stage. Each nightly run starts from its own extracts and needs its own store.
    """
    raw_tables = open_tables(spark, source)
    store = Store(spark, target)
    root = store.root
    run_timestamp = as_of.isoformat()
    if store.progress.get(_NIGHT, run_timestamp) != run_timestamp:
        raise ValueError(
            f"{root} holds the night of {store.progress[_NIGHT]}; name a new target"
        )
    request_log = load_request_log(spark, raw_tables, requests)
    stages = [
        partial(load_tables_with_quarantine, spark, raw_tables),
        partial(create_products, spark, root, requests=request_log, as_of=as_of),
        partial(post_movements_to_stock, spark, root),
        partial(export_alert_pages, spark, root, as_of=as_of),
        partial(draft_reorders, spark, root, as_of=as_of),
    ]
    for stage_index in range(store.progress.get(_STAGES_DONE, 0), len(stages)):
        with temporary_steps(spark):
            stages[stage_index](target=root)
        Store(spark, root).commit(
            {}, **{_NIGHT: run_timestamp, _STAGES_DONE: stage_index + 1}
        )
    return _build_tenant_summary(Store(spark, root))

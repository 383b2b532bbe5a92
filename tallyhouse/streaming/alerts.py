"""Streaming low-stock alerts computed from the movement feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.functions.times import AS_OF, subtract_days
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.loads import build_id_range_filter
from tallyhouse.operators.ordered import running_sum, scan
from tallyhouse.plans.alerts.arguments import DAYS_ARG
from tallyhouse.plans.alerts.low_stock import (
    filter_active_products,
    build_alerts_from_sales,
    build_ranked_alerts,
    recent_sales,
)
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    created_before,
    created_on_or_after,
    sales_in_lookback,
)
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, Store, append, replace, upsert
from tallyhouse.sources.tables import (
    Source,
    Tables,
    open_for_update,
    open_tables,
    mark_ids_unique,
)
from tallyhouse.streaming.feed import Clock, StreamSource, StreamingJob, read_clock

ALERTS = "low_stock_alerts"
COUNTED_SALES = "counted_sales"
CROSSINGS = "threshold_crossings"
CROSSING_BALANCES = "crossing_balances"
OUT_OF_ORDER = "out_of_order_movements"

_MOVEMENT_COLUMNS = ["id", *POSITION_KEY, "quantity_change", "created_at"]
_ALERT_KEY = ["company_id", "inventory_id"]
_MASTER_TABLES = (
    "inventory",
    "products",
    "warehouses",
    "product_suppliers",
    "suppliers",
)


def _find_affected_tenants(
    sales: DataFrame, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the ids of the tenants with a sale in ``sales``, and of all their warehouses."""
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    with_sales = lookup(
        warehouses, sales.select("warehouse_id").distinct(), "warehouse_id", "left_semi"
    )
    affected = materialize(
        lookup(warehouses, with_sales.select("company_id").distinct(), "company_id")
    )
    return affected.select("company_id"), affected.select("warehouse_id")


def _recompute_alerts(
    new_sales: DataFrame,
    changed_sales: DataFrame | None,
    tables: Tables,
    store: Store,
    **lookback,
) -> TableChange:
    """Recompute ranked alerts for the tenants in ``changed_sales``, or for all if it is None."""
    tenants, warehouses = (
        (None, None)
        if changed_sales is None
        else _find_affected_tenants(changed_sales, tables)
    )
    if warehouses is not None:
        inventory = tables.inventory.where(
            build_id_range_filter(warehouses, "warehouse_id")
        )
        tables = tables.replacing(
            inventory=inventory.join(warehouses, "warehouse_id", "left_semi")
        )
    stored_sales = (
        [store.read(COUNTED_SALES, keys_of=warehouses)]
        if COUNTED_SALES in store
        else []
    )
    sales = mark_ids_unique(
        sales_in_lookback(union_all([new_sales, *stored_sales]), **lookback)
    )
    alerts = build_ranked_alerts(
        build_alerts_from_sales(tables, recent_sales(sales), lookback["days"]), tables
    )
    if ALERTS not in store:
        return upsert(alerts, _ALERT_KEY)
    stale_alerts = store.read(ALERTS, keys_of=tenants).join(
        alerts, _ALERT_KEY, "left_anti"
    )
    return upsert(alerts, _ALERT_KEY, deleted=stale_alerts)


def stream_low_stock_alerts(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
    as_of: datetime | Clock = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Incrementally update each tenant's ranked alerts; the result matches ``low_stock_alerts``.

    ``as_of`` can be a monotonic clock, which is read once per batch. A batch recomputes only the
    tenants with a new sale or a sale that has expired from the lookback window, unless the files
    of the master tables have changed. Expired sales are purged once a day.
    """
    store, days, progress = Store(spark, target), DAYS_ARG.value(days), {}

    def build_plan(movements: DataFrame) -> DataFrame:
        sales = sales_in_lookback(movements, read_clock(as_of), days)
        return sales.select(*_MOVEMENT_COLUMNS, "transaction_type")

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        tables = open_tables(spark, source).updated_by(store)
        now = read_clock(as_of)
        start = subtract_days(now, days)
        progress["alerts_from"] = start.isoformat()
        progress["alerts_basis"] = [
            days,
            *(files.source_fingerprint(tables[t]) for t in _MASTER_TABLES),
        ]
        previous_start = datetime.fromisoformat(
            store.progress.get("alerts_from", start.isoformat())
        )

        changed_sales = new_sales = batch.where(created_on_or_after(start))
        sales_change = append(new_sales.sort("warehouse_id"))
        if start > previous_start:
            stored_sales = store.read(
                COUNTED_SALES, where=created_on_or_after(previous_start)
            )
            changed_sales = union_all(
                [new_sales, stored_sales.where(created_before(start))]
            )
            if start.date() > previous_start.date():
                retained_sales = union_all(
                    [new_sales, stored_sales.where(created_on_or_after(start))]
                )
                sales_change = replace(retained_sales.sort("warehouse_id"))
        if store.progress.get("alerts_basis") != progress["alerts_basis"]:
            changed_sales = None
        alerts_change = _recompute_alerts(
            new_sales, changed_sales, tables, store, as_of=now, days=days
        )
        return {COUNTED_SALES: sales_change, ALERTS: alerts_change}

    job = StreamingJob(
        ALERTS,
        store,
        build_plan,
        compute_changes,
        has_clock=callable(as_of),
        notes=progress,
    )
    job.run(open_tables(spark, source), feed)
    return store.read(ALERTS)


def _with_opening_balance(movements: DataFrame, store: Store) -> DataFrame:
    """Add each position's ``opening`` balance and the ``last_id`` included in that balance."""
    if CROSSING_BALANCES not in store:
        return movements.withColumns(
            {"opening": lit(0), "last_id": lit(None).cast("bigint")}
        )
    stored_balances = store.read(
        CROSSING_BALANCES, keys_of=movements.select(*POSITION_KEY)
    )
    joined = lookup(movements, stored_balances, POSITION_KEY, "left")
    return materialize(
        joined.select(
            *_MOVEMENT_COLUMNS, coalesce_zero("balance").alias("opening"), "last_id"
        )
    )


def stream_threshold_crossings(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
) -> DataFrame:
    """Append an event to an outbox table whenever a position drops below its threshold.

    A position triggers another event only after it has recovered. All pending movements are applied
    in id order. Events cannot be retracted, so a movement that arrives after a higher id was applied
    to its position only affects later balances, and is recorded in ``out_of_order_movements``.
    """
    tables, store = open_for_update(spark, source, target)
    thresholds = filter_active_products(tables.products).select(
        col("id").alias("product_id"), col("low_stock_threshold").alias("threshold")
    )

    def compute_changes(movements: DataFrame) -> dict[str, TableChange]:
        with_opening = _with_opening_balance(movements, store)
        running_totals = scan(
            with_opening, POSITION_KEY, ["id"], moved=running_sum(signed_quantity())
        )
        balance = col("opening") + col("moved")
        threshold = col("threshold")
        events = (
            running_totals.where(signed_quantity() < 0)
            .join(thresholds, "product_id")
            .where((balance < threshold) & (balance - signed_quantity() >= threshold))
            .withColumns({"transaction_id": col("id"), "balance": balance})
            .select(
                "transaction_id", *POSITION_KEY, "created_at", "balance", "threshold"
            )
        )
        closing_balances = with_opening.groupBy(*POSITION_KEY).agg(
            (F.max("opening") + F.sum(signed_quantity())).alias("balance"),
            F.max(greatest("id", "last_id")).alias("last_id"),
        )
        return {
            CROSSINGS: append(events),
            CROSSING_BALANCES: upsert(closing_balances, POSITION_KEY),
            OUT_OF_ORDER: append(
                with_opening.where(col("id") < col("last_id"))[_MOVEMENT_COLUMNS]
            ),
        }

    job = StreamingJob(
        CROSSINGS,
        store,
        lambda df: df[_MOVEMENT_COLUMNS],
        compute_changes,
        in_id_order=True,
    )
    job.run(tables, feed)
    return store.read(CROSSINGS)

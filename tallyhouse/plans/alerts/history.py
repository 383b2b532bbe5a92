"""Backfill alert history from the ledger and track alert state across runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.functions.times import (
    AS_OF,
    subtract_days,
    days_since,
    timestamp_ntz_literal,
    start_of_day,
)
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.alerts.low_stock import (
    filter_active_products,
    filter_below_threshold,
    get_monitored_positions,
)
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    created_before,
    created_on_or_after,
    deduplicate_movements,
    is_movement_type,
    movements_since,
)
from tallyhouse.sources.store import Store, replace
from tallyhouse.sources.tables import Source, Tables, open_tables

ALERT_STATE = "alert_state"


def _compute_daily_balances(
    ledger: DataFrame, baseline: datetime, period: int
) -> DataFrame:
    """Compute each position's ``balance`` and ``last_sale`` day, valid from ``day`` to ``next_day``.

    Days are offsets from ``baseline``, and all earlier history is aggregated into day 0. The window
    therefore processes at most ``period + 1`` rows per position, regardless of the number of
    movements.
    """
    day = days_since(baseline.date(), "created_at").alias("day")
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    return (
        deduplicate_movements(
            ledger, *POSITION_KEY, day, is_movement_type("sale").alias("is_sale")
        )
        .groupBy(*POSITION_KEY, greatest("day", lit(0)).alias("day"))
        .agg(
            F.sum("quantity_change").alias("change"),
            F.max(when(col("is_sale"), col("day"))).alias("sale_day"),
        )
        .select(
            *POSITION_KEY,
            "day",
            lead("day", default=period + 1).over(position_window).alias("next_day"),
            struct(
                F.sum("change").over(position_window).alias("balance"),
                F.max("sale_day").over(position_window).alias("last_sale"),
            ).alias("standing"),
        )
        .withColumn("before", lag("standing").over(position_window))
    )


def _alert_transitions(days: int) -> Column:
    """Return a position's alert transitions (+1 opened, -1 cleared) until its next movement day.

    An alert can open or clear on the movement day itself. It can also clear later, when the last
    sale falls outside the lookback window.
    """

    def alert_flag(state: Column, day: Column) -> Column:
        is_low_stock = state["balance"] < col("threshold")
        return when(is_low_stock & (day - state["last_sale"] < days), 1).otherwise(0)

    day = col("day")
    current_flag = alert_flag(col("standing"), day)
    previous_flag = alert_flag(col("before"), day - 1)
    expiry_day = col("standing.last_sale") + days
    expiry_delta = when(expiry_day < col("next_day"), -current_flag).otherwise(0)
    return array(
        struct(day.alias("day"), (current_flag - previous_flag).alias("switch")),
        struct(expiry_day.alias("day"), expiry_delta.alias("switch")),
    )


def backfill_alert_history(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    period: int = 30,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill each tenant's daily alert count for the ``period`` days before ``as_of``.

    Stock is the end-of-day ledger balance. ``opened`` and ``cleared`` count the positions whose
    alert state changed from the previous day. Only these transitions are generated and summed,
    which avoids producing a row per position and day.
    """
    tables = open_tables(spark, source)
    period_end = start_of_day(as_of)
    baseline = subtract_days(period_end, period + 1)
    thresholds = filter_active_products(tables.products).select(
        col("id").alias("product_id"), col("low_stock_threshold").alias("threshold")
    )
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    transitions = (
        _compute_daily_balances(
            tables.ledger.where(created_before(period_end)), baseline, period
        )
        .join(thresholds, "product_id")
        .select("warehouse_id", inline(_alert_transitions(days)))
        .where(col("switch") != 0)
        .join(warehouses, "warehouse_id")
        .groupBy("company_id", "day")
        .agg(
            count_if(col("switch") > 0).alias("opened"),
            count_if(col("switch") < 0).alias("cleared"),
        )
    )
    day_spine = explode(sequence(lit(0), lit(period))).alias("day")
    company_window = Window.partitionBy("company_id").orderBy("day")
    return (
        warehouses.select("company_id")
        .distinct()
        .select("company_id", day_spine)
        .join(transitions, ["company_id", "day"], "left")
        .fillna(0, ["opened", "cleared"])
        .withColumn(
            "alerts", F.sum(col("opened") - col("cleared")).over(company_window)
        )
        .where(col("day") > 0)
        .select(
            "company_id",
            date_add(lit(baseline.date()), "day").alias("alert_date"),
            "alerts",
            "opened",
            "cleared",
        )
    )


def _compute_alerts_at(
    tables: Tables, run_at: datetime, as_of: datetime, days: int
) -> DataFrame:
    """Compute the alerts at ``run_at`` by subtracting later movements from the ``as_of`` stock."""
    ledger = movements_since(tables.ledger, subtract_days(run_at, days)).where(
        created_before(as_of)
    )
    movements = deduplicate_movements(
        ledger.where(is_movement_type("sale") | created_on_or_after(run_at)),
        *POSITION_KEY,
        created_on_or_after(run_at).alias("is_later"),
    )
    positions_with_sales = (
        movements.groupBy(*POSITION_KEY)
        .agg(
            coalesce_zero(sum_if(col("is_later"), signed_quantity())).alias(
                "later_change"
            ),
            bool_or(~col("is_later")).alias("has_sold"),
        )
        .where("has_sold")
    )
    positions = lookup(
        get_monitored_positions(tables), positions_with_sales, POSITION_KEY
    ).withColumn("current_stock", col("current_stock") - col("later_change"))
    return filter_below_threshold(positions).select(
        "inventory_id",
        "company_id",
        lit("new").alias("state"),
        timestamp_ntz_literal(run_at).alias("opened_at"),
        lit(None).cast("timestamp_ntz").alias("resolved_at"),
        col("current_stock").alias("last_stock"),
    )


def _merge_run(
    existing_df: DataFrame, current_df: DataFrame, run_at: datetime
) -> DataFrame:
    payload = struct(*[name for name in current_df.columns if name != "inventory_id"])
    old, new = col("old"), col("new")
    was_open = old["state"] != "resolved"
    ongoing = new.withField("state", lit("ongoing")).withField(
        "opened_at", old["opened_at"]
    )
    resolved = old.withField("state", lit("resolved")).withField(
        "resolved_at", timestamp_ntz_literal(run_at)
    )
    merged = (
        when(was_open & new.isNotNull(), ongoing)
        .when(was_open, resolved)
        .otherwise(coalesce(new, old))
    )
    return (
        existing_df.select("inventory_id", payload.alias("old"))
        .join(
            current_df.select("inventory_id", payload.alias("new")),
            "inventory_id",
            "full",
        )
        .select("inventory_id", merged.alias("merged"))
        .select("inventory_id", "merged.*")
    )


def merge_alert_state(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    days_back: Sequence[int] = (7, 0),
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Upsert alerts into a state table that marks each one as new, ongoing or resolved.

    Merges one run for each ``days_back`` offset before ``as_of``, oldest first. Runs at or before
    the last merged run are skipped, so the job is idempotent. A resolved alert that recurs is
    marked as new again.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    for run_at in sorted(subtract_days(as_of, offset) for offset in days_back):
        run_timestamp = run_at.replace(tzinfo=None).isoformat()
        if run_timestamp <= store.progress.get("last_alert_run", ""):
            continue
        alerts = _compute_alerts_at(tables, run_at, as_of, days)
        if ALERT_STATE in store:
            alerts = _merge_run(store.read(ALERT_STATE), alerts, run_at)
        store.commit({ALERT_STATE: replace(alerts)}, last_alert_run=run_timestamp)
    return store.read(ALERT_STATE)

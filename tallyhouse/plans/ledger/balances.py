"""Stock levels over time, reconstructed from ledger movements."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.functions.times import (
    AS_OF,
    subtract_days,
    days_since,
    timestamp_ntz_literal,
    start_of_day,
    month_start,
    seconds_between,
)
from tallyhouse.operators.ordered import Ordering, previous_non_null
from tallyhouse.plans.movements import (
    POSITION_KEY,
    QUARTER_DAYS,
    signed_quantity,
    created_before,
    deduplicate_movements,
    is_movement_type,
    chronological_ordering,
    units_in,
    units_out,
    with_running_balance,
)
from tallyhouse.sources.tables import Source, open_tables


def stock_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the running balance after every movement, as an audit trail for each position.

    Movements are ordered by event time, even if they arrived late. Null timestamps sort last.
    """
    ledger = open_tables(spark, source).ledger
    ordering = Ordering.fit(
        ledger, POSITION_KEY, [*nulls_last_sort_keys("created_at"), "id"]
    )
    return with_running_balance(ledger, ordering).select(
        col("id").alias("transaction_id"),
        *POSITION_KEY,
        "created_at",
        "quantity_change",
        "balance",
    )


def out_of_stock_periods(ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return the periods from a movement that depletes a position to the next that restocks it."""
    ordering = chronological_ordering(ledger)
    has_stock = col("balance") > 0
    had_stock = col("balance") - signed_quantity() > 0
    transitions = with_running_balance(
        ledger.where(created_before(as_of)), ordering
    ).where(has_stock != had_stock)
    # Stockouts and restocks alternate, so the transition after a stockout is its restock.
    periods = ordering.reversed().scan(
        transitions, ended_at=previous_non_null(col("created_at"))
    )
    duration_seconds = seconds_between(
        col("created_at"), coalesce("ended_at", timestamp_ntz_literal(as_of))
    )
    return periods.where(~has_stock).select(
        col("id").alias("start_id"),
        *POSITION_KEY,
        col("created_at").alias("started_at"),
        "ended_at",
        (duration_seconds.cast("double") / 3600).alias("duration_hours"),
    )


def stockout_episodes(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find every period in which a position was out of stock, and how long it lasted.

    The time before a position first had stock is excluded. An ongoing stockout has a null
    ``ended_at`` and is measured up to ``as_of``.
    """
    return out_of_stock_periods(open_tables(spark, source).ledger, as_of)


def monthly_stock_rollforward(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each position's opening stock, inflow, outflow and closing stock by month.

    Every month from the position's first movement up to ``as_of`` is included, without gaps.
    """
    ledger = open_tables(spark, source).ledger.where(created_before(as_of))
    final_month = month_start(timestamp_ntz_literal(as_of - timedelta.resolution))
    month_window = Window.partitionBy(*POSITION_KEY).orderBy("month")
    # Forward-fill each month with movements through the inactive months that follow it.
    fill_until = coalesce(add_months(lead("month").over(month_window), -1), final_month)
    months = (
        deduplicate_movements(
            ledger, *POSITION_KEY, month_start("created_at").alias("month")
        )
        .groupBy(*POSITION_KEY, "month")
        .agg(F.sum(units_in()).alias("units_in"), F.sum(units_out()).alias("units_out"))
        .withColumns(
            {
                "closing": F.sum(col("units_in") - col("units_out")).over(month_window),
                "quiet_until": fill_until,
            }
        )
        .withColumn(
            "offset",
            explode(
                sequence(lit(0), months_between("quiet_until", "month").cast("int"))
            ),
        )
    )
    inflow = when(col("offset") == 0, col("units_in")).otherwise(0)
    outflow = when(col("offset") == 0, col("units_out")).otherwise(0)
    return months.select(
        *POSITION_KEY,
        add_months("month", "offset").alias("month_start"),
        (col("closing") - inflow + outflow).alias("opening"),
        inflow.alias("units_in"),
        outflow.alias("units_out"),
        "closing",
    )


def inventory_turnover(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = QUARTER_DAYS
) -> DataFrame:
    """Compute each position's turnover (units sold / average stock) over the last ``days`` days.

    Average stock is the mean daily closing balance. Each balance is weighted by the number of days
    it was in effect, and all earlier history is aggregated into the first day, so a position needs
    at most ``days`` rows.
    """
    period_end = start_of_day(as_of)
    movements = deduplicate_movements(
        open_tables(spark, source).ledger.where(created_before(period_end)),
        *POSITION_KEY,
        days_since(subtract_days(period_end, days).date(), "created_at").alias("day"),
        is_movement_type("sale").alias("is_sale"),
    )
    day_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    balance = col("balance")
    days_at_balance = col("days_stood")
    return (
        movements.groupBy(*POSITION_KEY, greatest("day", lit(0)).alias("day"))
        .agg(
            F.sum(signed_quantity()).alias("change"),
            sum_if(col("is_sale") & (col("day") >= 0), signed_quantity()).alias(
                "sales"
            ),
        )
        .withColumns(
            {
                "balance": F.sum("change").over(day_window),
                "days_stood": lead("day", default=days).over(day_window) - col("day"),
            }
        )
        .groupBy(*POSITION_KEY)
        .agg(
            (F.sum(balance * days_at_balance) / days).alias("average_stock"),
            coalesce_zero(sum_if(balance > 0, days_at_balance))
            .cast("int")
            .alias("days_in_stock"),
            F.abs(coalesce_zero(F.sum("sales"))).alias("sold"),
        )
        .withColumn(
            "turnover",
            when(col("average_stock") > 0, col("sold") / col("average_stock")),
        )
    )

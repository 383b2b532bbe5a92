"""Backtest the stockout estimates of historical alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from tallyhouse.functions.numbers import sum_if
from tallyhouse.functions.times import AS_OF, start_of_day
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.alerts.low_stock import (
    filter_active_products,
    with_daily_sales_rate,
    with_days_until_stockout,
)
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    created_before,
    deduplicate_movements,
    is_movement_type,
)
from tallyhouse.sources.tables import Source, open_tables


def _aggregate_daily_changes(ledger: DataFrame) -> DataFrame:
    """Sum ``change`` per position and ``day`` with movements; ``sales`` is null if nothing sold."""
    day = unix_date(to_date("created_at")).alias("day")
    return (
        deduplicate_movements(
            ledger, *POSITION_KEY, day, is_movement_type("sale").alias("is_sale")
        )
        .groupBy(*POSITION_KEY, "day")
        .agg(
            F.sum(signed_quantity()).alias("change"),
            sum_if(col("is_sale"), signed_quantity()).alias("sales"),
        )
    )


def backtest_stockout_estimates(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compare each historical alert's stockout estimate with the actual outcome.

    Returns one row per position and day on which an alert opened, based on the ledger balance. The
    ``outcome`` is 'ran_out' or 'restocked', whichever came first, or 'pending' if neither occurred
    before ``as_of``. A positive ``error_days`` means that the stock lasted longer than estimated.

    An alert can only open or reach an outcome on a day with a movement, so the windows process at
    most one row per position and day, regardless of the number of movements.
    """
    tables = open_tables(spark, source)
    thresholds = filter_active_products(tables.products).select(
        col("id").alias("product_id"), col("low_stock_threshold").alias("threshold")
    )
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    day = col("day")
    balance = col("current_stock")
    threshold = col("threshold")
    position_window = Window.partitionBy(*POSITION_KEY).orderBy(day)

    def sum_units_sold(start_offset: int, end_offset: int) -> Column:
        return F.abs(
            F.sum("sales").over(position_window.rangeBetween(start_offset, end_offset))
        )

    def is_alerting(stock: Column, sales_column: str) -> Column:
        return (stock < threshold) & col(sales_column).isNotNull()

    outcome = when(balance <= 0, "ran_out").when(balance >= threshold, "restocked")
    outcome_event = when(outcome.isNotNull(), struct(day, outcome.alias("outcome")))
    opened_alerts = (
        _aggregate_daily_changes(
            tables.ledger.where(created_before(start_of_day(as_of)))
        )
        .transform(lookup, thresholds, "product_id")
        .withColumns(
            {
                "current_stock": F.sum("change").over(position_window),
                "total_sold": sum_units_sold(1 - days, 0),
                "sold_before": sum_units_sold(-days, -1),
            }
        )
        .withColumn(
            "end",
            F.min(outcome_event).over(
                Window.partitionBy(*POSITION_KEY).orderBy(day.desc())
            ),
        )
        .where(
            is_alerting(balance, "total_sold")
            & ~is_alerting(balance - col("change"), "sold_before")
        )
        .join(warehouses, "warehouse_id")
    )
    actual_days = col("end.day") - day
    estimated_days = col("days_until_stockout")
    return with_days_until_stockout(with_daily_sales_rate(opened_alerts, days)).select(
        *POSITION_KEY,
        date_from_unix_date(day).alias("opened_on"),
        "company_id",
        balance.alias("balance"),
        estimated_days.alias("estimated_days"),
        coalesce("end.outcome", lit("pending")).alias("outcome"),
        actual_days.alias("actual_days"),
        when(col("end.outcome") == "ran_out", actual_days - estimated_days).alias(
            "error_days"
        ),
    )

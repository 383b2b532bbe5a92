"""Low-stock alerts with per-warehouse thresholds that override the product-level threshold."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.alerts.arguments import DAYS_ARG
from tallyhouse.plans.alerts.low_stock import (
    ALERT_COLUMNS,
    attach_supplier,
    filter_below_threshold,
    rank_by_urgency,
    recent_sales,
    get_monitored_positions,
    with_daily_sales_rate,
    with_days_until_stockout,
    with_recent_sales,
)
from tallyhouse.plans.movements import LOOKBACK_DAYS, POSITION_KEY, sales_in_lookback
from tallyhouse.plans.purchasing.thresholds import recommend_thresholds
from tallyhouse.sources.store import replace
from tallyhouse.sources.tables import Source, open_for_update

POSITION_THRESHOLDS = "position_thresholds"


def _get_valid_thresholds(thresholds: DataFrame) -> DataFrame:
    """Return the maximum positive ``threshold`` for each position."""
    recommended_col = "recommended_threshold"
    threshold_col = (
        recommended_col if recommended_col in thresholds.columns else "threshold"
    )
    max_threshold = F.max(threshold_col).cast("bigint").alias("threshold")
    return (
        thresholds.where(col(threshold_col) > 0)
        .groupBy(*POSITION_KEY)
        .agg(max_threshold)
    )


def warehouse_threshold_alerts(
    spark: SparkSession,
    source: Source,
    *,
    thresholds: str | DataFrame | None = None,
    target: str | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each tenant's ranked alerts using per-warehouse thresholds.

    ``thresholds`` is a DataFrame or Parquet path with ``product_id``, ``warehouse_id`` and
    ``threshold``, or the output of ``recommend_thresholds`` (the default). The thresholds are
    written to the ``target`` store as ``position_thresholds``. Positions without a positive
    threshold fall back to the product's. ``newly_alerting`` flags rows that ``low_stock_alerts``
    does not return.
    """
    tables, store = open_for_update(spark, source, target)
    if thresholds is None:
        thresholds = recommend_thresholds(spark, tables, as_of=as_of)
    elif isinstance(thresholds, str):
        thresholds = spark.read.parquet(thresholds)
    store.commit({POSITION_THRESHOLDS: replace(_get_valid_thresholds(thresholds))})

    position_threshold = col("threshold")
    product_threshold = col("product_threshold")
    threshold_columns = {
        "threshold": coalesce(position_threshold, product_threshold),
        "threshold_source": when(position_threshold.isNull(), "product").otherwise(
            "position"
        ),
        "product_threshold": product_threshold,
        "newly_alerting": ~(col("current_stock") < product_threshold).eqNullSafe(True),
    }
    positions = get_monitored_positions(tables).withColumnRenamed(
        "threshold", "product_threshold"
    )
    positions = lookup(positions, store.read(POSITION_THRESHOLDS), POSITION_KEY, "left")
    days = DAYS_ARG.value(days)
    sales = recent_sales(sales_in_lookback(tables.ledger, as_of, days))
    low_stock_with_sales = with_recent_sales(
        filter_below_threshold(positions.withColumns(threshold_columns)), sales
    )
    alerts = attach_supplier(
        with_days_until_stockout(with_daily_sales_rate(low_stock_with_sales, days)),
        tables,
    )
    index = ALERT_COLUMNS.index("threshold")
    return rank_by_urgency(alerts).select(
        *ALERT_COLUMNS[:index], *threshold_columns, *ALERT_COLUMNS[index + 1 :]
    )

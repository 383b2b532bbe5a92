"""Estimate actual supplier lead times from delivery history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expm1, lit, log1p

from tallyhouse.functions.numbers import clip_at_zero, coalesce_zero
from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.plans.purchasing.orders import delivery_days
from tallyhouse.schema import DEFAULT_LEAD_DAYS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

# By default, backtest on orders from the last few weeks, most of which have been received.
BACKTEST_START = datetime(2025, 5, 15)

# Prior weight of a supplier's stated lead time, as an equivalent number of deliveries.
STATED_LEAD_TIME_WEIGHT = 0.5


def predict_delivery_days(
    spark: SparkSession, source: Source, *, start: datetime = BACKTEST_START
) -> DataFrame:
    """Predict delivery times for orders placed on or after ``start``, using earlier deliveries.

    The prior is the supplier's stated lead time, corrected for the mean bias across suppliers. The
    estimate converges to the supplier's observed mean as deliveries accumulate. Averaging in log
    space limits the effect of outliers such as a lost shipment. ``actual_days`` is populated for
    received orders.
    """
    tables = open_tables(spark, source)
    orders = tables.purchase_orders.withColumn("actual_days", delivery_days())
    delivery_stats = (
        orders.where(
            col("actual_days").isNotNull()
            & (col("received_date") < timestamp_ntz_literal(start))
        )
        .groupBy("supplier_id")
        .agg(
            count("*").alias("deliveries"), avg(log1p("actual_days")).alias("log_days")
        )
    )
    stated_lead_times = tables.suppliers.select(
        col("id").alias("supplier_id"), "lead_time_days"
    )
    suppliers = materialize(
        stated_lead_times.join(delivery_stats, "supplier_id", "full")
    )

    stated_days = coalesce("lead_time_days", lit(DEFAULT_LEAD_DAYS))
    log_stated = log1p(clip_at_zero(stated_days))
    mean_bias = suppliers.agg(coalesce_zero(avg(col("log_days") - log_stated))).first()[
        0
    ]
    deliveries = coalesce_zero("deliveries")
    log_estimate = (
        deliveries * coalesce_zero("log_days")
        + STATED_LEAD_TIME_WEIGHT * (log_stated + mean_bias)
    ) / (deliveries + STATED_LEAD_TIME_WEIGHT)
    placed_since_start = col("status").isin("submitted", "received") & (
        col("order_date") >= timestamp_ntz_literal(start)
    )
    return (
        orders.where(placed_since_start)
        .join(suppliers, "supplier_id", "left")
        .select(
            col("id").alias("po_id"),
            stated_days.alias("stated_days"),
            F.round(clip_at_zero(expm1(log_estimate)), 3).alias("predicted_days"),
            "actual_days",
        )
    )

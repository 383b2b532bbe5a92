"""Check low-stock thresholds against lead-time demand and recommend new ones."""

from datetime import datetime
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    unix_date,
)

from tallyhouse.functions.numbers import clip_at_zero
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.movements import (
    POSITION_KEY,
    QUARTER_DAYS,
    daily_sales,
    created_before,
    recent_daily_sales,
)
from tallyhouse.plans.purchasing.sourcing import supplier_candidates
from tallyhouse.schema import DEFAULT_LEAD_DAYS
from tallyhouse.sources.tables import Source, Tables, open_tables


def _shortest_lead_times(tables: Tables) -> DataFrame:
    """Return each product's ``threshold`` and the ``lead_days`` of its fastest active supplier."""
    default_lead_days = lit(DEFAULT_LEAD_DAYS)
    min_lead_times = (
        supplier_candidates(tables.product_suppliers, tables.suppliers)
        .groupBy("product_id")
        .agg(
            F.min(
                coalesce("link_lead_days", "supplier_lead_days", default_lead_days)
            ).alias("fastest")
        )
    )
    return (
        tables.products.withColumnRenamed("id", "product_id")
        .join(min_lead_times, "product_id", "left")
        .select(
            "product_id",
            greatest(coalesce("fastest", default_lead_days), lit(1)).alias("lead_days"),
            col("low_stock_threshold").alias("threshold"),
        )
    )


def threshold_adequacy(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each position's threshold with its historical peak lead-time demand.

    Window frame bounds cannot vary by row. Instead, each day's demand is added to a running total
    on that day and subtracted one lead time later, which takes two rows per day with sales.
    """
    tables = open_tables(spark, source)
    daily = daily_sales(tables.ledger.where(created_before(as_of)), POSITION_KEY)
    day = unix_date("sale_date").cast("bigint")
    demand = clip_at_zero(col("net_units"))
    demand_deltas = array(
        struct(day.alias("day"), demand.alias("step")),
        struct((day + col("lead_days")).alias("day"), (-demand).alias("step")),
    )
    lead_time_demand = F.sum("step").over(
        Window.partitionBy(*POSITION_KEY).orderBy("day")
    )
    return (
        lookup(daily, _shortest_lead_times(tables), "product_id")
        .select("*", inline(demand_deltas))
        .withColumn("demand", lead_time_demand)
        .where(col("day") == day)
        .groupBy(*POSITION_KEY, "lead_days", "threshold")
        .agg(
            F.max("demand").alias("peak_demand"),
            max_by("sale_date", struct("demand", -day)).alias("peak_end"),
        )
        .select(
            *POSITION_KEY,
            "lead_days",
            "peak_demand",
            "peak_end",
            "threshold",
            (col("threshold") >= col("peak_demand")).alias("adequate"),
        )
    )


def recommend_thresholds(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = QUARTER_DAYS,
    service_level: float = 0.95,
) -> DataFrame:
    """Recommend a threshold (reorder point) per position: lead-time demand plus safety stock.

    Safety stock is sized to avoid a stockout during the lead time with probability
    ``service_level``, based on the standard deviation of daily demand over the last ``days`` days.
    A product has one threshold for all warehouses, so ``shortfall`` shows where it is too low.
    """
    tables = open_tables(spark, source)
    units = clip_at_zero(col("net_units")).cast("double")
    mean = F.sum(units) / days
    demand_stats = (
        recent_daily_sales(tables.ledger, as_of, days)
        .groupBy(*POSITION_KEY)
        .agg(
            mean.alias("daily_demand"),
            sqrt(clip_at_zero(F.sum(units * units) / days - mean * mean)).alias(
                "deviation"
            ),
        )
    )
    safety_stock = (
        NormalDist().inv_cdf(service_level) * col("deviation") * sqrt("lead_days")
    )
    # Round before ceil so that floating-point error does not add a unit to an integer result.
    recommended = ceil(
        F.round(col("daily_demand") * col("lead_days") + safety_stock, 6)
    )
    return lookup(demand_stats, _shortest_lead_times(tables), "product_id").select(
        *POSITION_KEY,
        "lead_days",
        "daily_demand",
        safety_stock.alias("safety_stock"),
        recommended.alias("recommended_threshold"),
        "threshold",
        clip_at_zero(recommended - col("threshold")).alias("shortfall"),
    )

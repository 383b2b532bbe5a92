"""Per-product demand models: trend, weekday seasonality and sales lost to stockouts."""

from datetime import datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tallyhouse.functions.numbers import (
    cast_amount,
    clip_at_zero,
    coalesce_zero,
    sum_if,
)
from tallyhouse.functions.times import (
    AS_OF,
    subtract_days,
    days_since,
    timestamp_ntz_literal,
    start_of_day,
    seconds_between,
)
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    signed_quantity,
    daily_sales,
    created_before,
    is_movement_type,
    chronological_ordering,
    with_running_balance,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

WEEKDAYS = range(7)
HORIZON_DAYS = 14
# By default, backtest on the days just before the reporting time, for which actuals are known.
BACKTEST_START = subtract_days(AS_OF, HORIZON_DAYS)

# Minimum history length assumed for new products.
MIN_WEEKS = 4
# Shrinkage priors: at this many sales, a product's own weekday pattern or trend gets 50% weight.
WEEKDAY_PRIOR_SALES = 20
TREND_PRIOR_SALES = 200


def _sales_by_weekday(value: Column) -> Column:
    """Sum ``value`` by the weekday of ``sale_date`` into a seven-element array, Monday first."""
    return array(
        *[coalesce_zero(sum_if(F.weekday("sale_date") == d, value)) for d in WEEKDAYS]
    )


def _aggregate_sales_history(
    ledger: DataFrame, start: datetime, horizon: int, decay: float
) -> DataFrame:
    """Aggregate each product's training statistics and, separately, its actuals for the horizon."""
    end = start + timedelta(days=horizon)
    day = days_since(start.date(), "sale_date")
    units = col("net_units")
    # Bucket into whole weeks (the latest is -1) so weekday seasonality is not mistaken for a trend.
    week = floor(day / 7)
    weight = when(week < 0, F.pow(decay, -1 - week))

    def apply_decay(value: Column) -> Column:
        # Decimal sums are order-independent, which keeps the forecast deterministic.
        return (weight * value).cast("decimal(28,9)")

    return (
        daily_sales(ledger.where(created_before(end)), ["product_id"])
        .groupBy("product_id")
        .agg(
            F.min(week).alias("first_week"),
            F.sum(apply_decay(units)).cast("double").alias("units"),
            F.sum(apply_decay(units * week)).cast("double").alias("units_by_week"),
            _sales_by_weekday(apply_decay(col("sale_rows")))
            .cast("array<double>")
            .alias("weekday_sales"),
            F.abs(coalesce_zero(sum_if(day.between(-LOOKBACK_DAYS, -1), units))).alias(
                "recent_units"
            ),
            map_from_entries(collect_list(when(day >= 0, struct(day, units)))).alias(
                "actual"
            ),
        )
        .where(col("first_week") < 0)
    )


def _forecast(
    day: Column, weekday: Column, overall_shares: list[float], decay: float
) -> Column:
    """Forecast daily units as a weighted linear trend of weekly sales times the weekday's share."""
    total_sales = sum(col("weekday_sales")[d] for d in WEEKDAYS)
    history_weeks = sequence(least("first_week", lit(-MIN_WEEKS)), lit(-1))

    def weighted_moment(power: int) -> Column:
        terms = transform(
            history_weeks, lambda week: F.pow(decay, -1 - week) * F.pow(week, power)
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    total_weight = weighted_moment(0)
    mean_week = weighted_moment(1) / total_weight
    slope = (col("units_by_week") - mean_week * col("units")) / (
        weighted_moment(2) - mean_week * weighted_moment(1)
    )
    shrunk_slope = slope * total_sales / (total_sales + TREND_PRIOR_SALES)
    weekly_units = col("units") / total_weight + shrunk_slope * (
        (day - 3) / 7 - mean_week
    )
    prior = WEEKDAY_PRIOR_SALES * lit(overall_shares)[weekday]
    return (
        clip_at_zero(weekly_units)
        * (col("weekday_sales")[weekday] + prior)
        / (total_sales + WEEKDAY_PRIOR_SALES)
    )


def forecast_demand(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = BACKTEST_START,
    horizon: int = HORIZON_DAYS,
    decay: float = 0.93,
) -> DataFrame:
    """Forecast each product's daily sales for ``horizon`` days from ``start``.

    A trend and weekday pattern are fitted per product on all its earlier sales, with weights that
    decay by a factor of ``decay`` per week of age. The fewer sales a product has, the more its
    estimates shrink towards zero trend and the overall weekday pattern.
    ``flat_units`` is the rate used by alerts; ``actual_units`` is the sales recorded so far.
    """
    if not 0 < decay <= 1:
        raise ValueError("decay must be above 0 and at most 1")
    ledger = open_tables(spark, source).ledger
    start = start_of_day(start)
    histories = materialize(_aggregate_sales_history(ledger, start, horizon, decay))
    weekday_totals = histories.agg(
        *[
            coalesce_zero(F.sum(col("weekday_sales")[d].cast("decimal(28,9)"))) + 1
            for d in WEEKDAYS
        ]
    ).first()
    overall_shares = [float(sales / sum(weekday_totals)) for sales in weekday_totals]
    day = col("day")
    forecast_date = date_add(lit(start.date()), day)
    return histories.withColumn(
        "day", explode(sequence(lit(0), lit(horizon - 1)))
    ).select(
        "product_id",
        forecast_date.alias("forecast_date"),
        _forecast(day, F.weekday(forecast_date), overall_shares, decay).alias(
            "forecast_units"
        ),
        (col("recent_units") / LOOKBACK_DAYS).alias("flat_units"),
        coalesce_zero(try_element_at("actual", day)).alias("actual_units"),
    )


def _fit_cluster_centers(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> list[list[float]]:
    """Return the centers of the best of several k-means runs, as one may hit a local minimum."""
    patterns = profiles.select("weekday_shares").distinct().take(num_clusters + 1)
    if len(patterns) <= num_clusters:
        return [pattern.weekday_shares for pattern in patterns]
    features = profiles.select(array_to_vector("weekday_shares").alias("features"))
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=50).fit(features)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _nearest_center_index(centers: list[list[float]]) -> Column:
    """Return the nearest center's index. Centers are sorted to keep indexes stable across runs."""
    distances = array(*[_distance_to(lit(center)) for center in sorted(centers)])
    distances = distances.cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distance_to(center: Column) -> Column:
    return sqrt(sum((col("weekday_shares")[d] - center[d]) ** 2 for d in WEEKDAYS))


def cluster_demand_patterns(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    clusters: int = 4,
    min_sales: int = 30,
    tries: int = 3,
) -> DataFrame:
    """Cluster products by weekday sales pattern so replenishment can be planned per cluster.

    ``weekday_shares`` starts on Monday; ``distance`` is its Euclidean distance from the cluster
    mean. Products with fewer than ``min_sales`` sales have no reliable pattern and are excluded.
    """
    ledger = open_tables(spark, source).ledger
    sale_count = col("sale_rows")
    profiles = materialize(
        daily_sales(ledger.where(created_before(as_of)), ["product_id"])
        .groupBy("product_id")
        .agg(
            F.sum(sale_count).alias("sale_rows"),
            _sales_by_weekday(sale_count).alias("weekday_shares"),
        )
        .where(sale_count >= min_sales)
        .withColumn(
            "weekday_shares",
            transform("weekday_shares", lambda count: count / sale_count),
        )
    )
    centers = _fit_cluster_centers(profiles, clusters, tries)
    clustered = profiles.withColumn("cluster_id", _nearest_center_index(centers))
    # One row per cluster, so small enough to broadcast.
    cluster_means = clustered.groupBy("cluster_id").agg(
        array(*[avg(col("weekday_shares")[d]) for d in WEEKDAYS]).alias("mean")
    )
    return clustered.join(broadcast(cluster_means), "cluster_id").select(
        *profiles.columns, "cluster_id", _distance_to(col("mean")).alias("distance")
    )


def estimate_lost_sales(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF, min_days: int = 7
) -> DataFrame:
    """Estimate the demand and revenue that each position lost while it was out of stock.

    Demand is assumed to continue at the position's in-stock ``daily_rate``, which is averaged over
    at least ``min_days`` so that a short spike does not inflate it. Units sold on backorder during
    a stockout do not count as lost. Returns one row per position with at least one stockout.
    """
    tables = open_tables(spark, source)
    movements = with_running_balance(
        tables.ledger.where(created_before(as_of)),
        chronological_ordering(tables.ledger),
        is_movement_type("sale").alias("is_sale"),
    )
    has_stock = col("balance") > 0
    had_stock = col("balance") - signed_quantity() > 0
    seconds_to_as_of = seconds_between(col("created_at"), timestamp_ntz_literal(as_of))
    # A restock adds the time until as_of and a stockout subtracts it, leaving the time in stock.
    seconds_in_stock = F.sum(
        (has_stock.cast("int") - had_stock.cast("int")) * seconds_to_as_of
    )
    seconds_since_first_stock = F.max(when(has_stock, seconds_to_as_of))
    # Sales before the first positive balance were filled from stock not recorded in the ledger.
    in_stock_sort_key = when(has_stock, struct("created_at", "id"))
    sold_from_unrecorded_stock = min_by(
        signed_quantity() - col("balance"), in_stock_sort_key
    )
    sold_without_stock = coalesce_zero(
        sum_if(col("is_sale") & ~had_stock, -signed_quantity())
    )
    seconds_per_day = timedelta(days=1).total_seconds()
    positions = movements.groupBy(*POSITION_KEY).agg(
        count_if(had_stock & ~has_stock).alias("stockouts"),
        (seconds_in_stock / seconds_per_day).alias("days_in_stock"),
        ((seconds_since_first_stock - seconds_in_stock) / seconds_per_day).alias(
            "days_out_of_stock"
        ),
        clip_at_zero(
            coalesce_zero(sum_if(col("is_sale") & had_stock, -signed_quantity()))
        ).alias("sold"),
        clip_at_zero(sold_without_stock - sold_from_unrecorded_stock).alias(
            "backordered_units"
        ),
    )
    daily_rate = try_divide("sold", greatest("days_in_stock", lit(min_days)))
    lost_units = clip_at_zero(
        daily_rate * col("days_out_of_stock") - col("backordered_units")
    )
    prices = tables.products.select(col("id").alias("product_id"), "price")
    return (
        positions.where(col("stockouts") > 0)
        .join(prices, "product_id", "left")
        .select(
            *POSITION_KEY,
            "stockouts",
            "days_in_stock",
            "days_out_of_stock",
            daily_rate.alias("daily_rate"),
            "backordered_units",
            lost_units.alias("lost_units"),
            cast_amount(lost_units * clip_at_zero(col("price"))).alias("lost_revenue"),
        )
    )

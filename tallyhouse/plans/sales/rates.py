"""Per-position sales rates and trends that improve on the flat rate used by alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, count, to_date, try_divide

from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.loads import DEFAULT_LOADS, split_into_loads
from tallyhouse.plans.movements import (
    LOOKBACK_DAYS,
    POSITION_KEY,
    QUARTER_DAYS,
    daily_sales,
    has_timestamp,
    is_movement_type,
    recent_daily_sales,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store, append, replace, replace_days
from tallyhouse.sources.tables import Source, open_tables

DAILY_SALES = "daily_sales"
MERGED_ROWS = "daily_sales_merged_rows"


def smoothed_sales_rate(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    moving_days: int = 7,
    decay: float = 0.7,
) -> DataFrame:
    """Estimate each position's daily sales using a moving average and exponential smoothing.

    Days without sales count as 0. ``moving_rate`` averages the last ``moving_days`` days, and
    ``peak_moving_rate`` is the maximum over all windows of that length. In ``smoothed_rate``, each
    day's weight is ``decay`` times that of the following day.
    """
    if not 1 <= moving_days <= days:
        raise ValueError("moving_days must lie between 1 and days")
    day, units = col("day"), col("net_units")
    window_sums = [
        coalesce_zero(sum_if(day.between(start, start + moving_days - 1), units))
        for start in range(days - moving_days + 1)
    ]
    weighted_sum = F.sum(units * F.pow(decay, days - 1 - day))
    return (
        recent_daily_sales(open_tables(spark, source).ledger, as_of, days)
        .groupBy(*POSITION_KEY)
        .agg(
            (F.abs(F.sum(units)) / days).alias("flat_rate"),
            (window_sums[-1] / moving_days).alias("moving_rate"),
            (array_max(array(*window_sums)) / moving_days).alias("peak_moving_rate"),
            (weighted_sum / sum(decay**age for age in range(days))).alias(
                "smoothed_rate"
            ),
        )
    )


def fit_sales_trends(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Fit a least-squares line to each position's daily sales, to detect rising demand early.

    ``rate_now`` is the fitted value on the ``as_of`` date. Days without sales count as 0 and add
    nothing to the sums, so no rows are generated for them. The sums are exact, so ``r_squared`` is
    null if and only if a position's daily sales are constant.
    """
    if days < 2:
        raise ValueError("a trend needs at least 2 days")

    def to_decimal(value: Column) -> Column:
        return value.cast("decimal(38,0)")

    units = to_decimal(col("net_units"))
    # Center the day index and double it to keep the arithmetic in integers.
    centered_day = 2 * col("day") - (days - 1)
    ss_xy = F.sum(centered_day * units).cast("double") / 2
    ss_xx = days * (days**2 - 1) / 12
    ss_yy = (days * F.sum(units * units) - F.sum(units) * F.sum(units)).cast(
        "double"
    ) / days
    slope = ss_xy / ss_xx
    return (
        recent_daily_sales(open_tables(spark, source).ledger, as_of, days)
        .groupBy(*POSITION_KEY)
        .agg(
            slope.alias("slope"),
            (F.sum("net_units") / days + slope * (days + 1) / 2).alias("rate_now"),
            try_divide(slope * ss_xy, ss_yy).alias("r_squared"),
        )
    )


def _union_stored_days(daily: DataFrame, store: Store) -> DataFrame:
    """Merge ``daily`` with the stored totals for the same days, reading only those days' files."""
    return (
        union_all([daily, store.read(DAILY_SALES, days_of=daily)])
        .groupBy(*POSITION_KEY, "sale_date")
        .agg(
            F.sum("sale_rows").alias("sale_rows"), F.sum("net_units").alias("net_units")
        )
    )


def _count_rows_per_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sale_date").agg(count("*").alias("ledger_rows"))


def _recompute_days_with_late_rows(sales: DataFrame, store: Store) -> None:
    """Recompute the days whose row count in ``sales`` (ids up to the watermark) has increased."""
    current_counts = materialize(_count_rows_per_day(sales))
    merged_counts = store.read(MERGED_ROWS).groupBy("sale_date").sum("ledger_rows")
    stale_days = materialize(current_counts.subtract(merged_counts))
    if stale_days.isEmpty():
        return
    daily = materialize(
        daily_sales(sales.join(stale_days, "sale_date", "left_semi"), POSITION_KEY)
    )
    # Do not rewrite days whose only new rows are duplicate movements.
    changed_rows = daily.subtract(
        store.read(DAILY_SALES, days_of=stale_days).select(daily.columns)
    )
    daily = lookup(
        daily, changed_rows.select("sale_date").distinct(), "sale_date", "left_semi"
    )
    store.commit(
        {
            DAILY_SALES: replace_days(daily, "sale_date"),
            MERGED_ROWS: replace(current_counts),
        }
    )


def refresh_daily_sales(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    loads: int = DEFAULT_LOADS,
) -> DataFrame:
    """Incrementally refresh the stored table of daily sales per position, and return it.

    Movements above the watermark (the highest id merged so far) are merged in up to ``loads``
    commits. Each rewrites only the affected days, including earlier days for late-arriving data.
    A movement can also commit after one with a higher id. The store tracks merged row counts per
    day to detect this, and the affected days are recomputed.
    """
    ledger = open_tables(spark, source).ledger
    store = Store(spark, target)
    sales = ledger.where(is_movement_type("sale") & has_timestamp())
    sales = sales.withColumn("sale_date", to_date("created_at"))
    watermark = store.progress.get("last_summed_id")
    if MERGED_ROWS in store:
        _recompute_days_with_late_rows(sales.where(col("id") <= watermark), store)
    for last_id, batch in split_into_loads(sales, "id", loads, after=watermark):
        daily = daily_sales(batch, POSITION_KEY)
        if DAILY_SALES in store:
            daily = _union_stored_days(materialize(daily), store)
        changes = {
            DAILY_SALES: replace_days(daily, "sale_date"),
            MERGED_ROWS: append(_count_rows_per_day(batch)),
        }
        store.commit(changes, last_summed_id=last_id)
    summary = (
        store.read(DAILY_SALES)
        if DAILY_SALES in store
        else daily_sales(ledger, POSITION_KEY)
    )
    return summary.select(*POSITION_KEY, "sale_date", "sale_rows", "net_units")

"""Metrics on late-arriving and duplicate ledger movements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    lit,
    sort_array,
)

from tallyhouse.functions.numbers import floor_div
from tallyhouse.functions.times import AS_OF, days_between
from tallyhouse.operators.ordered import GLOBAL_PARTITION_KEY, Ordering, row_number
from tallyhouse.plans.movements import created_before
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables


def ledger_arrival_delays(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    group_size: int = 31
) -> DataFrame:
    """Count late and duplicate movements per warehouse, which cause stale or inflated alerts.

    The ledger has no ingestion timestamp, but ids are assigned in arrival order. Movements are
    therefore split by id order into groups of ``group_size``, and each is compared with the median
    timestamp of the previous group, which is robust to a few misdated rows. A delay of two or more
    calendar days counts as late. Movements dated at or after ``as_of`` are excluded as misdated.
    """
    ledger = open_tables(spark, source).ledger.withColumn(GLOBAL_PARTITION_KEY, lit(0))
    movements = (
        ledger.where(created_before(as_of))
        .groupBy(GLOBAL_PARTITION_KEY, "id", "warehouse_id", "created_at")
        .agg((count("*") - 1).alias("repeats"))
    )
    numbered = Ordering.fit(ledger, [GLOBAL_PARTITION_KEY], ["id"]).scan(
        movements, number=row_number()
    )
    group_id = floor_div(col("number") - 1, group_size).alias("group")
    grouped = materialize(
        numbered.select(group_id, "warehouse_id", "created_at", "repeats")
    )
    sorted_timestamps = sort_array(collect_list("created_at"))
    previous_medians = grouped.groupBy(col("group") + 1).agg(
        get(sorted_timestamps, (group_size - 1) // 2)
    )
    delay_days = greatest(days_between("created_at", "clock"), lit(0))
    return (
        grouped.join(previous_medians.toDF("group", "clock"), "group", "left")
        .groupBy("warehouse_id")
        .agg(
            count("*").alias("movements"),
            F.sum("repeats").alias("repeated_rows"),
            count_if(delay_days > 1).alias("late_movements"),
            F.max(delay_days).alias("longest_delay_days"),
        )
    )

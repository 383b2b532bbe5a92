"""Selection of inventory rows for stocktakes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, xxhash64

from tallyhouse.functions.numbers import ceil_div
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import Ordering, row_number, running_sum
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    has_timestamp,
    once_each,
)
from tallyhouse.sources.tables import Source, open_tables


def stocktake_plan(
    spark: SparkSession, source: Source, *, per_warehouse: int = 20
) -> DataFrame:
    """Return each active warehouse's top inventory rows by units moved since their last count.

    Last counts are unioned with the movements of each position and scanned in reverse
    chronological order. The running sum at a count then covers exactly the movements after it, or
    all movements if the row was never counted.
    """
    tables = open_tables(spark, source)
    movements = tables.ledger.where(has_timestamp()).select(
        *POSITION_KEY,
        col("created_at").alias("at"),
        lit(False).alias("is_count"),
        "id",
        F.abs(signed_quantity()).alias("units"),
    )
    last_counts = tables.inventory.select(
        *POSITION_KEY,
        col("last_counted_at").alias("at"),
        lit(True).alias("is_count"),
        "id",
    )
    ordering = Ordering.fit(
        union_all([movements, last_counts]), POSITION_KEY, ["at", "is_count", "id"]
    )
    active_warehouses = tables.warehouses.where("is_active").select(
        col("id").alias("warehouse_id")
    )
    # Each task keeps only its local top N rows per warehouse before the shuffle.
    priority_window = Window.partitionBy("warehouse_id").orderBy(
        desc("moved_units"), "at", "id"
    )
    return (
        ordering.reversed()
        .scan(
            union_all([once_each(movements), last_counts]),
            moved_units=running_sum(col("units")),
        )
        .where("is_count")
        .withColumn("count_rank", F.row_number().over(priority_window))
        .where(col("count_rank") <= per_warehouse)
        .join(active_warehouses, "warehouse_id")
        .select(
            col("id").alias("inventory_id"),
            "warehouse_id",
            "count_rank",
            "product_id",
            col("at").alias("last_counted_at"),
            "moved_units",
        )
    )


def stocktake_sample(
    spark: SparkSession, source: Source, *, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` inventory rows per warehouse, rounded up, for an audit count.

    The rows with the lowest hash of seed and id are selected, so sampling is uniform and
    deterministic for a given seed. ``weight`` extrapolates results to the whole warehouse.
    """
    inventory = open_tables(spark, source).inventory
    sample_hash = xxhash64(lit(seed), "id")
    ranked = Ordering.fit(inventory, ["warehouse_id"], [sample_hash, "id"]).scan(
        inventory, draw=row_number()
    )
    row_counts = inventory.groupBy("warehouse_id").agg(
        count("*").alias("warehouse_rows")
    )
    sample_size = ceil_div(col("warehouse_rows"), one_in)
    return (
        lookup(ranked, row_counts, "warehouse_id")
        .where(col("draw") <= sample_size)
        .select(
            col("id").alias("inventory_id"),
            "warehouse_id",
            "product_id",
            "quantity",
            "warehouse_rows",
            (col("warehouse_rows") / sample_size).alias("weight"),
        )
    )

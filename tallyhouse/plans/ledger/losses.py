"""Inventory shrinkage from stock write-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.functions.numbers import cast_amount, coalesce_zero
from tallyhouse.functions.times import month_start
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
)
from tallyhouse.sources.tables import Source, open_tables


def shrinkage_by_operator(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stock write-offs by warehouse, month and user.

    A write-off is a negative adjustment. Those without a user are grouped under an empty string.
    ``warehouse_share`` is the user's fraction of all units the warehouse lost in that month.
    """
    tables = open_tables(spark, source)
    write_offs = deduplicate_movements(
        tables.ledger.where(
            is_movement_type("adjustment")
            & (col("quantity_change") < 0)
            & has_timestamp()
        ),
        *POSITION_KEY,
        month_start("created_at").alias("month_start"),
        coalesce("performed_by", lit("")).alias("performed_by"),
    )
    costs = tables.products.select(col("id").alias("product_id"), "cost_price")
    warehouse_month_key = ["warehouse_id", "month_start"]
    user_totals = (
        write_offs.join(costs, "product_id", "left")
        .groupBy(*warehouse_month_key, "performed_by")
        .agg(
            count("*").alias("write_offs"),
            F.sum(-signed_quantity()).alias("lost_units"),
            cast_amount(
                coalesce_zero(F.sum(-signed_quantity() * col("cost_price")))
            ).alias("lost_value"),
        )
    )
    warehouse_totals = write_offs.groupBy(*warehouse_month_key).agg(
        F.sum(-signed_quantity()).alias("all_lost")
    )
    return (
        lookup(user_totals, warehouse_totals, warehouse_month_key)
        .withColumn("warehouse_share", col("lost_units") / col("all_lost"))
        .drop("all_lost")
    )

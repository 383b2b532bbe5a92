"""Match related movements: transfer legs, returns and their sales, and duplicates from retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.numbers import sum_if
from tallyhouse.functions.times import days_between
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    Ordering,
    last_non_null,
    previous_non_null,
    running_sum,
)
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
)
from tallyhouse.sources.tables import Source, open_tables


def match_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Match the outbound and inbound legs of each transfer, and flag those that do not balance.

    Legs are grouped by exact match on ``product_id`` and ``reference_id``.
    """
    ledger = open_tables(spark, source).ledger
    legs = deduplicate_movements(
        ledger.where(
            is_movement_type("transfer_out", "transfer_in")
            & col("reference_id").isNotNull()
        ),
        "reference_id",
        "product_id",
        "transaction_type",
    )
    units_sent = col("units_out")
    units_received = col("units_in")
    return (
        legs.groupBy("reference_id", "product_id")
        .agg(
            sum_if(is_movement_type("transfer_out"), -signed_quantity()).alias(
                "units_out"
            ),
            sum_if(is_movement_type("transfer_in"), signed_quantity()).alias(
                "units_in"
            ),
            count("*").alias("legs"),
        )
        .withColumn(
            "state",
            when(units_sent.isNull(), "in_only")
            .when(units_received.isNull(), "out_only")
            .when(units_sent == units_received, "balanced")
            .otherwise("mismatch"),
        )
    )


def match_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the sales of its customer order, and flag unmatched or excess returns.

    ``returned_units`` is the running total of the order's returns in arrival order, so the return
    that first takes it above ``sold_units`` is the first to be marked 'excess'.
    """
    ledger = open_tables(spark, source).ledger
    order_key = [*POSITION_KEY, "reference_id"]
    has_order = col("reference_id").isNotNull()
    sales = (
        deduplicate_movements(
            ledger.where(is_movement_type("sale") & has_order), *order_key, "created_at"
        )
        .groupBy(*order_key)
        .agg(
            F.sum(-signed_quantity()).alias("sold_units"),
            F.min("created_at").alias("sold_at"),
        )
    )
    return_rows = ledger.where(is_movement_type("return"))
    returns = Ordering.fit(return_rows, order_key, ["id"]).scan(
        deduplicate_movements(return_rows, *order_key, "created_at"),
        so_far=running_sum(signed_quantity()),
    )
    returned_units = when(has_order, col("so_far")).otherwise(signed_quantity())
    return lookup(returns, sales, order_key, "left").select(
        col("id").alias("transaction_id"),
        "sold_units",
        returned_units.alias("returned_units"),
        days_between("sold_at", "created_at").alias("days_after_sale"),
        when(col("sold_units").isNull(), "no_sale")
        .when(returned_units > col("sold_units"), "excess")
        .otherwise("matched")
        .alias("state"),
    )


def double_booked_movements(
    spark: SparkSession, source: Source, *, seconds: int = 60
) -> DataFrame:
    """Find duplicate movements booked under a new id within ``seconds``, typically by retries.

    Retries can chain. ``original_id`` identifies the first booking in the chain, which is not
    itself reported as a duplicate.
    """
    ledger = open_tables(spark, source).ledger
    candidates = ledger.where(has_timestamp() & col("reference_id").isNotNull())
    match_key = [*POSITION_KEY, "transaction_type", "reference_id"]
    ordering = Ordering.fit(
        candidates, [*match_key, "quantity_change"], ["created_at", "id"]
    )
    bookings = ordering.scan(
        deduplicate_movements(candidates, *match_key, "created_at"),
        previous_id=previous_non_null(col("id")),
        previous_at=previous_non_null(col("created_at")),
    )
    within_retry_window = col("created_at") - col("previous_at") <= lit(
        timedelta(seconds=seconds)
    )
    is_retry = coalesce(within_retry_window, lit(False))
    return (
        ordering.scan(bookings, original_id=last_non_null(when(~is_retry, col("id"))))
        .where(is_retry)
        .withColumnRenamed("id", "transaction_id")
        .select("transaction_id", "previous_id", "original_id", "quantity_change")
    )

"""Audit the ledger, reconcile it with the inventory table, and post pending movements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from tallyhouse.functions.numbers import coalesce_zero, sum_if
from tallyhouse.functions.times import AS_OF, timestamp_ntz_literal
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.integrity.audits import find_rule_violations
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
)
from tallyhouse.schema import MOVEMENT_TYPES, TABLES
from tallyhouse.sources.feeds import downcast_to_int
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import replace
from tallyhouse.sources.tables import Source, open_for_update, open_tables

REJECTED_POSTINGS = "rejected_postings"


def audit_ledger_entries(
    spark: SparkSession, source: Source, *, as_of: datetime = AS_OF
) -> DataFrame:
    """List movements whose type, sign, timestamp or position violates the ledger's conventions.

    Nothing enforces these conventions, but alerts and balances rely on them.
    """
    tables = open_tables(spark, source)
    inventory_positions = tables.inventory.select(
        col("id").alias("inventory_id"), struct(*POSITION_KEY).alias("stock_position")
    )
    rules = {
        "unknown_type": ~is_movement_type(*MOVEMENT_TYPES),
        "unusual_sign": (
            is_movement_type("sale", "transfer_out") & (signed_quantity() > 0)
        )
        | (
            is_movement_type("purchase", "transfer_in", "return")
            & (signed_quantity() < 0)
        ),
        "zero_change": signed_quantity() == 0,
        "undated": ~has_timestamp(),
        "future": col("created_at") > timestamp_ntz_literal(as_of),
        "position_mismatch": col("stock_position") != struct(*POSITION_KEY),
    }
    violations = find_rule_violations(
        tables.ledger.join(inventory_positions, "inventory_id", "left"), rules
    )
    return violations.select(col("id").alias("transaction_id"), "rule").distinct()


def reconcile_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each inventory row with its position's ledger total, with subtotals by movement type.

    ``drift`` is the quantity that the ledger does not explain, such as unrecorded opening stock.
    """
    tables = open_tables(spark, source)
    aggregations = {
        **{
            f"{movement_type}_units": sum_if(
                is_movement_type(movement_type), signed_quantity()
            )
            for movement_type in MOVEMENT_TYPES
        },
        "other_units": sum_if(~is_movement_type(*MOVEMENT_TYPES), signed_quantity()),
        "ledger_total": F.sum(signed_quantity()),
    }
    ledger_totals = (
        deduplicate_movements(tables.ledger, *POSITION_KEY, "transaction_type")
        .groupBy(*POSITION_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return lookup(tables.inventory, ledger_totals, POSITION_KEY, "left").select(
        col("id").alias("inventory_id"),
        *POSITION_KEY,
        "quantity",
        *[coalesce_zero(name).alias(name) for name in aggregations],
        (col("quantity") - coalesce_zero("ledger_total")).alias("drift"),
    )


def _pending_movements(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate, per inventory row, the movements dated after its ``updated_at`` watermark."""
    watermarks = inventory.select(
        col("id").alias("inventory_id"), "updated_at", lit(True).alias("has_row")
    )
    pending = (
        ledger.where(has_timestamp())
        .join(watermarks, "inventory_id", "left")
        .where(col("has_row").isNull() | (col("created_at") > col("updated_at")))
    )
    return (
        deduplicate_movements(pending, "inventory_id", *POSITION_KEY, "created_at")
        .groupBy("inventory_id")
        .agg(
            count("*").alias("pending"),
            F.sum(signed_quantity()).alias("pending_change"),
            F.max("created_at").alias("pending_until"),
            *[max_by(name, "id").alias(f"booked_{name}") for name in POSITION_KEY],
        )
    )


def post_movements(inventory: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return all existing and new inventory rows after posting, each with the ``action`` taken."""
    pending = _pending_movements(inventory, ledger).withColumnRenamed(
        "inventory_id", "id"
    )
    new_quantity = coalesce_zero("quantity") + col("pending_change")
    is_accepted = new_quantity >= 0
    return inventory.join(pending, "id", "full").select(
        "id",
        *[coalesce(name, f"booked_{name}").alias(name) for name in POSITION_KEY],
        when(is_accepted, new_quantity).otherwise(col("quantity")).alias("quantity"),
        coalesce_zero("reserved_qty").alias("reserved_qty"),
        "last_counted_at",
        when(is_accepted, col("pending_until"))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        coalesce_zero("pending").alias("pending"),
        "pending_change",
        when(new_quantity.isNull(), "unchanged")
        .when(~is_accepted, "rejected")
        .when(col("quantity").isNull(), "inserted")
        .otherwise("updated")
        .alias("action"),
    )


def post_movements_to_stock(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Upsert the inventory table with the movements that have not been posted yet.

    A row that would go negative is left unchanged and listed in ``rejected_postings``. Once the
    ``target`` store contains the inventory, later runs post to that copy. Each row's ``updated_at``
    is a watermark that advances on posting, so no movement is posted twice. A late-arriving
    movement dated before the watermark is skipped and appears as drift in ``reconcile_stock``.
    """
    tables, store = open_for_update(spark, source, target)
    merged = materialize(post_movements(tables.inventory, tables.ledger))
    updated_inventory = merged.where(col("quantity").isNotNull()).select(
        TABLES["inventory"].columns
    )
    postings = merged.withColumnRenamed("id", "inventory_id")
    rejected = postings.where(col("action") == "rejected").select(
        "inventory_id", *POSITION_KEY, "quantity", "pending", "pending_change"
    )
    updated_inventory = downcast_to_int(updated_inventory, "quantity")
    store.commit(
        {"inventory": replace(updated_inventory), REJECTED_POSTINGS: replace(rejected)}
    )
    return postings.select(
        "inventory_id", *POSITION_KEY, "quantity", "updated_at", "pending", "action"
    )

"""Append-only corrections that reconcile the ledger with the inventory table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import assign_ids
from tallyhouse.plans.ledger.matching import double_booked_movements
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
)
from tallyhouse.schema import LEDGER
from tallyhouse.sources.feeds import apply_defaults, downcast_to_int
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import extend
from tallyhouse.sources.tables import Source, Tables, open_for_update, table_change

# The ``performed_by`` value of corrections. Their ``reference_id`` is ``<kind>-<source_id>``.
BOOKED_BY = "ledger-corrections"

_BOOKING_COLUMNS = [
    "inventory_id",
    *POSITION_KEY,
    "transaction_type",
    "quantity_change",
    "created_at",
]


def _build_reversals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build a reversing entry for each duplicate booking that has not been reversed yet."""
    is_correction = col("performed_by").eqNullSafe(BOOKED_BY)
    without_corrections = tables.narrowed(
        lambda name, df: df.where(~is_correction) if name == LEDGER else df
    )
    reversed_id = regexp_extract("reference_id", r"^reversal-(.+)", 1).try_cast(
        "bigint"
    )
    already_reversed = tables.ledger.where(is_correction).select(
        reversed_id.alias("id")
    )
    duplicate_ids = double_booked_movements(spark, without_corrections).select(
        col("transaction_id").alias("id")
    )
    pending_ids = materialize(duplicate_ids.join(already_reversed, "id", "left_anti"))
    return (
        tables.ledger.join(pending_ids, "id", "left_semi")
        .withColumn("quantity_change", -signed_quantity())
        .select(
            lit("reversal").alias("kind"),
            col("id").alias("source_id"),
            *_BOOKING_COLUMNS
        )
        .distinct()
    )


def _build_balancing_adjustments(tables: Tables, reversals: DataFrame) -> DataFrame:
    """Build adjustments for inventory rows that differ from the ledger as of their ``updated_at``."""
    inventory = tables.inventory.withColumnRenamed("id", "inventory_id")
    movements = deduplicate_movements(tables.ledger, "inventory_id", "created_at")
    posted_totals = (
        union_all(
            [
                movements,
                reversals.select("inventory_id", "quantity_change", "created_at"),
            ]
        )
        .join(inventory.select("inventory_id", "updated_at"), "inventory_id")
        .where(~(col("created_at") > col("updated_at")).eqNullSafe(True))
        .groupBy("inventory_id")
        .agg(F.sum(signed_quantity()).alias("posted"))
    )
    adjustment_columns = {
        "kind": lit("balancing"),
        "source_id": col("inventory_id"),
        "transaction_type": lit("adjustment"),
        "quantity_change": col("quantity") - coalesce_zero("posted"),
        "created_at": col("updated_at"),
    }
    adjustments = (
        inventory.join(posted_totals, "inventory_id", "left")
        .withColumns(adjustment_columns)
        .where(signed_quantity() != 0)
    )
    return adjustments.select("kind", "source_id", *_BOOKING_COLUMNS)


def book_ledger_corrections(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Reverse duplicate bookings, then adjust for unrecorded opening stock and count discrepancies.

    Corrections are appended to the ledger in the ``target`` store; existing rows are not modified.
    Afterwards each inventory quantity equals the sum of its movements that are not dated after its
    ``updated_at``, so the job is idempotent. Returns the corrections booked by this run, where
    ``source_id`` identifies the reversed movement or the balanced inventory row.
    """
    tables, store = open_for_update(spark, source, target)
    reversals = materialize(_build_reversals(spark, tables))
    corrections = materialize(
        union_all([reversals, _build_balancing_adjustments(tables, reversals)])
    )
    corrections_with_ids = assign_ids(
        corrections, ["kind", "source_id"], id=tables.highest_ids(LEDGER)[LEDGER]
    )
    movements = downcast_to_int(corrections_with_ids, "quantity_change").withColumns(
        {
            "reference_id": concat_ws("-", "kind", "source_id"),
            "performed_by": lit(BOOKED_BY),
        }
    )
    store.commit(
        {LEDGER: table_change(extend, LEDGER, apply_defaults(movements, LEDGER))}
    )
    return corrections_with_ids.select(
        "kind", "source_id", col("id").alias("transaction_id"), *_BOOKING_COLUMNS
    )

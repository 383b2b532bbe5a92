"""Shared helpers for filtering, deduplicating and aggregating the ledger.

The ledger has at-least-once delivery, so it can contain exact duplicates of a movement. Jobs filter
rows and prune columns before deduplicating, which keeps that shuffle small. The shuffle key
includes the id, so partitions stay balanced even when the data is skewed. The shuffle is skipped
for ledgers known to have unique ids, and for running balances, whose sort already makes duplicates
adjacent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    substr,
    to_date,
    when,
)

from tallyhouse.functions.times import (
    subtract_days,
    days_since,
    timestamp_ntz_literal,
    start_of_day,
)
from tallyhouse.operators.ordered import Ordering, running_sum
from tallyhouse.schema import MOVEMENT_DATE
from tallyhouse.sources.tables import has_unique_ids

# A position is one product in one warehouse.
POSITION_KEY = ["product_id", "warehouse_id"]

# Default lookback window for recent sales.
LOOKBACK_DAYS = 30
QUARTER_DAYS = 91


def is_movement_type(*types: str) -> Column:
    """Match transaction types exactly, as the service does: 'Sale' does not match 'sale'."""
    return col("transaction_type").isin(*types)


def has_timestamp() -> Column:
    return col("created_at").isNotNull()


def created_on_or_after(start: datetime) -> Column:
    return col("created_at") >= timestamp_ntz_literal(start)


def created_before(end: datetime) -> Column:
    return col("created_at") < timestamp_ntz_literal(end)


def signed_quantity() -> Column:
    """Cast ``quantity_change`` to bigint to avoid overflow when it is negated or multiplied."""
    return col("quantity_change").cast("bigint")


def units_in() -> Column:
    return greatest(signed_quantity(), lit(0))


def units_out() -> Column:
    return greatest(-signed_quantity(), lit(0))


def purchase_order_id() -> Column:
    """Parse the order id from a ``reference_id`` of exactly 'PO-<id>', unpadded; otherwise null."""
    order_id = substr("reference_id", lit(4)).try_cast("bigint")
    return when(col("reference_id") == concat(lit("PO-"), order_id), order_id)


def once_each(movements: DataFrame) -> DataFrame:
    return movements if has_unique_ids(movements) else movements.distinct()


def deduplicate_movements(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``id``, ``quantity_change`` and the given columns, then drop duplicate movements."""
    return once_each(ledger.select("id", "quantity_change", *columns))


def movements_since(ledger: DataFrame, start: datetime) -> DataFrame:
    """Return movements on or after ``start``, pruning partitions of a date-partitioned ledger."""
    if MOVEMENT_DATE in ledger.columns:
        ledger = ledger.where(
            col(MOVEMENT_DATE) >= to_date(timestamp_ntz_literal(start))
        )
    return ledger.where(created_on_or_after(start))


def sales_in_lookback(ledger: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return sales since ``days`` before ``as_of``. No upper bound, so future-dated sales count."""
    return movements_since(ledger, subtract_days(as_of, days)).where(
        is_movement_type("sale")
    )


def units_sold(sale_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``total_sold`` per key as the absolute net change, so a void offsets its sale."""
    sales = deduplicate_movements(sale_rows, *keys)
    return sales.groupBy(*keys).agg(F.abs(F.sum("quantity_change")).alias("total_sold"))


def daily_sales(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate timestamped sales to ``sale_rows`` and ``net_units`` per key and ``sale_date``."""
    sales = deduplicate_movements(
        ledger.where(is_movement_type("sale") & has_timestamp()),
        *keys,
        to_date("created_at").alias("sale_date"),
    )
    return sales.groupBy(*keys, "sale_date").agg(
        count("*").alias("sale_rows"), (-F.sum("quantity_change")).alias("net_units")
    )


def recent_daily_sales(ledger: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return daily sales per position for the ``days`` full days before ``as_of``, from day 0."""
    end = start_of_day(as_of)
    start = subtract_days(end, days)
    daily = daily_sales(
        movements_since(ledger, start).where(created_before(end)), POSITION_KEY
    )
    return daily.withColumn("day", days_since(start.date(), "sale_date"))


def chronological_ordering(ledger: DataFrame) -> Ordering:
    """Build an ordering of each position's timestamped movements by ``created_at``, then ``id``."""
    return Ordering.fit(ledger, POSITION_KEY, ["created_at", "id"])


def with_running_balance(
    ledger: DataFrame, ordering: Ordering, *columns: Column | str
) -> DataFrame:
    """Deduplicate movements and add the position's ``balance`` after each one, starting from 0."""
    movements = ledger.select(
        "id", "quantity_change", *POSITION_KEY, "created_at", *columns
    )
    if not has_unique_ids(movements):
        ordering = ordering.once_per("id")
    return ordering.scan(movements, balance=running_sum(signed_quantity()))

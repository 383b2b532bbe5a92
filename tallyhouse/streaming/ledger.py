"""Streaming ingestion of the movement feed, and the balances and sales totals derived from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_date, window

from tallyhouse.functions.numbers import cast_amount, coalesce_zero
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.loads import filter_new_rows
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
    units_in,
    units_out,
)
from tallyhouse.schema import LEDGER, MOVEMENT_DATE
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, Store, append, extend, upsert
from tallyhouse.sources.tables import (
    Source,
    has_unique_ids,
    open_for_update,
    open_tables,
    table_change,
    mark_ids_unique,
)
from tallyhouse.streaming.feed import StreamSource, StreamingJob

UNDATED_MOVEMENTS = "undated_movements"
STOCK_BALANCES = "stock_balances"
SALES_WINDOWS = "sales_windows"


def stream_ingest_ledger(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
) -> DataFrame:
    """Ingest the at-least-once movement feed into a deduplicated ledger.

    Movements are partitioned by event date, however late they arrive, and are never updated. Those
    without a timestamp go to ``undated_movements``. If ``target`` already has a ledger, as a stored
    table or the source's extract, only missing movements are added. Returns daily ledger totals.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    in_place = tables.folder == store.root
    # A replay copies the entire source ledger, whereas any other feed only extends it.
    write_mode = extend if feed.folder or in_place else append

    def read_existing_tables() -> list[DataFrame]:
        target_tables = (tables if in_place else open_tables(spark, {})).updated_by(
            store
        )
        return [
            target_tables[name]
            for name in (LEDGER, UNDATED_MOVEMENTS)
            if name in target_tables
        ]

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        if existing := read_existing_tables():
            batch = filter_new_rows(batch, union_all(existing))
        new_rows = materialize(batch.distinct())
        dated_rows = new_rows.where(has_timestamp())
        if LEDGER not in store or has_unique_ids(existing[0]):
            dated_rows = mark_ids_unique(dated_rows)
        return {
            LEDGER: table_change(write_mode, LEDGER, dated_rows),
            UNDATED_MOVEMENTS: append(new_rows.where(~has_timestamp())),
        }

    StreamingJob(
        "ingested", store, lambda df: df, compute_changes, drops_repeats=False
    ).run(tables, feed)
    day = to_date("created_at").alias(MOVEMENT_DATE)
    return (
        union_all(deduplicate_movements(df, day) for df in read_existing_tables())
        .groupBy(MOVEMENT_DATE)
        .agg(
            count("*").alias("movements"),
            F.sum(units_in()).alias("units_in"),
            F.sum(units_out()).alias("units_out"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def _merge_into_stored_totals(
    df: DataFrame,
    store: Store,
    table: str,
    key: list[str],
    aggregations: Sequence[Column],
) -> dict[str, TableChange]:
    """Merge a batch into an aggregate table, reading and upserting only the keys in the batch."""
    df = df.groupBy(*key).agg(*aggregations)
    if table in store:
        df = materialize(df)
        stored_totals = store.read(table, keys_of=df.select(*key))
        df = union_all([df, stored_totals]).groupBy(*key).agg(*aggregations)
    return {table: upsert(df, key)}


def stream_stock_balances(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
) -> DataFrame:
    """Maintain a table of each position's balance and latest movement.

    A late-arriving movement updates the balance but does not replace a newer one as the latest.
    """
    store = Store(spark, target)
    latest = F.max(struct("last_at", "last_id", "last_type"))
    aggregations = [
        F.sum("balance").alias("balance"),
        F.sum("movements").alias("movements"),
        *[latest[name].alias(name) for name in ("last_id", "last_type", "last_at")],
    ]

    def build_plan(movements: DataFrame) -> DataFrame:
        return movements.select(
            "id",
            *POSITION_KEY,
            signed_quantity().alias("balance"),
            col("transaction_type").alias("last_type"),
            col("created_at").alias("last_at"),
        )

    def compute_changes(movements: DataFrame) -> dict[str, TableChange]:
        deltas = movements.withColumns({"movements": lit(1), "last_id": col("id")})
        return _merge_into_stored_totals(
            deltas, store, STOCK_BALANCES, POSITION_KEY, aggregations
        )

    StreamingJob(STOCK_BALANCES, store, build_plan, compute_changes).run(
        open_tables(spark, source), feed
    )
    return store.read(STOCK_BALANCES)


def stream_sales_windows(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Maintain sales and revenue per warehouse over ``days``-day windows starting every midnight.

    Each batch is pre-aggregated by position and day before it is joined to prices and expanded into
    windows, so best-selling products do not cause skew. Only the changed windows are written.
    """
    tables, store = open_for_update(spark, source, target)
    prices = tables.products.select(col("id").alias("product_id"), "price")
    key = ["warehouse_id", "window_start"]
    aggregations = [
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("net_units").alias("net_units"),
        cast_amount(coalesce_zero(F.sum("revenue"))).alias("revenue"),
    ]

    def build_plan(movements: DataFrame) -> DataFrame:
        day = to_date("created_at").cast("timestamp_ntz").alias("day")
        sales = movements.where(is_movement_type("sale") & has_timestamp())
        return sales.select("id", *POSITION_KEY, "quantity_change", day)

    def compute_changes(sales: DataFrame) -> dict[str, TableChange]:
        deltas = (
            sales.groupBy(*POSITION_KEY, "day")
            .agg(
                count("*").alias("sale_rows"),
                F.sum(-signed_quantity()).alias("net_units"),
            )
            .join(prices, "product_id", "left")
            .withColumn("revenue", col("net_units") * col("price"))
            .withColumn("window_start", window("day", f"{days} days", "1 day")["start"])
        )
        return _merge_into_stored_totals(
            deltas, store, SALES_WINDOWS, key, aggregations
        )

    StreamingJob(SALES_WINDOWS, store, build_plan, compute_changes).run(tables, feed)
    return store.read(SALES_WINDOWS)

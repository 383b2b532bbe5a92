"""Inventory costing methods: last purchase price, FIFO and moving average."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lit, log1p, when

from tallyhouse.functions.numbers import (
    cast_amount,
    clip_at_zero,
    coalesce_zero,
    sum_if,
)
from tallyhouse.functions.times import month_start
from tallyhouse.operators.allocation import allocate_fifo
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import Ordering, last_non_null, running_sum
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
    once_each,
    purchase_order_id,
    chronological_ordering,
)
from tallyhouse.plans.purchasing.orders import order_lines
from tallyhouse.sources.tables import Source, Tables, open_tables


def _product_prices(tables: Tables) -> DataFrame:
    return tables.products.select(col("id").alias("product_id"), "price", "cost_price")


def _inbound_movements(tables: Tables) -> DataFrame:
    """Return timestamped inbound movements, with the order line's price, if any, as ``paid``."""
    inbound = deduplicate_movements(
        tables.ledger.where(has_timestamp() & (col("quantity_change") > 0)),
        *POSITION_KEY,
        "created_at",
        when(is_movement_type("purchase"), purchase_order_id()).alias("po_id"),
    )
    purchase_prices = tables.purchase_order_items.groupBy("po_id", "product_id").agg(
        F.min("unit_price").alias("paid")
    )
    return lookup(inbound, purchase_prices, ["po_id", "product_id"], "left").drop(
        "po_id"
    )


def margin_at_last_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly gross margin per product, costing each sale at the latest receipt price.

    Receipts and sales are ordered together per product and the receipt price is forward-filled.
    Sales before the first receipt fall back to the product's cost price.
    """
    tables = open_tables(spark, source)
    receipts = (
        order_lines(tables, "received")
        .select(
            "product_id",
            col("received_date").alias("at"),
            lit(False).alias("is_sale"),
            col("line_id").alias("id"),
            "unit_price",
        )
        .dropna()
    )
    sales = tables.ledger.where(is_movement_type("sale") & has_timestamp()).select(
        "product_id",
        col("created_at").alias("at"),
        lit(True).alias("is_sale"),
        "id",
        (-signed_quantity()).alias("units"),
    )
    ordering = Ordering.fit(
        union_all([receipts, sales]), ["product_id"], ["at", "is_sale", "id"]
    )
    units = col("units")
    last_cost = col("paid")
    fallback_cost = col("cost_price")
    monthly_sales = (
        ordering.scan(
            union_all([receipts, once_each(sales)]),
            paid=last_non_null(col("unit_price")),
        )
        .where("is_sale")
        .groupBy("product_id", month_start("at").alias("month_start"))
        .agg(
            F.sum(units).alias("net_units"),
            F.sum(units * last_cost).alias("paid_cost"),
            sum_if(last_cost.isNull(), units).alias("early_units"),
            count_if(last_cost.isNull()).alias("early_sales"),
        )
    )
    revenue = cast_amount(col("net_units") * col("price"))
    cost = cast_amount(
        coalesce_zero("paid_cost") + coalesce_zero(col("early_units") * fallback_cost)
    )
    uncosted_sales = when(fallback_cost.isNull(), col("early_sales")).otherwise(0)
    return monthly_sales.join(_product_prices(tables), "product_id").select(
        "product_id",
        "month_start",
        "net_units",
        revenue.alias("revenue"),
        cost.alias("cost"),
        uncosted_sales.alias("uncosted_sales"),
        cast_amount(when(uncosted_sales == 0, revenue - cost)).alias("margin"),
    )


def fifo_cost_of_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the FIFO cost of each sale from the inbound movements that supplied its units.

    All outbound movements consume stock. The n-th outbound unit is matched to the n-th inbound
    unit, even if that unit arrives later. Units without a priced order line fall back to the
    product's cost price.
    """
    tables = open_tables(spark, source)
    inbound = (
        _inbound_movements(tables)
        .join(_product_prices(tables), "product_id", "left")
        .withColumn("unit_cost", coalesce("paid", "cost_price"))
    )
    outbound = deduplicate_movements(
        tables.ledger.where(has_timestamp() & (col("quantity_change") < 0)),
        *POSITION_KEY,
        "created_at",
        when(is_movement_type("sale"), -signed_quantity()).alias("sold"),
    )
    movements = union_all([inbound, outbound]).withColumns(
        {"is_supply": signed_quantity() > 0, "units": F.abs(signed_quantity())}
    )
    units = col("units")
    unit_cost = col("supply.unit_cost")
    units_sold = F.max("demand.sold")
    return (
        allocate_fifo(
            movements,
            chronological_ordering(tables.ledger),
            carry=["id", "sold", "unit_cost"],
        )
        .where(col("demand.sold").isNotNull())
        .groupBy(col("demand.id").alias("transaction_id"))
        .agg(
            units_sold.alias("units"),
            cast_amount(coalesce_zero(F.sum(units * unit_cost))).alias("cost"),
            (units_sold - coalesce_zero(sum_if(unit_cost.isNotNull(), units))).alias(
                "uncosted_units"
            ),
            count_if(units > 0).alias("layers"),
        )
    )


def moving_average_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each position's moving average unit cost after all of its receipts.

    The average starts at the product's cost price, and each priced receipt is weighted by its
    share of the resulting stock. In closed form, the final average is the sum of each receipt's
    contribution times the decay factors of all later receipts. That cumulative product is
    computed as a running sum of logarithms, so the recurrence needs no iteration.
    """
    tables = open_tables(spark, source)
    non_inbound = deduplicate_movements(
        tables.ledger.where(has_timestamp() & (col("quantity_change") <= 0)),
        *POSITION_KEY,
        "created_at",
    )
    ordering = chronological_ordering(tables.ledger)
    movements = ordering.scan(
        union_all([_inbound_movements(tables), non_inbound]),
        balance=running_sum(signed_quantity()),
    )

    has_price = col("paid").isNotNull()
    prior_stock = clip_at_zero(col("balance") - signed_quantity())
    contributions = movements.withColumns(
        {
            "added": when(
                has_price,
                col("paid").cast("double")
                * signed_quantity()
                / (prior_stock + signed_quantity()),
            ),
            "log_kept": when(
                has_price & (prior_stock > 0), -log1p(signed_quantity() / prior_stock)
            ).otherwise(0.0),
            # A receipt into an empty position resets the average. Flag it, as log(0) is undefined.
            "reset": (has_price & (prior_stock == 0)).cast("int"),
        }
    )
    weighted = ordering.reversed().scan(
        contributions,
        log_kept_since=running_sum(col("log_kept")),
        resets_since=running_sum(col("reset")),
    )
    no_later_reset = col("resets_since") == col("reset")
    later_decay = exp(col("log_kept_since") - col("log_kept"))
    positions = weighted.groupBy(*POSITION_KEY).agg(
        F.sum(signed_quantity()).alias("balance"),
        coalesce_zero(sum_if(no_later_reset, col("added") * later_decay)).alias(
            "from_receipts"
        ),
        when(F.sum("reset") == 0, exp(F.sum("log_kept")))
        .otherwise(0.0)
        .alias("start_kept"),
        count("paid").alias("priced_receipts"),
    )
    initial_contribution = coalesce_zero("cost_price").cast("double") * col(
        "start_kept"
    )
    return positions.join(_product_prices(tables), "product_id", "left").select(
        *POSITION_KEY,
        "balance",
        (col("from_receipts") + initial_contribution).alias("average_cost"),
        "priced_receipts",
    )

"""Per-tenant sales summaries: ABC classes, distinct counts, value percentiles and top sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import cast_amount
from tallyhouse.functions.times import month_start
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import row_number, running_sum, scan
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
    units_sold,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, Tables, open_tables

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _with_company_id(df: DataFrame, tables: Tables) -> DataFrame:
    """Add the warehouse's ``company_id`` to each row, dropping rows with an unknown warehouse."""
    warehouses = tables.warehouses.select(col("id").alias("warehouse_id"), "company_id")
    return df.join(warehouses, "warehouse_id")


def abc_classification(
    spark: SparkSession, source: Source, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each tenant's products as A, B or C by cumulative share of sales revenue.

    A product is class A if higher-ranked products account for less than ``a_percent`` of revenue,
    and class B if less than ``b_percent``. A product without revenue is always class C.
    """
    tables = open_tables(spark, source)
    product_sales = units_sold(
        tables.ledger.where(is_movement_type("sale")), ["product_id"]
    )
    product_revenue = cast_amount(greatest(col("total_sold") * col("price"), lit(0)))
    products = (
        tables.products.withColumnRenamed("id", "product_id")
        .join(product_sales, "product_id", "left")
        .select("product_id", "company_id", product_revenue.alias("revenue"))
    )
    revenue = col("revenue")
    cumulative_revenue = col("so_far")
    total_revenue = col("total")
    ranked = scan(
        materialize(products),
        ["company_id"],
        [-revenue, "product_id"],
        revenue_rank=row_number(),
        so_far=running_sum(revenue),
    )
    totals = ranked.groupBy("company_id").agg(F.sum(revenue).alias("total"))
    scaled_preceding_revenue = (cumulative_revenue - revenue) * 100
    return lookup(ranked, totals, "company_id").select(
        "product_id",
        "company_id",
        "revenue",
        "revenue_rank",
        try_divide(
            cumulative_revenue.cast("double"), total_revenue.cast("double")
        ).alias("cumulative_share"),
        when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def approx_distinct_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tenant's distinct products sold and customer orders, by month and overall.

    HyperLogLog sketches ignore duplicates and are mergeable, so the ledger is scanned once, only
    sketches are shuffled, and the 'all' period is the union of the monthly sketches.
    """
    tables = open_tables(spark, source)
    # Hash first, because the sketch would skip empty strings.
    order_hash = when(col("reference_id").isNotNull(), xxhash64("reference_id"))
    monthly_sketches = (
        tables.ledger.where(is_movement_type("sale") & has_timestamp())
        .groupBy("warehouse_id", month_start("created_at").alias("month"))
        .agg(
            hll_sketch_agg("product_id", SKETCH_BITS).alias("products"),
            hll_sketch_agg(order_hash, SKETCH_BITS).alias("orders"),
            F.max("created_at").alias("last_sale_at"),
        )
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        _with_company_id(monthly_sketches, tables)
        .withColumn("period", periods)
        .groupBy("company_id", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("products")).alias("products_sold"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("customer_orders"),
            F.max("last_sale_at").alias("last_sale_at"),
        )
    )


def approx_sale_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale line value for each tenant.

    Voids and unpriced products are excluded. The count and the maximum are exact.
    """
    tables = open_tables(spark, source)
    sale_rows = tables.ledger.where(
        is_movement_type("sale") & (col("quantity_change") < 0)
    )
    prices = tables.products.where(col("price").isNotNull()).select(
        col("id").alias("product_id"), "price"
    )
    sales = _with_company_id(
        deduplicate_movements(sale_rows, *POSITION_KEY), tables
    ).join(prices, "product_id")
    sale_value = cast_amount(-signed_quantity() * col("price"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        sale_value, list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return sales.groupBy("company_id").agg(
        count("*").alias("sale_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(sale_value).alias("max_value"),
    )


def approx_top_sellers(
    spark: SparkSession, source: Source, *, percent: int = 2
) -> DataFrame:
    """Find the products that account for at least ``percent`` of a tenant's sale lines.

    The counts are exact: deduplicating movements costs more than counting them, so a sketch would
    save nothing.
    """
    tables = open_tables(spark, source)
    sales = deduplicate_movements(
        tables.ledger.where(is_movement_type("sale")), *POSITION_KEY
    )
    counts = materialize(
        _with_company_id(sales.groupBy(*POSITION_KEY).count(), tables)
        .groupBy("company_id", "product_id")
        .agg(F.sum("count").alias("estimated_sales"))
    )
    totals = counts.groupBy("company_id").agg(
        F.sum("estimated_sales").alias("company_sales")
    )
    return lookup(counts, totals, "company_id").where(
        col("estimated_sales") * 100 >= col("company_sales") * percent
    )

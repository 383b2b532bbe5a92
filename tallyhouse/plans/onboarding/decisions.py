"""Accept or reject a batch of create requests, with the same results as sequential processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.numbers import INT_MAX, coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.onboarding.parsing import parse_bodies
from tallyhouse.schema import TABLES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Tables

CREATED = 201
BAD_REQUEST = 400
NOT_FOUND = 404
CONFLICT = 409
SERVER_ERROR = 500

# The service's status codes and messages. Clients depend on the exact wording.
REPLIES = {
    "unusable": (BAD_REQUEST, "Request body must be valid JSON"),
    "missing": (BAD_REQUEST, "Missing required fields: %s"),
    "empty_name": (BAD_REQUEST, "Product name cannot be empty"),
    "empty_sku": (BAD_REQUEST, "SKU cannot be empty"),
    "unreadable_price": (BAD_REQUEST, "Price must be a valid number"),
    "low_price": (BAD_REQUEST, "Price must be a positive number"),
    "bad_warehouse": (BAD_REQUEST, "warehouse_id must be a positive integer"),
    "unreadable_quantity": (BAD_REQUEST, "initial_quantity must be a valid integer"),
    "negative_quantity": (BAD_REQUEST, "initial_quantity cannot be negative"),
    "unknown_warehouse": (NOT_FOUND, "Warehouse %s not found"),
    "taken": (CONFLICT, "A product with SKU '%s' already exists"),
    "too_large": (SERVER_ERROR, "Internal server error"),
    "created": (CREATED, "Product created successfully"),
}

# Unique key columns for each SKU scope.
SKU_SCOPES = {"global": ["sku"], "company": ["company_id", "sku"]}


def _build_reply(name: str, *format_columns: str) -> Column:
    status, message = REPLIES[name]
    text = format_string(message, *format_columns) if format_columns else lit(message)
    return struct(lit(status).alias("status"), text.alias("message"))


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Add a ``reply`` column with each request's first validation error, or null if it is valid."""
    quantity = col("initial_quantity")
    return parsed.withColumn(
        "reply",
        when(~col("usable"), _build_reply("unusable"))
        .when(col("missing").isNotNull(), _build_reply("missing", "missing"))
        .when(coalesce_zero(length("name")) == 0, _build_reply("empty_name"))
        .when(coalesce_zero(length("sku")) == 0, _build_reply("empty_sku"))
        .when(col("price_positive").isNull(), _build_reply("unreadable_price"))
        .when(~col("price_positive"), _build_reply("low_price"))
        .when(coalesce_zero("warehouse_id") <= 0, _build_reply("bad_warehouse"))
        .when(quantity.isNull(), _build_reply("unreadable_quantity"))
        .when(quantity < 0, _build_reply("negative_quantity")),
    )


def resolve_warehouses(requests: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the warehouse's ``company_id`` to valid requests, or a 404 reply if it does not exist."""
    warehouse_companies = warehouses.select(
        col("id").alias("warehouse_id"), "company_id"
    )
    company_id = col("company_id")
    reply = col("reply")
    not_found_reply = when(
        company_id.isNull(), _build_reply("unknown_warehouse", "warehouse_id")
    )
    return requests.join(warehouse_companies, "warehouse_id", "left").withColumns(
        {
            "company_id": when(reply.isNull(), company_id),
            "reply": coalesce(reply, not_found_reply),
        }
    )


def _fits_column_limits() -> Column:
    products = TABLES["products"]
    return (
        (length("name") <= products.field("name").max_length)
        & (length("sku") <= products.field("sku").max_length)
        & col("price").isNotNull()
        & (col("initial_quantity") <= INT_MAX)
    )


def existing_skus(products: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the lowest product id per SKU, exactly as stored, including inactive products."""
    return products.groupBy(*key_columns).agg(F.min("id").alias("holding_product"))


def first_request_per_sku(requests: DataFrame, key_columns: list[str]) -> DataFrame:
    """Return the earliest insertable request per SKU. Failed requests do not reserve a SKU."""
    insertable = requests.where(col("reply").isNull() & _fits_column_limits())
    return insertable.groupBy(*key_columns).agg(
        F.min("request_id").alias("winning_request")
    )


def flag_existing_skus(
    requests: DataFrame, products: DataFrame, sku_scope: str
) -> DataFrame:
    """Flag each pending request's SKU conflict: an existing product, or else an earlier request.

    Both are found by aggregation, so a hot key, such as a placeholder SKU shared by millions of
    requests, is reduced to one row before the shuffle. The catalog is filtered to requested SKUs.
    """
    key_columns = SKU_SCOPES[sku_scope]
    requested_skus = (
        requests.where(col("reply").isNull()).select(*key_columns).distinct()
    )
    products = lookup(
        products.select("id", *key_columns), requested_skus, key_columns, "left_semi"
    )
    sku_owners = existing_skus(products, key_columns).join(
        first_request_per_sku(requests, key_columns), key_columns, "full"
    )
    existing_product_id = col("holding_product")
    first_request_id = col("winning_request")
    is_pending = col("reply").isNull()
    is_batch_duplicate = existing_product_id.isNull() & (
        first_request_id < col("request_id")
    )
    return lookup(requests, sku_owners, key_columns, "left").withColumns(
        {
            "conflict_product_id": when(is_pending, existing_product_id),
            "conflict_request_id": when(
                is_pending & is_batch_duplicate, first_request_id
            ),
        }
    )


def decide_requests(
    requests: DataFrame, tables: Tables, sku_scope: str = "global"
) -> DataFrame:
    """Return each request's cleansed values with its ``status``, ``message`` and any conflict."""
    if sku_scope not in SKU_SCOPES:
        raise ValueError(
            f"sku_scope must be one of {sorted(SKU_SCOPES)}, not {sku_scope!r}"
        )
    validated = validate_requests(parse_bodies(requests))
    resolved = materialize(resolve_warehouses(validated, tables.warehouses))
    has_conflict = coalesce("conflict_product_id", "conflict_request_id").isNotNull()
    reply = (
        when(col("reply").isNotNull(), col("reply"))
        .when(has_conflict, _build_reply("taken", "sku"))
        .when(_fits_column_limits(), _build_reply("created"))
        .otherwise(_build_reply("too_large"))
    )
    return (
        flag_existing_skus(resolved, tables.products, sku_scope)
        .withColumn("reply", reply)
        .select(
            "request_id",
            "reply.*",
            "company_id",
            "name",
            "sku",
            "price",
            "warehouse_id",
            "initial_quantity",
            "conflict_product_id",
            "conflict_request_id",
        )
    )

"""Dry runs that report onboarding results without persisting any changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.onboarding import decisions
from tallyhouse.plans.onboarding.parsing import (
    select_create_requests,
    parse_product_requests,
)
from tallyhouse.sources.tables import Source, open_tables

_CONFLICT_COLUMNS = ["company_id", "conflict_product_id", "conflict_request_id"]


def _load_and_decide_requests(
    spark: SparkSession, source: Source, sku_scope: str
) -> DataFrame:
    tables = open_tables(spark, source)
    return decisions.decide_requests(
        select_create_requests(tables.api_requests), tables, sku_scope
    )


def validate_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the payload of every create request and report its first validation error.

    Only the request log is read, so a feed can be validated before it is submitted.
    """
    return decisions.validate_requests(parse_product_requests(spark, source)).select(
        "request_id", col("reply").isNull().alias("valid"), "reply.message"
    )


def flag_existing_skus(spark: SparkSession, source: Source) -> DataFrame:
    """List create requests with a global SKU conflict, and the conflicting product or request."""
    conflicts = _load_and_decide_requests(spark, source, "global").where(
        col("status") == decisions.CONFLICT
    )
    return conflicts.select("request_id", "sku", *_CONFLICT_COLUMNS)


def create_products_company_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate create requests with per-tenant SKU uniqueness and report any conflicts.

    A conflicting request references the existing product or earlier request with the same SKU.
    """
    return _load_and_decide_requests(spark, source, "company").select(
        "request_id", "status", *_CONFLICT_COLUMNS
    )

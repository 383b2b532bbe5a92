"""Parse raw JSON create requests into a cleansed, typed product feed.

Each step converts a JSON token (see ``tallyhouse.functions.loose_json``) to a typed value.
Unparseable values become null, so malformed input never fails a run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, nullif, upper, when

from tallyhouse.functions import loose_json
from tallyhouse.functions.arrays import collect_matching_labels
from tallyhouse.functions.numbers import is_positive_number, parse_money
from tallyhouse.sources.tables import Source, open_tables

# The keys of a create request, in the order in which missing ones are reported.
REQUIRED_KEYS = ("name", "sku", "price", "warehouse_id")
OPTIONAL_KEYS = ("initial_quantity",)


def select_create_requests(request_log: DataFrame) -> DataFrame:
    """Return the distinct ``request_id`` and ``body`` of the POST requests."""
    return (
        request_log.where(col("http_method") == "POST")
        .select("request_id", "body")
        .distinct()
    )


def decode_bodies(requests: DataFrame) -> DataFrame:
    """Flag whether each body is ``usable`` and extract one JSON token per known key."""
    marked_body = col("marked")
    tokens = [
        loose_json.get_last_value(col("members"), key).alias(key)
        for key in (*REQUIRED_KEYS, *OPTIONAL_KEYS)
    ]
    return (
        requests.withColumn("marked", loose_json.mark_strings("body"))
        .withColumn("usable", loose_json.is_non_empty_container(marked_body))
        .withColumn(
            "members", when(col("usable"), loose_json.parse_object_entries(marked_body))
        )
        .select("request_id", "usable", *tokens)
    )


def flag_missing_fields(requests: DataFrame) -> DataFrame:
    """Add ``missing``, the comma-separated absent required keys. A JSON null counts as present."""
    missing_keys = collect_matching_labels(
        {key: col("usable") & col(key).isNull() for key in REQUIRED_KEYS}
    )
    return requests.withColumn(
        "missing", nullif(array_join(missing_keys, ", "), lit(""))
    )


def normalize_names(requests: DataFrame) -> DataFrame:
    return requests.withColumn("name", loose_json.as_text(col("name")))


def normalize_skus(requests: DataFrame) -> DataFrame:
    return requests.withColumn("sku", upper(loose_json.as_text(col("sku"))))


def coerce_prices(requests: DataFrame) -> DataFrame:
    """Parse the price. The sign is checked before rounding, so 0.004 is positive but gives 0.00."""
    price = col("price")
    return requests.withColumn("price", loose_json.as_number_text(price)).withColumns(
        {"price": parse_money(price), "price_positive": is_positive_number(price)}
    )


def coerce_integers(requests: DataFrame) -> DataFrame:
    """Parse the warehouse id and the initial quantity, which defaults to 0 if absent."""
    quantity = col("initial_quantity")
    return requests.withColumns(
        {
            "warehouse_id": loose_json.as_integer(col("warehouse_id")),
            "initial_quantity": when(col("usable") & quantity.isNull(), 0).otherwise(
                loose_json.as_integer(quantity)
            ),
        }
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse rows of ``request_id`` and ``body`` into the typed product feed."""
    return (
        decode_bodies(requests)
        .transform(flag_missing_fields)
        .transform(normalize_names)
        .transform(normalize_skus)
        .transform(coerce_prices)
        .transform(coerce_integers)
        .select(
            "request_id",
            "usable",
            "missing",
            "name",
            "sku",
            "price",
            "price_positive",
            "warehouse_id",
            "initial_quantity",
        )
    )


def parse_product_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every logged create request using the service's lenient type coercion.

    A body is ``usable`` if it is strict JSON and a non-empty object or array; otherwise all later
    columns are null. For duplicate keys, the last value is used.
    """
    return parse_bodies(select_create_requests(open_tables(spark, source).api_requests))

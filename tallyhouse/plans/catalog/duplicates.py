"""Duplicate detection for products and suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    size,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.functions.text import (
    clean_sku,
    distinct_words,
    normalize_email,
    normalize_phone,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup, tiled_join, union_all
from tallyhouse.operators.similarity import find_similar_sets
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

NAME_SIMILARITY = 0.8


def sku_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find existing SKUs, across all tenants, that would collide if normalized like new SKUs."""
    return (
        open_tables(spark, source)
        .products.withColumn("clean_sku", clean_sku("sku"))
        .groupBy("clean_sku")
        .agg(
            count("*").alias("product_count"),
            count_distinct("company_id").alias("company_count"),
            count_distinct("sku").alias("spellings"),
            (count_distinct("company_id") < count("*")).alias("within_company"),
            F.min("id").alias("first_product_id"),
        )
        .where((col("product_count") > 1) & (col("clean_sku") != ""))
    )


def _assign_duplicate_groups(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the lowest id in the record's connected component) and ``group_size``."""
    components = connected_components(edges).toDF("id", "group_id")
    non_root_counts = components.groupBy("group_id").count()
    return (
        records.join(components, "id", "left")
        .withColumn("group_id", coalesce("group_id", "id"))
        .transform(lookup, non_root_counts, "group_id", "left")
        .select(
            *records.columns,
            "group_id",
            (coalesce_zero("count") + 1).alias("group_size")
        )
    )


def duplicate_supplier_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group each tenant's suppliers that share an email or phone, directly or transitively.

    Each record is linked only to the lowest id with the same contact, which avoids a quadratic
    number of edges for widely shared contacts. An unmatched record forms its own group.
    """
    suppliers = open_tables(spark, source).suppliers
    match_keys = array_compact(
        array(normalize_email("contact_email"), normalize_phone("contact_phone"))
    )
    contacts = suppliers.select(
        col("id").alias("source"), "company_id", explode(match_keys).alias("contact")
    )
    min_ids = contacts.groupBy("company_id", "contact").agg(
        F.min("source").alias("target")
    )
    edges = lookup(contacts, min_ids, ["company_id", "contact"])
    return _assign_duplicate_groups(suppliers.select("id"), edges).withColumnRenamed(
        "id", "supplier_id"
    )


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    """Tokenize each product name into its distinct words, stored in ``elements``.

    A tenant's products with identical token sets share a ``name_id`` (their lowest id), and
    ``namesakes`` holds their count. Only one product per token set enters the similarity join.
    """
    name_key = ["company_id", "elements"]
    tokenized = products.select(
        "id", "company_id", distinct_words("name").alias("elements")
    )
    name_groups = (
        tokenized.groupBy(*name_key)
        .agg(F.min("id").alias("name_id"), count("*").alias("namesakes"))
        .where(size("elements") > 0)
    )
    return materialize(lookup(tokenized, name_groups, name_key))


def _find_similar_names(tokenized: DataFrame, similarity: float) -> DataFrame:
    return find_similar_sets(
        tokenized.where(col("id") == col("name_id")), ["company_id"], similarity
    )


def near_duplicate_products(
    spark: SparkSession, source: Source, *, similarity: float = NAME_SIMILARITY
) -> DataFrame:
    """Find all pairs of products within a tenant whose names meet the similarity threshold.

    Uses Jaccard similarity on name tokens, ignoring case, whitespace, word order and repeated
    words. The result is exhaustive, so a name used n times yields n(n-1)/2 rows. If that is too
    large, use ``duplicate_product_groups``, which returns one row per product.
    """
    tokenized = _tokenize_product_names(open_tables(spark, source).products)
    exact_matches = tokenized.where(
        (col("id") == col("name_id")) & (col("namesakes") > 1)
    ).select(
        col("id").alias("id_a"), col("id").alias("id_b"), lit(1.0).alias("similarity")
    )
    left_products = (
        union_all([_find_similar_names(tokenized, similarity), exact_matches])
        .join(tokenized.select(col("id").alias("id_b"), "namesakes"), "id_b")
        .join(
            tokenized.select(col("name_id").alias("id_a"), col("id").alias("first")),
            "id_a",
        )
    )
    right_products = tokenized.select(
        col("name_id").alias("id_b"),
        col("id").alias("second"),
        "company_id",
        "namesakes",
    )
    return (
        tiled_join(
            left_products,
            right_products,
            ["id_b"],
            right_rows="namesakes",
            spread_by=col("second"),
        )
        .where((col("id_a") != col("id_b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias("product_a"),
            greatest("first", "second").alias("product_b"),
            "company_id",
            "similarity",
        )
    )


def duplicate_product_groups(
    spark: SparkSession, source: Source, *, similarity: float = NAME_SIMILARITY
) -> DataFrame:
    """Group each tenant's products whose names are near-duplicates, directly or transitively.

    Returns one row per product that has a duplicate. ``group_id`` is the lowest id in the group
    and identifies the record to keep.
    """
    tokenized = _tokenize_product_names(open_tables(spark, source).products)
    edges = union_all(
        [
            tokenized.select("id", "name_id").toDF("source", "target"),
            _find_similar_names(tokenized, similarity)
            .select("id_a", "id_b")
            .toDF("source", "target"),
        ]
    )
    groups = _assign_duplicate_groups(tokenized.select("id", "company_id"), edges)
    return groups.where(col("group_size") > 1).withColumnRenamed("id", "product_id")

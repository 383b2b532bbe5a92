"""Train a word-based classifier on categorised products to suggest categories from product names.

Category names are tenant-defined, so both the vocabulary and the label set are unbounded. The model
is therefore a DataFrame applied with a join, so it does not have to fit in one machine's memory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
)

from tallyhouse.functions.text import distinct_words, normalize_label
from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.joins import fan_out_join, lookup, estimate_partition_count
from tallyhouse.schema import CATCH_ALL_CATEGORY
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, Tables, open_tables

# By default, products created in the current year are held out of training for evaluation.
TRAINING_CUTOFF = datetime(2025, 1, 1)

# Smoothing pseudo-count added to each word's total to down-weight rare words.
WORD_PRIOR = 2


def _labelled_products(tables: Tables, trained_before: datetime) -> DataFrame:
    labels = tables.product_categories.select(
        col("id").alias("category_id"),
        nullif(normalize_label("name"), lit(CATCH_ALL_CATEGORY)).alias("label"),
    )
    is_training = col("label").isNotNull() & (
        col("created_at") < timestamp_ntz_literal(trained_before)
    )
    return (
        tables.products.where(col("name").isNotNull())
        .join(labels, "category_id", "left")
        .select(
            col("id").alias("product_id"),
            "label",
            distinct_words("name").alias("words"),
            coalesce(is_training, lit(False)).alias("teaches"),
        )
    )


def _compute_word_label_weights(training: DataFrame) -> DataFrame:
    """Weight each (word, label) pair by the label's squared, smoothed share of the word's count."""
    occurrences = training.select("label", explode("words").alias("word"))
    counts = occurrences.groupBy("word", "label").count()
    totals = occurrences.groupBy("word").agg(count("*").alias("total"))
    share = col("count") / (col("total") + WORD_PRIOR)
    # Decimal sums are order-independent, so ties between labels break deterministically.
    vote = (share * share).cast("decimal(18,15)").alias("vote")
    return lookup(materialize(counts), totals, "word").select("word", "label", vote)


def _partition_votes_by_product(products: DataFrame, votes: DataFrame) -> DataFrame:
    """Join each product's words to their label votes and repartition by product.

    Each task keeps one sum per (product, label), so the partition count scales with the vote count.
    """
    words = products.select("product_id", explode("words").alias("word"))
    vote_count = (
        lookup(votes, words.groupBy("word").count(), "word")
        .agg(F.sum("count"))
        .first()[0]
    )
    num_partitions = estimate_partition_count(products.sparkSession, vote_count or 0)
    return (
        fan_out_join(words, votes, ["word"])
        .drop("word")
        .repartition(num_partitions, "product_id")
    )


def suggest_categories(
    spark: SparkSession, source: Source, *, trained_before: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a category from the name of each new, uncategorised or catch-all product.

    The model is trained on all tenants' categorised products created before ``trained_before``.
    ``confidence`` is the top label's share of the votes. Names with no known words fall back to
    the most common label, with confidence 0.
    """
    products = materialize(
        _labelled_products(open_tables(spark, source), trained_before)
    )
    training = products.where("teaches")
    to_classify = products.where(~col("teaches"))
    most_common = (
        training.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    suggestions = (
        _partition_votes_by_product(
            to_classify, materialize(_compute_word_label_weights(training))
        )
        .groupBy("product_id", "label")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id")
        .agg(
            min_by("label", struct(-col("votes"), "label")).alias("winner"),
            try_divide(F.max("votes"), F.sum("votes")).cast("double").alias("share"),
        )
    )
    return to_classify.join(suggestions, "product_id", "left").select(
        "product_id",
        col("label").alias("known_label"),
        coalesce("winner", lit(most_common and most_common.label)).alias(
            "suggested_label"
        ),
        coalesce("share", lit(0.0)).alias("confidence"),
    )

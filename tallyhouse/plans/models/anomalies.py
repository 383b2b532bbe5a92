"""Anomaly scoring of stock movements, to detect theft and data entry errors.

Each of three features gets a *surprise* score, roughly the negative log-likelihood of the movement
within its peer group, so the three can be summed. Peer statistics are leave-one-out; otherwise an
outlier would inflate the variance that it is measured against.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    log1p,
    when,
)

from tallyhouse.functions.numbers import cast_amount, clip_at_zero, coalesce_zero
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    deduplicate_movements,
)
from tallyhouse.schema import MOVEMENT_TYPES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

# Prior variance of a product's log movement sizes, and the weight of that prior as a number of
# pseudo-observations.
PRIOR_VARIANCE = 0.25
PRIOR_MOVEMENTS = 4

# The known movement types plus a catch-all, each split by the sign of the quantity.
_NUM_MOVEMENT_KINDS = 2 * (len(MOVEMENT_TYPES) + 1)
_HOURS_PER_SHIFT = 3


def _with_size_anomaly_score(movements: DataFrame, costs: DataFrame) -> DataFrame:
    """Score each movement's size against others of the same product and kind, using Student's t.

    The same join also adds the product's ``cost_price``.
    """
    log_size = log1p(F.abs(signed_quantity()))
    peer_count = col("peers")
    moments = movements.groupBy("product_id", "kind").agg(
        (count("*") - 1).alias("peers"),
        F.sum(log_size).alias("sizes"),
        F.sum(log_size * log_size).alias("squares"),
    )
    peer_mean = (col("sizes") - log_size) / peer_count
    sum_sq_deviations = clip_at_zero(
        col("squares") - log_size * log_size - peer_count * peer_mean * peer_mean
    )
    dispersion = (sum_sq_deviations + PRIOR_MOVEMENTS * PRIOR_VARIANCE) * (
        1 + 1 / peer_count
    )
    score = (
        (peer_count + PRIOR_MOVEMENTS)
        / 2
        * log1p((log_size - peer_mean) ** 2 / dispersion)
    )
    product_stats = moments.join(costs, "product_id", "left")
    return lookup(movements, product_stats, ["product_id", "kind"]).withColumn(
        "size_surprise", when(peer_count > 0, score).otherwise(0.0)
    )


def _with_rarity_score(
    rows: DataFrame,
    movements: DataFrame,
    group: str,
    feature: str,
    num_categories: int,
    name: str,
) -> DataFrame:
    """Score how rare each row's ``feature`` is in its ``group``, against a uniform distribution."""
    counts = movements.groupBy(group).agg(
        array(
            *[count_if(col(feature) == category) for category in range(num_categories)]
        ).alias("_counts"),
        count(feature).alias("_total"),
    )
    # The leave-one-out adjustment and Laplace (add-one) smoothing cancel in the numerator.
    probability = col("_counts")[col(feature)] / (col("_total") - 1 + num_categories)
    return (
        lookup(rows, counts, group, "left")
        .withColumn(
            name, coalesce_zero(clip_at_zero(-log(probability * num_categories)))
        )
        .drop("_counts", "_total")
    )


def detect_unusual_movements(
    spark: SparkSession, source: Source, *, min_score: float = 10.0
) -> DataFrame:
    """Score every movement by how unusual it is for its product, its warehouse and its user.

    The score is the sum of three components: the size for that product and kind of movement, the
    time of day for that warehouse, and the kind of movement for that user. Movements scoring at
    least ``min_score`` are flagged ``unusual``; use ``value_at_cost`` to prioritize them for review.
    """
    tables = open_tables(spark, source)
    type_index = array_position(lit(list(MOVEMENT_TYPES)), col("transaction_type"))
    movements = materialize(
        deduplicate_movements(
            tables.ledger,
            *POSITION_KEY,
            "transaction_type",
            "performed_by",
            (2 * type_index + (signed_quantity() < 0).cast("int"))
            .cast("int")
            .alias("kind"),
            (hour("created_at") / _HOURS_PER_SHIFT).cast("int").alias("shift"),
        )
    )
    costs = tables.products.select(col("id").alias("product_id"), "cost_price")
    num_shifts = 24 // _HOURS_PER_SHIFT
    scored = (
        _with_size_anomaly_score(movements, costs)
        .transform(
            _with_rarity_score,
            movements,
            "warehouse_id",
            "shift",
            num_shifts,
            "time_surprise",
        )
        .transform(
            _with_rarity_score,
            movements,
            "performed_by",
            "kind",
            _NUM_MOVEMENT_KINDS,
            "user_surprise",
        )
    )
    score_columns = ["size_surprise", "time_surprise", "user_surprise"]
    score = F.round(sum(col(name) for name in score_columns), 6)
    return scored.select(
        col("id").alias("transaction_id"),
        *POSITION_KEY,
        "transaction_type",
        "performed_by",
        "quantity_change",
        cast_amount(signed_quantity() * col("cost_price")).alias("value_at_cost"),
        *[F.round(name, 6).alias(name) for name in score_columns],
        score.alias("score"),
        (score >= min_score).alias("unusual"),
    )

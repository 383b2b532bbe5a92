"""FIFO allocation of supply units to demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from tallyhouse.operators.ordered import Ordering, last_non_null, running_sum


def allocate_fifo(df: DataFrame, ordering: Ordering, carry: Sequence[str]) -> DataFrame:
    """Match the n-th unit demanded to the n-th unit supplied within each key.

    ``df`` has a boolean ``is_supply`` and positive ``units``; ``ordering`` sorts both row types.
    Returns one row per matched supply and demand: the keys, the ``supply`` and ``demand`` structs
    with each side's ``carry`` columns, and the allocated ``units``. A demand with no matching
    supply is returned with ``units`` set to 0.

    Each row covers an interval of its side's cumulative units. A single sweep over the interval
    starts of both sides finds every overlap once. This avoids joining supply to demand, and the
    result has no more rows than the input.
    """
    is_supply = col("is_supply")
    units = col("units")
    cumulative_df = ordering.scan(
        df,
        supplied=running_sum(when(is_supply, units)),
        demanded=running_sum(when(~is_supply, units)),
    )
    end = when(is_supply, col("supplied")).otherwise(col("demanded"))
    intervals = cumulative_df.select(
        *ordering.keys,
        ordering.slice,
        "is_supply",
        (end - units).alias("start"),
        struct(end.alias("end"), *carry).alias("stretch"),
    )
    matched_df = ordering.by(["start", "is_supply"]).scan(
        intervals,
        supply=last_non_null(when(is_supply, col("stretch"))),
        demand=last_non_null(when(~is_supply, col("stretch"))),
    )
    overlap = least(coalesce("supply.end", lit(0)), "demand.end") - col("start")
    return matched_df.where(
        col("demand").isNotNull() & ((overlap > 0) | ~is_supply)
    ).select(
        *ordering.keys, "supply", "demand", greatest(overlap, lit(0)).alias("units")
    )

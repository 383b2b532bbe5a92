"""Helpers for splitting history into incremental loads that are applied and committed in order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, shiftright

from tallyhouse.functions.arrays import any_of

DEFAULT_LOADS = 3
_MAX_RANGES = 32


def split_into_loads(
    df: DataFrame, id_column: str, num_loads: int, after: int | None = None
) -> list[tuple[int, DataFrame]]:
    """Split rows with ids above ``after`` into at most ``num_loads`` id ranges of similar size.

    Returns each load's maximum id and its rows in id order, or an empty list if there are no rows.
    Every row belongs to exactly one load, and duplicates belong to the same load.
    """
    key = col(id_column)
    if after is not None:
        df = df.where(key > after)
    probabilities = [(index + 1) / num_loads for index in range(num_loads)]
    max_id, quantiles = df.agg(
        F.max(key), percentile_approx(key, probabilities, 1000)
    ).first()
    if max_id is None:
        return []
    upper_bounds = sorted({*(end for end in quantiles[:-1] if end < max_id), max_id})
    return [
        (end, df.where(key <= end if start is None else (key > start) & (key <= end)))
        for start, end in pairwise([None, *upper_bounds])
    ]


def build_id_range_filter(df: DataFrame, id_column: str) -> Column:
    """Build a predicate that covers all ids in ``df`` with a small number of tight ranges.

    Spark pushes the predicate down to the file scan and skips files whose min/max statistics fall
    outside the ranges.
    """
    key = col(id_column)
    for shift_bits in (8, 16, 24, 40, 60):
        bins = df.groupBy(shiftright(key.cast("bigint"), shift_bits))
        ranges = bins.agg(F.min(key), F.max(key)).limit(_MAX_RANGES + 1).toArrow()
        if len(ranges) <= _MAX_RANGES:
            break
    bounds = zip(ranges[1].to_pylist(), ranges[2].to_pylist())
    return any_of(
        [lit(False), *(key.between(min_id, max_id) for min_id, max_id in bounds)]
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``existing_df``.

    Ids increase in arrival order, so a load spans only a few narrow id ranges, even if it replays
    some old rows. Only those ranges are read from ``existing_df``.
    """
    existing_ids = existing_df.where(build_id_range_filter(df, id_column)).select(
        id_column
    )
    return df.join(existing_ids, id_column, "left_anti")


def collect_timestamp_literal(df: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate and return it as a literal for predicate pushdown."""
    return lit(df.agg(aggregate.cast("string")).first()[0]).cast("timestamp_ntz")

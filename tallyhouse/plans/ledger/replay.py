"""Replay the ledger under the constraint that stock never goes negative.

Whether a movement is rejected depends on every earlier rejection, so a window function cannot
express this. Movements are sorted by Spark and streamed through a Python loop in constant memory.

A hot key (a position with very many movements) is split into slices that are replayed
speculatively in parallel, each from an estimated opening balance. Each replay also yields the
range of opening balances for which it would reject the same movements. Propagating balances across
the slices then shows which estimates were close enough, and only the other slices are rerun. Every
iteration finalizes at least one more slice per position, and usually nearly all of them, because
the balance stops depending on the opening balance once the position runs out of stock.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.arrays import nulls_last_sort_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import Ordering
from tallyhouse.plans.movements import POSITION_KEY, deduplicate_movements
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables

# Sentinel slice number for a position that is not split into slices.
_UNSLICED = -1
_SLICE_KEY = [*POSITION_KEY, "slice"]
_OUTCOME_COLUMNS = [
    *_SLICE_KEY,
    "opening",
    "closing",
    "applied_rows",
    "refused_rows",
    "refused_units",
    "first_refused_id",
    # Largest decrease in the opening balance that causes no additional rejection.
    "room_below",
    # Smallest increase in the opening balance that lets a rejected movement be applied.
    "room_above",
    # Minimum opening balance at which no movement is rejected.
    "ample_opening",
]


def _replay_slices(movements: DataFrame, ordering: Ordering) -> DataFrame:
    """Replay each slice, starting from the balance in its ``opening`` column."""
    column_names = _OUTCOME_COLUMNS

    # Nested so that it is pickled by value and executors do not need this package installed.
    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def replay_slice(key: tuple, rows: Iterator[tuple]) -> tuple:
            balance = min_balance = key[-1]
            applied_rows = rejected_rows = rejected_units = cumulative_change = (
                required_opening
            ) = 0
            first_rejected_id = min_shortfall = None
            for *_, movement_id, change in rows:
                cumulative_change += change
                required_opening = max(required_opening, -cumulative_change)
                if balance + change >= 0:
                    balance += change
                    applied_rows += 1
                    min_balance = min(min_balance, balance)
                    continue
                shortfall = -change - balance
                if not rejected_rows:
                    first_rejected_id = movement_id
                    min_shortfall = shortfall
                rejected_rows += 1
                rejected_units -= change
                min_shortfall = min(min_shortfall, shortfall)
            stats = applied_rows, rejected_rows, rejected_units, first_rejected_id
            return *key, balance, *stats, min_balance, min_shortfall, required_opening

        rows = (
            row
            for b in batches
            for row in zip(*(c.to_numpy().tolist() for c in b.columns))
        )
        outcomes = (
            replay_slice(*group) for group in groupby(rows, itemgetter(slice(-2)))
        )
        while chunk := list(islice(outcomes, 10_000)):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*chunk)], column_names
            )

    return (
        movements.repartition(*_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, *ordering.order)
        .select(*_SLICE_KEY, "opening", "id", "quantity_change")
        .mapInArrow(
            replay_partition, ", ".join(f"{name} bigint" for name in column_names)
        )
    )


def _has_same_rejections(outcome: Column, opening: Column) -> Column:
    """Check whether replaying a slice from ``opening`` would reject exactly the same movements."""
    opening_delta = opening - outcome["opening"]
    is_too_high = coalesce(opening_delta >= outcome["room_above"], lit(False))
    return (opening_delta >= -outcome["room_below"]) & ~is_too_high


def _estimate_closing_balance(outcome: Column, opening: Column) -> Column:
    """Estimate a slice's closing balance for a different ``opening``, exactly where possible."""
    applied_change = outcome["closing"] - outcome["opening"]
    total_change = applied_change - outcome["refused_units"]
    both_have_rejections = (opening < outcome["ample_opening"]) & (
        outcome["refused_rows"] > 0
    )
    return (
        when(_has_same_rejections(outcome, opening), opening + applied_change)
        .when(both_have_rejections, outcome["closing"])
        .otherwise(greatest(opening, outcome["ample_opening"]) + total_change)
    )


def _propagate_opening_balances(outcomes: DataFrame) -> DataFrame:
    """Pair each slice's ``outcome`` with the ``opening`` balance implied by the preceding slices.

    The number of slices per position is bounded, so they can be collected into one array.
    """
    openings = aggregate(
        "slices",
        array(lit(0).cast("bigint")),
        lambda acc, outcome: array_append(
            acc, _estimate_closing_balance(outcome, element_at(acc, -1))
        ),
    )
    return (
        outcomes.groupBy(*POSITION_KEY)
        .agg(sort_array(collect_list(struct(*_OUTCOME_COLUMNS))).alias("slices"))
        .select(
            inline(
                arrays_zip(col("slices").alias("outcome"), openings.alias("opening"))
            )
        )
        .where(col("outcome").isNotNull())
    )


def _replay_until_converged(
    outcomes: DataFrame, movements: DataFrame, ordering: Ordering
) -> DataFrame:
    """Replay hot-key slices until each is consistent with the previous slice's closing balance."""
    while True:
        propagated = materialize(_propagate_opening_balances(outcomes))
        is_consistent = _has_same_rejections(col("outcome"), col("opening"))
        inconsistent_slices = propagated.where(~is_consistent).select(
            *[f"outcome.{k}" for k in _SLICE_KEY], "opening"
        )
        if inconsistent_slices.isEmpty():
            return propagated.select("outcome.*")
        recomputed = _replay_slices(
            movements.join(inconsistent_slices, _SLICE_KEY), ordering
        )
        outcomes = union_all(
            [propagated.where(is_consistent).select("outcome.*"), recomputed]
        )


def replay_without_overselling(spark: SparkSession, source: Source) -> DataFrame:
    """Rebuild each position from the ledger, rejecting any movement that would oversell it.

    Movements are applied in chronological order, with null timestamps last. A rejected movement is
    skipped entirely, and later movements are still processed.
    """
    ledger = open_tables(spark, source).ledger
    ordering = Ordering.fit(
        ledger, POSITION_KEY, [*nulls_last_sort_keys("created_at"), "id"]
    )
    sliced = ordering.sliced(deduplicate_movements(ledger, *POSITION_KEY, "created_at"))
    movements = sliced.withColumn("slice", coalesce(ordering.slice, lit(_UNSLICED)))
    outcomes = _replay_slices(movements.withColumn("opening", lit(0)), ordering)
    if ordering.hot_keys is not None:
        outcomes = materialize(outcomes)
        is_hot_key = col("slice") != _UNSLICED
        converged = _replay_until_converged(
            outcomes.where(is_hot_key), movements.where(is_hot_key), ordering
        )
        outcomes = union_all([outcomes.where(~is_hot_key), converged])

    slice_with_rejections = when(col("refused_rows") > 0, col("slice"))
    return outcomes.groupBy(*POSITION_KEY).agg(
        F.sum(col("closing") - col("opening")).alias("final_balance"),
        F.sum("applied_rows").alias("applied_rows"),
        F.sum("refused_rows").alias("refused_rows"),
        F.sum("refused_units").alias("refused_units"),
        min_by("first_refused_id", slice_with_rejections).alias("first_refused_id"),
    )

"""Skew-resistant running totals, ranks and forward fills per key.

A standard window sorts all rows of a key in one task, and a single tenant or best-selling product
can account for a third of a table. This module detects such *hot* keys by sampling and
range-partitions their rows into *slices* of similar size. The window runs per slice, and each
result is merged with the aggregate of the preceding slices. Other keys are not split, and without
hot keys the plan is a standard window.

Sampling affects only how the work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.sources.scratch import materialize

# Session config key and default for the row count up to which a key is never considered hot.
MIN_SLICE_ROWS_CONF = "spark.tallyhouse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Maximum number of slices and of hot keys, which bounds the size of every broadcast in this module.
MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 100

# Name of the constant key column used to order an entire table as a single hot key.
GLOBAL_PARTITION_KEY = "_whole_table"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over the ordered rows of a key, built by the factory functions below."""

    value: Column
    # Aggregate function applied to the window frame; None selects the last non-null value.
    fold: Callable[[Column], Column] | None
    # Combines the result within a slice with that of the preceding slices, which may be null.
    merge: Callable[[Column, Column], Column]
    includes_own_row: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.includes_own_row else -1
        )
        agg_expr = (
            self.fold(self.value) if self.fold else last(self.value, ignorenulls=True)
        )
        return agg_expr.over(frame)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum through the current row, treating nulls as 0."""
    return RunningAggregate(
        coalesce_zero(value),
        F.sum,
        lambda current, offset: current + coalesce_zero(offset),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def row_number() -> RunningAggregate:
    return running_sum(lit(1))


def last_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value up to and including the current row."""
    return RunningAggregate(value, None, coalesce)


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, None, coalesce, includes_own_row=False)


@dataclass(frozen=True)
class Ordering:
    """A window specification with partition keys, a sort order and the detected hot keys.

    The sort is ascending with nulls first. It must be a total order, or ties are broken
    nondeterministically.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    hot_keys: DataFrame | None = None
    slices: int = 0
    descending: bool = False
    # Name of the slice id column, which is null for keys that are not split.
    slice: str = field(default_factory=lambda: f"_slice_{uuid4().hex[:8]}")
    # Slice column of the ordering that this one was derived from.
    former_slice: str | None = None
    # If set, a scan deduplicates rows on this column.
    identity: str | None = None

    @classmethod
    def fit(
        cls, reference_df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "Ordering":
        """Detect hot keys from a sample of ``reference_df``, whose key columns are read twice.

        ``reference_df`` only needs a key distribution similar to that of the rows to be scanned, so
        a raw table can be used in place of a DataFrame that is expensive to compute.
        """
        total_rows = reference_df.count()
        slice_rows = _target_slice_rows(reference_df.sparkSession, total_rows)
        if total_rows <= slice_rows:
            return cls(keys, order)
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        hot_keys_df = (
            reference_df.sample(samples_per_slice / slice_rows, seed=1)
            .groupBy(struct(*keys).alias("_key"))
            .count()
            .where(col("count") > samples_per_slice)
            .orderBy(desc("count"))
            .limit(MAX_SLICES)
        )
        # Collect the sample so that retried tasks see the same hot keys as the first attempt.
        hot_keys_table = hot_keys_df.toArrow()
        if not hot_keys_table.num_rows:
            return cls(keys, order)
        num_slices = min(
            sum(hot_keys_table["count"].to_pylist()) // samples_per_slice + 1,
            MAX_SLICES,
        )
        return cls(
            keys,
            order,
            reference_df.sparkSession.createDataFrame(
                hot_keys_table, hot_keys_df.schema
            ),
            num_slices,
        )

    def reversed(self) -> "Ordering":
        """Return an ordering with the same slices and the opposite sort direction."""
        return replace(self, descending=not self.descending)

    def by(self, order: Sequence[Column | str]) -> "Ordering":
        """Return an ordering with the same keys and a different sort order."""
        return Ordering(
            self.keys, order, self.hot_keys, self.slices, former_slice=self.slice
        )

    def once_per(self, id_column: str) -> "Ordering":
        """Return an ordering that drops exact duplicates. ``id_column`` must be the last sort key.

        Duplicates are adjacent after sorting, so removing them needs no extra shuffle.
        """
        return replace(self, identity=id_column)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column if it is not already present."""
        if self.slice in df.columns:
            return df
        null_slice = lit(None).cast("int")
        if self.hot_keys is None:
            return df.withColumn(self.slice, null_slice)
        hot_df, non_hot_df = self._hot_and_others(df)
        if self.identity:
            # Range partitioning cannot split duplicates of a row, so deduplicate hot keys first.
            hot_df = hot_df.distinct()
        partitioned_df = hot_df.repartitionByRange(self.slices, *self.keys, *self.order)
        # Materialize, because Spark would sample different range boundaries on each evaluation.
        hot_df = materialize(
            partitioned_df.withColumn(self.slice, spark_partition_id())
        )
        return non_hot_df.withColumn(self.slice, null_slice).unionByName(hot_df)

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate, computed over each key in sort order.

        The slice column is kept in the result so that later scans can reuse it.
        """
        df = self.sliced(df)
        if self.hot_keys is None:
            return self._within(df, self.keys, aggregates)
        merged_columns = {
            name: aggregate.merge(col(name), col("_carried")[name])
            for name, aggregate in aggregates.items()
        }
        same_slice = struct(*self.keys, self.slice) == col("_key")
        return (
            self._within(df, [*self.keys, self.slice], aggregates)
            .join(broadcast(self._carried(df, aggregates)), same_slice, "left")
            .withColumns(merged_columns)
            .drop("_key", "_carried")
        )

    def _hot_and_others(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self.former_slice in df.columns:
            was_sliced = col(self.former_slice).isNotNull()
            return df.where(was_sliced), df.where(~was_sliced)
        hot_keys = broadcast(self.hot_keys)
        is_hot = struct(*self.keys) == col("_key")
        return df.join(hot_keys, is_hot, "left_semi"), df.join(
            hot_keys, is_hot, "left_anti"
        )

    def _window(self, keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*keys).orderBy(*[direction(key) for key in order])

    def _within(
        self,
        df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        # Spark shares a sort between two windows only if the sort keys are named columns.
        sort_keys = {f"_order_{index}": key for index, key in enumerate(self.order)}
        sort_exprs = {
            name: key for name, key in sort_keys.items() if isinstance(key, Column)
        }
        window = self._window(
            keys,
            [name if name in sort_exprs else sort_keys[name] for name in sort_keys],
        )
        df = df.withColumns(sort_exprs)
        if self.identity:
            is_duplicate = (
                lag(self.identity).over(window).eqNullSafe(col(self.identity))
            )
            df = df.withColumn("_is_copy", is_duplicate).where(~col("_is_copy"))
        window_columns = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return df.withColumns(window_columns).drop("_is_copy", *sort_exprs)

    def _carried(
        self, df: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return the aggregates of all preceding slices, with at most one row per hot key and slice."""
        last_by = min_by if self.descending else max_by
        sort_key = struct(*self.order)
        slice_totals = [
            (
                aggregate.fold(aggregate.value).alias(name)
                if aggregate.fold
                else last_by(
                    aggregate.value, when(aggregate.value.isNotNull(), sort_key)
                ).alias(name)
            )
            for name, aggregate in aggregates.items()
        ]
        slice_window = self._window(self.keys, [self.slice])
        preceding_totals = [
            replace(aggregate, value=col(name), includes_own_row=False)
            .over(slice_window)
            .alias(name)
            for name, aggregate in aggregates.items()
        ]
        return (
            df.where(col(self.slice).isNotNull())
            .groupBy(*self.keys, self.slice)
            .agg(*slice_totals)
            .select(
                struct(*self.keys, self.slice).alias("_key"),
                struct(*preceding_totals).alias("_carried"),
            )
        )


def _target_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Size slices as a fraction of an average shuffle partition, so that several fit in one task."""
    num_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        num_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(_SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_MIN_SLICE_ROWS))),
        total_rows // num_slices,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to ``df``, which should be cheap to re-read (a table or materialized)."""
    ordering = Ordering.fit(df, keys, order)
    return ordering.scan(df, **aggregates).drop(ordering.slice)


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each key, numbered from 1 in ``rank_column``.

    For small limits, Spark applies a window group limit in each task before the shuffle, so no
    slicing is needed.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        df = df.withColumn(rank_column, F.row_number().over(window))
    else:
        df = scan(df, keys, order, **{rank_column: row_number()})
    return df.where(col(rank_column) <= min(limit, 2**63 - 1))


def assign_ids(df: DataFrame, order: Sequence[str], **max_ids: int) -> DataFrame:
    """Assign consecutive new ids to the rows of ``df`` in ``order``. ``df`` is read more than once.

    Each keyword argument names an id column to add and gives the id after which numbering starts.
    """
    single_key_df = df.withColumn(GLOBAL_PARTITION_KEY, lit(0))
    numbered_df = scan(
        single_key_df, [GLOBAL_PARTITION_KEY], order, _number=row_number()
    )
    id_columns = {name: col("_number") + max_id for name, max_id in max_ids.items()}
    return numbered_df.withColumns(id_columns).drop(GLOBAL_PARTITION_KEY, "_number")

"""Stream files from a folder and apply each micro-batch to a store exactly once.

Spark replays the last batch after a restart. This needs no special handling: a batch's changes are
committed atomically with the record of its rows, so replayed rows are deduplicated like any others.

No stream uses an event-time watermark: movements can arrive weeks late and must never be dropped.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.operators.loads import DEFAULT_LOADS, split_into_loads, filter_new_rows
from tallyhouse.schema import LEDGER
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, temporary_steps
from tallyhouse.sources.store import TableChange, Store, append
from tallyhouse.sources.tables import READABLE_TABLES, Tables

# Returns the current time as a naive UTC datetime. Must never move backwards.
Clock = Callable[[], datetime]


def read_clock(as_of: datetime | Clock) -> datetime:
    return as_of() if callable(as_of) else as_of


@dataclass(frozen=True)
class StreamSource:
    """Input location, trigger and batching options for a stream."""

    # The folder to watch for Parquet files. If unset, the stream replays a copy of the job's source
    # rows in id order, split into ``loads`` loads, with a restart after each.
    folder: str | None = None
    # A trigger interval such as "1 minute" keeps the stream running. If unset, the stream stops
    # after processing the available files.
    every: str | None = None
    # A backlog larger than this is applied in several commits, which does not affect the result.
    batch_bytes: int = 64 * 2**30
    # After this long without a batch, a running stream with a clock applies an empty batch.
    idle_seconds: float = 60
    loads: int = DEFAULT_LOADS

    def __post_init__(self):
        if self.every and not self.folder:
            raise ValueError("a stream that keeps running needs a folder to follow")


@dataclass(frozen=True)
class StreamingJob:
    """A streaming plan and the function that turns each of its micro-batches into table changes."""

    name: str
    store: Store
    plan: Callable[[DataFrame], DataFrame]
    changes: Callable[[DataFrame], Mapping[str, TableChange]]
    table: str = LEDGER
    # Whether to deduplicate movements before calling ``changes``. Processed ids are kept in a
    # table in the store, so they use no executor memory however long the stream runs.
    drops_repeats: bool = True
    # Whether pending rows must be applied in id order, regardless of which files contain them.
    in_id_order: bool = False
    # Whether the result depends on the current time, and so can change without new input.
    has_clock: bool = False
    # Metadata set by ``changes``, committed with its tables as the store's progress.
    notes: dict = field(default_factory=dict)
    _turn: Lock = field(default_factory=Lock)

    def run(self, tables: Tables, feed: StreamSource) -> None:
        previous_load = self.store.load
        if feed.folder:
            self._follow(feed.folder, feed)
        else:
            self._replay(tables[self.table], feed)
        is_stale = self.has_clock and self.store.load == previous_load
        # Create empty output tables for readers even if no data has ever arrived.
        if is_stale or self.name not in self.store.progress:
            self._apply_nothing()

    @property
    def _id(self) -> str:
        return READABLE_TABLES[self.table].columns[0]

    def _replay(self, history: DataFrame, feed: StreamSource) -> None:
        folder = f"{self.store.root}/replayed/{self.name}"
        for _, load_df in split_into_loads(history, self._id, feed.loads):
            load_df.write.mode("append").parquet(folder)
            self._follow(folder, feed)

    def _follow(self, folder: str, feed: StreamSource) -> None:
        def apply_in_id_order(batch: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.store.spark):
                for load_df in self._by_id(materialize(batch), feed.batch_bytes):
                    self._apply(load_df, batch_id)

        reader = self.store.spark.readStream.schema(READABLE_TABLES[self.table].struct)
        if not self.in_id_order:
            reader = reader.option("maxBytesPerTrigger", feed.batch_bytes)
        query = (
            self.plan(reader.parquet(str(folder)))
            .writeStream.option(
                "checkpointLocation", f"{self.store.root}/_checkpoints/{self.name}"
            )
            .foreachBatch(apply_in_id_order if self.in_id_order else self._apply)
            .trigger(
                **(
                    {"processingTime": feed.every}
                    if feed.every
                    else {"availableNow": True}
                )
            )
            .start()
        )
        try:
            previous_load = self.store.load
            while not query.awaitTermination(feed.idle_seconds):
                if self.has_clock and feed.every and self.store.load == previous_load:
                    self._apply_nothing()
                previous_load = self.store.load
        finally:
            query.stop()

    def _by_id(self, backlog: DataFrame, batch_bytes: int) -> list[DataFrame]:
        """Split a materialized backlog into id ranges, with no more ranges than it has files."""
        paths = backlog.inputFiles()
        total_bytes = files.total_size(self.store.spark, paths[0].rpartition("/")[0])
        num_loads = min(ceil(total_bytes / batch_bytes), len(paths))
        ranges = split_into_loads(backlog, self._id, num_loads) if num_loads > 1 else []
        return [load_df for _, load_df in ranges] or [backlog]

    def _apply_nothing(self) -> None:
        empty_df = self.store.spark.read.schema(
            READABLE_TABLES[self.table].struct
        ).parquet()
        self._apply(self.plan(empty_df), self.store.progress.get(self.name, -1))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        with self._turn, temporary_steps(self.store.spark):
            changes = self._changes(batch)
            self.store.commit(changes, **self.notes, **{self.name: batch_id})

    def _changes(self, batch: DataFrame) -> Mapping[str, TableChange]:
        if not self.drops_repeats:
            return self.changes(batch)
        ids_table = f"{self.name}_ids"
        new_rows = (
            filter_new_rows(batch, self.store.read(ids_table))
            if ids_table in self.store
            else batch
        )
        new_rows = materialize(new_rows.distinct())
        return {
            **self.changes(new_rows),
            ids_table: append(new_rows.select("id").sort("id")),
        }

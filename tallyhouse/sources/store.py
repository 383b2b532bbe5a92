"""A Parquet table store with atomic multi-table commits.

Spark commits each write separately, but a product must be committed with its inventory row, and a
batch with its progress marker. Each load therefore stages its data in new folders and then creates
a small JSON manifest that lists the live folders of every table::

    <root>/products/load=00000002-5f1c0a9e/part-*.parquet
    <root>/_loads/00000002.json

Readers use the latest manifest. An interrupted load is never visible to them, and no file is ever
modified or deleted. A store supports only one writer at a time.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from dataclasses import dataclass
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, row_number
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.loads import build_id_range_filter
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_path

# Compaction threshold: the number of folders in one date partition, or in one tier of an
# unpartitioned table, at which a load merges them. Tiering keeps both the folder count and the
# write amplification logarithmic in the number of loads.
MERGE_AT = 8

_LOAD_COLUMN = "load"
_DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class TableChange:
    """A pending write to one table, created by the factory functions below."""

    rows: DataFrame
    mode: str
    day: str | None = None
    key: tuple[str, ...] = ()


def replace(rows: DataFrame, day: str | None = None) -> TableChange:
    """Overwrite the table with ``rows``."""
    return TableChange(rows, "replace", day=day)


def append(rows: DataFrame, day: str | None = None) -> TableChange:
    """Append ``rows``, partitioned by the date column ``day`` if given."""
    return TableChange(rows, "append", day=day)


def extend(rows: DataFrame, day: str | None = None) -> TableChange:
    """Append ``rows`` to a table whose existing rows may be in the job's source, not the store."""
    return TableChange(rows, "extend", day=day)


def replace_days(rows: DataFrame, day: str) -> TableChange:
    """Overwrite the date partitions present in ``rows``, leaving all others untouched."""
    return TableChange(rows, "replace_days", day=day)


def upsert(
    rows: DataFrame, key: Sequence[str], deleted: DataFrame | None = None
) -> TableChange:
    """Upsert ``rows`` by key and delete the keys in ``deleted``.

    Files are sorted by key, which enables data skipping when the first key column is an id.
    """
    rows = rows.withColumn(_DELETED_COLUMN, lit(False))
    if deleted is not None:
        tombstones = deleted.select(*key, lit(True).alias(_DELETED_COLUMN))
        rows = rows.unionByName(tombstones, allowMissingColumns=True)
    return TableChange(rows, "append", key=tuple(key))


class Store:
    """The tables under ``root`` as of the latest load, or a new scratch store if it is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "store")
        self._state = {"load": 0, "progress": {}, "tables": {}}
        manifests = files.list_names(spark, f"{self.root}/_loads")
        if manifests:
            self._state = json.loads(
                files.read_text(spark, f"{self.root}/_loads/{manifests[-1]}")
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def load(self) -> int:
        """The sequence number of the latest load, or 0 if there is none."""
        return self._state["load"]

    @property
    def progress(self) -> Mapping:
        """The progress metadata recorded by previous loads."""
        return self._state["progress"]

    def snapshot(self) -> "Store":
        """Return a snapshot for reading that is unaffected by later loads."""
        return copy(self)

    def new_folder_name(self, prefix: str) -> str:
        """Return a unique folder name in the root, for the next load to publish in its progress."""
        return f"{prefix}-{self.load + 1:08d}-{uuid4().hex[:8]}"

    def is_partial(self, table: str) -> bool:
        """Return whether the store holds only a table's appended rows, not the full table."""
        return self._state["tables"][table]["partial"]

    def folders(self, table: str) -> list[str]:
        """Return the paths of a table's live folders. Its other folders are no longer read."""
        return [
            f"{self.root}/{table}/{name}"
            for name in self._state["tables"][table]["folders"]
        ]

    def read(
        self,
        table: str,
        days_of: DataFrame | None = None,
        keys_of: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by partition, key or predicate.

        For a date-partitioned table, ``days_of`` prunes partitions to the dates in that DataFrame,
        and other partitions are not even listed. ``keys_of`` is applied as a semi join on all its
        columns, the first of which must be an id. Those columns, and any used in ``where``, must be
        immutable per key, since both filters run before the latest version of a row is selected.
        """
        metadata, folders = self._state["tables"][table], self.folders(table)
        if days_of is not None:
            dates = days_of.agg(
                collect_set(col(metadata["day"]).cast("string"))
            ).first()[0]
            folders = [
                folder for folder in folders if _parse_partition_date(folder) in dates
            ]
        rows = self._read_folders(table, folders)
        columns = [
            name for name in rows.columns if name not in (_LOAD_COLUMN, _DELETED_COLUMN)
        ]
        if where is not None:
            rows = rows.where(where)
        if keys_of is not None:
            rows = rows.where(build_id_range_filter(keys_of, keys_of.columns[0]))
            rows = lookup(rows, keys_of.distinct(), keys_of.columns, "left_semi")
        if metadata["key"] and len(metadata["folders"]) > 1:
            rows = _latest_per_key(rows, metadata["key"])
        if metadata["key"]:
            rows = rows.where(~col(_DELETED_COLUMN))
        return rows.select(columns)

    def commit(self, changes: Mapping[str, TableChange], **progress) -> None:
        """Atomically apply the changes and record the progress."""
        self.publish(self.stage(changes), **progress)

    def stage(self, changes: Mapping[str, TableChange]) -> dict:
        """Write a load's tables concurrently. They are not visible to readers until ``publish``."""
        folder = f"{_LOAD_COLUMN}={self.load + 1:08d}-{uuid4().hex[:8]}"
        with ThreadPoolExecutor() as pool:
            futures = {
                table: pool.submit(
                    inheritable_thread_target(self.spark)(self._write),
                    table,
                    change,
                    folder,
                )
                for table, change in changes.items()
            }
        return {table: future.result() for table, future in futures.items()}

    def publish(self, staged: Mapping, **progress) -> None:
        state = {
            "load": self.load + 1,
            "progress": {**self.progress, **progress},
            "tables": {**self._state["tables"], **staged},
        }
        manifest_path = f"{self.root}/_loads/{state['load']:08d}.json"
        files.create_text_atomically(self.spark, manifest_path, json.dumps(state))
        self._state = state

    def compact(self, table: str) -> None:
        """Fully compact a table without changing its rows. Loads also do this incrementally.

        For a date-partitioned table, only partitions that span multiple folders are rewritten.
        """
        metadata = self._state["tables"][table]
        folders = self.folders(table)
        if metadata["day"]:
            folder_counts = Counter(map(_parse_partition_date, folders))
            fragmented = [
                folder
                for folder in folders
                if folder_counts[_parse_partition_date(folder)] > 1
            ]
            change = replace_days(
                self._read_folders(table, fragmented).drop(_LOAD_COLUMN),
                metadata["day"],
            )
        else:
            rows = (
                upsert(self.read(table), metadata["key"]).rows
                if metadata["key"]
                else self.read(table)
            )
            change = TableChange(rows, "replace", key=tuple(metadata["key"]))
        new_metadata = self.stage({table: change})[table]
        self.publish({table: new_metadata | {"partial": metadata["partial"]}})

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._state["tables"][table]["schema"])

    def _empty(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._schema(table)).parquet().limit(0)

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self._empty(table)
        return (
            self.spark.read.schema(self._schema(table).add(_LOAD_COLUMN, "string"))
            .option("basePath", f"{self.root}/{table}")
            .parquet(*folders)
        )

    def _write(self, table: str, change: TableChange, folder: str) -> dict:
        """Write one change to ``folder`` and return the table's updated manifest entry."""
        metadata = self._state["tables"].get(table, {})
        retained = [] if change.mode == "replace" else metadata.get("folders", [])
        date_column = change.day or metadata.get("day")
        date_column = date_column if date_column in change.rows.columns else None
        tiers = metadata.get("tiers", [0] * len(retained)) if retained else []
        if date_column:
            folder_counts = Counter(
                map(
                    _parse_partition_date,
                    retained if change.mode != "replace_days" else [],
                )
            )
            to_compact = [
                name
                for name in retained
                if folder_counts[_parse_partition_date(name)] >= MERGE_AT
            ]
        else:
            tiers = _tiers_after_load(tiers)
            to_compact = retained[len(tiers) - 1 :]

        rows = change.rows
        if retained:
            # Even with nothing to compact, the union validates the columns and widens their types.
            existing = self._read_folders(
                table, [f"{self.root}/{table}/{name}" for name in to_compact]
            )
            rows = (
                rows.withColumn(_LOAD_COLUMN, lit(folder.partition("=")[2]))
                if to_compact
                else rows
            )
            rows, retained = rows.unionByName(existing), [
                name for name in retained if name not in to_compact
            ]
        if change.key and to_compact:
            # Keep tombstones as long as an older folder may still contain the deleted rows.
            rows = _latest_per_key(rows, change.key).where(
                ~col(_DELETED_COLUMN) | lit(bool(retained))
            )
            rows = rows.repartitionByRange(*change.key)
        rows = (rows.sortWithinPartitions(*change.key) if change.key else rows).drop(
            _LOAD_COLUMN
        )

        path = f"{self.root}/{table}/{folder}"
        new_folders = [folder]
        if date_column:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            rows.hint("rebalance", date_column).write.partitionBy(date_column).parquet(
                path
            )
            new_folders = [
                f"{folder}/{name}" for name in files.list_names(self.spark, path)
            ]
            if change.mode == "replace_days":
                replaced_dates = set(map(_parse_partition_date, new_folders))
                retained = [
                    name
                    for name in retained
                    if _parse_partition_date(name) not in replaced_dates
                ]
        else:
            rows.write.parquet(path)
        return {
            "schema": rows.schema.jsonValue(),
            "key": list(change.key),
            "day": date_column,
            "partial": change.mode == "extend" and metadata.get("partial", True),
            "folders": retained + new_folders,
            "tiers": tiers,
        }


def _tiers_after_load(tiers: list[int]) -> list[int]:
    """Return each live folder's compaction tier. The last is new and absorbs any merged folders."""
    tiers = [*tiers, 0]
    while tiers[-MERGE_AT:] == [tiers[-1]] * MERGE_AT:
        tiers[-MERGE_AT:] = [tiers[-1] + 1]
    return tiers


def _parse_partition_date(folder: str) -> str:
    return folder.rpartition("=")[2]


def _latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest version of each key. A key has at most one version per live folder."""
    version_window = Window.partitionBy(*key).orderBy(desc(_LOAD_COLUMN))
    ranked = rows.withColumn("_version", row_number().over(version_window))
    return ranked.where(col("_version") == 1).drop("_version")

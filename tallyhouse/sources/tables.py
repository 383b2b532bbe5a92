"""Typed access to the service's tables from any supported source."""

import os
from collections import Counter
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tallyhouse.operators.joins import union_all
from tallyhouse.schema import LEDGER, MOVEMENT_DATE, REQUEST_LOG, TABLES
from tallyhouse.session import prepare
from tallyhouse.sources import files
from tallyhouse.sources.store import TableChange, Store

READABLE_TABLES = {**TABLES, REQUEST_LOG.name: REQUEST_LOG}

# Store progress key for each table's id high-water mark, recorded before rows are deleted.
RETIRED_IDS = "retired_ids"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the file or directory ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(READABLE_TABLES[name].struct).parquet(
        f"{folder}/{name}.parquet"
    )


def mark_ids_unique(df: DataFrame) -> DataFrame:
    """Mark ``id`` as unique without checking. The marker is schema metadata, so stores persist it."""
    return df.withMetadata("id", {"unique": True})


def has_unique_ids(df: DataFrame) -> bool:
    return "id" in df.columns and df.schema["id"].metadata.get("unique", False)


def _clear_unique_marker(df: DataFrame) -> DataFrame:
    """Clear the marker. It survives unions, so it is only reliable on direct reads from a store."""
    return df.withMetadata("id", {"unique": False}) if has_unique_ids(df) else df


def _with_movement_date(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn(MOVEMENT_DATE, to_date("created_at"))


def table_change(
    make_change: Callable[..., TableChange], name: str, df: DataFrame
) -> TableChange:
    """Build a change to one of the service's tables. The ledger is always partitioned by date."""
    return (
        make_change(_with_movement_date(df), day=MOVEMENT_DATE)
        if name == LEDGER
        else make_change(df)
    )


class Tables:
    """A lazily opened collection of tables, accessible by name or as attributes."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        has_table: Callable[[str], bool] = TABLES.__contains__,
        retired_ids: Mapping[str, int] | None = None,
        folder: str | None = None,
    ):
        self._open = cache(open_table)
        self._has = cache(has_table)
        self._retired_ids = dict(retired_ids or {})
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __contains__(self, name: str) -> bool:
        return self._has(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in READABLE_TABLES:
            raise AttributeError(name)
        return self[name]

    @property
    def ledger(self) -> DataFrame:
        return self[LEDGER]

    def narrowed(self, filter_table: Callable[[str, DataFrame], DataFrame]) -> "Tables":
        """Return a view with ``filter_table`` applied to each table."""
        return Tables(
            lambda name: filter_table(name, self[name]), self._has, self._retired_ids
        )

    def replacing(self, **tables: DataFrame) -> "Tables":
        """Return a view with the given tables overridden."""
        return Tables(
            lambda name: (
                _clear_unique_marker(tables[name]) if name in tables else self[name]
            ),
            lambda name: name in tables or name in self,
            self._retired_ids,
        )

    def updated_by(self, store: Store) -> "Tables":
        """Return a view that overlays the changes committed to ``store`` so far."""
        base, store = (
            _open_extracts(store) if store.root == self.folder else self
        ), store.snapshot()

        def read_current(name: str) -> DataFrame:
            if name not in store:
                return base[name]
            if not store.is_partial(name) or name not in base:
                return store.read(name)
            base_df = _with_movement_date(base[name]) if name == LEDGER else base[name]
            return _clear_unique_marker(base_df.unionByName(store.read(name)))

        retired_ids = Counter(base._retired_ids) | Counter(
            store.progress.get(RETIRED_IDS)
        )
        return Tables(
            read_current,
            lambda name: name in store or name in base,
            retired_ids,
            base.folder,
        )

    def last_ids(self, *names: str) -> dict[str, int]:
        """Return each table's maximum id, including deleted rows, with a minimum of 0."""
        return self._highest([(name, name, "id") for name in names])

    def highest_ids(self, *names: str) -> dict[str, int]:
        """Like ``last_ids``, but also include ids that appear only in foreign keys.

        New ids are allocated above these values, so a new row never inherits a deleted row's
        history or becomes the parent of orphaned rows.
        """
        foreign_key_columns = [
            (key.parent, child, key.name)
            for child, table in TABLES.items()
            for key in table.foreign_keys()
            if key.parent in names and child in self
        ]
        return self._highest(
            [(name, name, "id") for name in names] + foreign_key_columns
        )

    def retiring(self, *names: str) -> dict[str, dict[str, int]]:
        """Return the progress entry a load must record when it deletes rows from these tables."""
        return {RETIRED_IDS: self._retired_ids | self.last_ids(*names)}

    def _highest(self, id_columns: list[tuple[str, str, str]]) -> dict[str, int]:
        """Return the maximum id per owning table, given (owner, table, column) tuples to scan."""
        ids = union_all(
            self[table].select(column).toDF(owner)
            for owner, table, column in id_columns
        )
        max_ids = ids.agg(*map(F.max, ids.columns)).first()
        return {
            owner: max(max_id or 0, self._retired_ids.get(owner, 0))
            for owner, max_id in zip(ids.columns, max_ids)
        }


# A job's input: a folder of extracts, a store root, or DataFrames keyed by table name.
Source = str | os.PathLike | Mapping[str, DataFrame] | Tables


def _open_extracts(store: Store) -> Tables:
    return Tables(
        lambda name: read_table(store.spark, store.root, name),
        lambda name: files.exists(store.spark, f"{store.root}/{name}.parquet"),
        folder=store.root,
    )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    prepare(spark)
    if isinstance(source, Tables):
        return source
    if isinstance(source, Mapping):
        return Tables(
            lambda name: _clear_unique_marker(source[name]), source.__contains__
        )
    store = Store(spark, os.fspath(source))
    return _open_extracts(store).updated_by(store)


def open_for_update(
    spark: SparkSession, source: Source, target: str | None
) -> tuple[Tables, Store]:
    """Return the source tables overlaid with the changes in ``target``, and the target store."""
    store = Store(spark, target)
    return open_tables(spark, source).updated_by(store), store


def load_request_log(
    spark: SparkSession, tables: Tables, requests: str | DataFrame | None
) -> DataFrame:
    """Load the request log from a DataFrame or Parquet path, defaulting to the source's log."""
    if isinstance(requests, str):
        return spark.read.schema(REQUEST_LOG.struct).parquet(requests)
    return tables.api_requests if requests is None else requests

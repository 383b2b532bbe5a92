"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallyhouse.schema import LEDGER, MONEY
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import READABLE_TABLES


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("needs TEST_DATA_DIR, the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def rows_with_ids(columns: str, *rows: Sequence) -> list[dict]:
    """Build row dicts from space-separated column names, with sequential ids starting at 1."""
    return [
        {"id": row_id, **dict(zip(columns.split(), row, strict=True))}
        for row_id, row in enumerate(rows, start=1)
    ]


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the declared schema of ``name``. Omitted columns are null."""
    table = READABLE_TABLES[name]
    money_cols = {field.name for field in table.fields if field.type == MONEY}
    typed_rows = []
    for row in rows:
        assert set(row) <= set(table.columns), f"unknown columns in {name}: {row}"
        typed_rows.append(
            {
                k: Decimal(str(v)) if k in money_cols and v is not None else v
                for k, v in row.items()
            }
        )
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table.struct))


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(DataType.fromDDL(columns))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), columns)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a complete set of Parquet extracts. Omitted tables are written empty."""
    assert set(tables) <= set(READABLE_TABLES)
    folder.mkdir(parents=True, exist_ok=True)
    for name in READABLE_TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def movements_by_position(folder: str) -> dict[tuple, list[dict]]:
    """Group deduplicated movements by (product, warehouse), sorted by timestamp with nulls last."""
    movements = {row["id"]: row for row in read_rows(folder, LEDGER)}.values()
    by_position = defaultdict(list)
    for row in sorted(
        movements, key=lambda row: (row["created_at"] or datetime.max, row["id"])
    ):
        by_position[row["product_id"], row["warehouse_id"]].append(row)
    return by_position


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in READABLE_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(row: Iterable) -> list:
    return [(value is None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: pa.Table | list[dict]) -> None:
    """Assert that the rows match in any order, with a tolerance for doubles.

    If ``expected`` is an Arrow table, column names and types must match too.
    """
    actual = df.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
        assert actual.schema.types == expected.schema.types
        expected = expected.to_pylist()
    sort_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_records(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in sort_cols))

    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sort_records(actual.to_pylist()), sort_records(expected)
    ):
        assert all(
            _values_match(row[name], expected_row[name]) for name in row
        ), f"{row} instead of {expected_row}"


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the metrics of every task that ends inside the block.

    The yielded list is populated from a Spark event log when the block exits.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tasks = []
    with TemporaryDirectory() as folder:
        conf = jvm_context.getConf()
        for option in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{option}", "false")
        listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm_context.applicationAttemptId(),
            spark._jvm.java.net.URI(folder),
            conf,
        )
        listener.start()
        jvm_context.addSparkListener(listener)
        try:
            yield tasks
        finally:
            jvm_context.listenerBus().waitUntilEmpty()
            jvm_context.removeSparkListener(listener)
            listener.stop()
        for line in Path(folder, "events").read_text().splitlines():
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                tasks.append(json.loads(line).get("Task Metrics"))
        tasks[:] = filter(None, tasks)


def rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def rows_shuffled(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_commit(commit_number: int, committed: bool = False):
    """Inject a failure at a job's ``commit_number``-th commit and assert that it is raised.

    The job fails after writing its files but before committing them, or just after the commit
    if ``committed`` is true.
    """
    original_publish = Store.publish
    commit_counter = count(1)

    def failing_publish(store, *staged, **progress):
        should_fail = next(commit_counter) == commit_number
        if committed or not should_fail:
            original_publish(store, *staged, **progress)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield

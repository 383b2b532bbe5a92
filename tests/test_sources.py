"""Tests for the table store, scratch storage, JSON feeds and database extracts."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.schema import TABLES
from tallyhouse.sources import store as stores
from tallyhouse.sources.feeds import (
    apply_defaults,
    defaulted_fields,
    load_feed,
    open_feeds,
)
from tallyhouse.sources.scratch import materialize, scratch_path, temporary_steps
from tallyhouse.sources.store import (
    Store,
    append,
    extend,
    replace,
    replace_days,
    upsert,
)
from tallyhouse.sources.tables import open_tables
from tests.support import make_df, rows_with_ids, values

KEY_VALUE_SCHEMA = "key int, value string"


def test_staged_writes_become_visible_atomically_on_publish(spark, target):
    store = Store(spark, target)
    first_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    second_df = make_df(spark, KEY_VALUE_SCHEMA, [(2, "b")])
    store.commit({"log": append(first_df), "latest": replace(first_df)}, step=1)
    staged = store.stage({"log": append(second_df), "latest": replace(second_df)})
    reader = Store(spark, target)
    store.publish(staged, step=2)

    assert values(reader.read("log")) == values(reader.read("latest")) == [(1, "a")]
    reader = Store(spark, target)
    assert values(reader.read("log")) == [(1, "a"), (2, "b")]
    assert (values(reader.read("latest")), reader.progress) == ([(2, "b")], {"step": 2})


def test_failed_write_commits_no_tables(spark, target):
    valid_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "a")])
    failing_df = spark.range(1).selectExpr("cast(raise_error('no room') AS int) AS key")
    with pytest.raises(Exception, match="no room"):
        Store(spark, target).commit(
            {"good": append(valid_df), "bad": append(failing_df)}
        )
    assert "good" not in Store(spark, target)


def test_concurrent_commit_is_rejected(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.commit({}, writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit({}, writer=2)
    assert Store(spark, target).progress == {"writer": 1}


def test_upserts_keep_latest_version_and_are_compacted(spark, target, monkeypatch):
    monkeypatch.setattr(stores, "MERGE_AT", 2)
    store, expected = Store(spark, target), {}
    for batch_id in range(5):
        rows = [(None, f"v{batch_id}"), (batch_id, "new")]
        deletes_df = make_df(spark, "key int", [[batch_id - 2]])
        store.commit(
            {
                "table": upsert(
                    make_df(spark, KEY_VALUE_SCHEMA, rows), ["key"], deletes_df
                )
            }
        )
        expected |= dict(rows)
        expected.pop(batch_id - 2, None)
        actual = values(store.read("table"))
        assert dict(actual) == expected and len(actual) == len(expected)
        assert len(store.folders("table")) <= 2


def test_auto_compaction_bounds_directory_count(spark, target, monkeypatch):
    monkeypatch.setattr(stores, "MERGE_AT", 2)
    store = Store(spark, target)
    rows = [(key, date(2025, 1, 1)) for key in range(8)]
    for row in rows:
        batch_df = make_df(spark, "key int, day date", [row])
        store.commit({"log": append(batch_df), "daily": append(batch_df, "day")})
        assert len(store.folders("log")) <= 3 and len(store.folders("daily")) <= 2
    assert values(store.read("log")) == values(store.read("daily")) == rows


def test_added_rows_are_not_duplicated_when_source_is_also_target(spark, extracts):
    source_dir = extracts(companies=rows_with_ids("name", ["Extracted"]))
    store = Store(spark, source_dir)
    added_df = apply_defaults(
        make_df(spark, "id bigint, name string", [(2, "Added")]), "companies"
    )
    store.commit({"companies": extend(added_df)})
    tables = open_tables(spark, source_dir)
    for snapshot in (tables, tables.updated_by(store)):
        assert values(snapshot.companies, "id", "name") == [
            (1, "Extracted"),
            (2, "Added"),
        ]


def test_append_widens_column_type(spark, target):
    store = Store(spark, target)
    for data_type, units in [("int", 1), ("bigint", 2**40), ("int", 2)]:
        store.commit({"table": append(make_df(spark, f"units {data_type}", [[units]]))})
    assert values(store.read("table")) == [(1,), (2,), (2**40,)]


def test_date_partitioned_table_can_be_empty(spark, target):
    store = Store(spark, target)
    schema = "units int, day date"
    for rows in ([], [(1, date(2025, 1, 1))], [(2, date(2025, 1, 1))]):
        store.commit({"table": replace_days(make_df(spark, schema, rows), "day")})
        assert values(store.read("table"), "units", "day") == rows


def test_compaction_merges_directories_and_preserves_rows(spark, target):
    store = Store(spark, target)
    days = [date(2025, 1, 1), date(2025, 1, 2)]
    for rows in ([(1, days[0]), (2, days[1])], [(1, days[1])]):
        batch_df = make_df(spark, "key int, day date", rows)
        store.commit({"daily": append(batch_df, "day"), "added": extend(batch_df)})
        store.commit({"keyed": upsert(batch_df, ["key"])})
    first_partition = store.folders("daily")[0]
    for table, expected_dir_count in {"daily": 2, "added": 1, "keyed": 1}.items():
        rows_before = values(store.read(table))
        store.compact(table)
        assert (values(store.read(table)), len(store.folders(table))) == (
            rows_before,
            expected_dir_count,
        )
    assert first_partition in store.folders("daily") and store.is_partial("added")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_clean_up_only_their_own_directories(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with temporary_steps(spark) as retain:
        inner_df = materialize(outer_df)
        retained_df = retain(inner_df)
        assert input_files_exist(inner_df)
    assert (
        input_files_exist(outer_df)
        and input_files_exist(retained_df)
        and not input_files_exist(inner_df)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="job", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


NOW = datetime(2030, 1, 2, 3, 4, 5)


def test_defaults_apply_only_to_missing_json_fields(spark, tmp_path):
    lines = [
        '{"id": 1, "address": {"is_active": "nested, so it does not count"}}',
        "",
        '{"id": 2, "lead_time_days": null, "is_active": null, "created_at": null}',
        '{"id": 3, "lead_time_days": 0, "is_active": false,'
        ' "created_at": "2025-03-09T02:30:00.000001"}',
    ]
    (tmp_path / "suppliers.json").write_text("\n".join(lines))
    suppliers_df = open_feeds(spark, str(tmp_path), NOW).suppliers
    assert suppliers_df.dtypes == [
        (f.name, f.type.simpleString()) for f in TABLES["suppliers"].fields
    ]
    assert values(
        suppliers_df, "id", "name", "lead_time_days", "is_active", "created_at"
    ) == [
        (1, None, 7, True, NOW),
        (2, None, None, None, None),
        (3, None, 0, False, datetime(2025, 3, 9, 2, 30, 0, 1)),
    ]
    report_df = defaulted_fields({"suppliers": spark.read.text(str(tmp_path))}, NOW)
    assert values(
        report_df.where("row_id > 1"), "row_id", "column_name", "loaded_value"
    ) == [
        *[
            (2, column, None)
            for column in ("created_at", "is_active", "lead_time_days")
        ],
        *[(row_id, "updated_at", "2030-01-02 03:04:05") for row_id in (2, 3)],
    ]


def test_malformed_feed_record_raises(spark):
    # The JSON record is intentionally truncated.
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_feed(
            make_df(spark, "value string", [['{"id": 1, "na']]), "companies"
        ).collect()


def test_defaults_apply_only_to_missing_columns(spark):
    inventory_df = apply_defaults(
        make_df(spark, "id bigint, quantity int", [(1, None)]), "inventory", NOW
    )
    assert values(inventory_df) == [(1, None, None, None, 0, None, NOW)]

"""Check that streaming jobs match their reference SQL despite redeliveries and restarts."""

import json
import random
from datetime import datetime

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.schema import LEDGER
from tallyhouse.sources.store import Store
from tallyhouse.statements import load_statement
from tallyhouse.streaming.alerts import (
    COUNTED_SALES,
    CROSSING_BALANCES,
    OUT_OF_ORDER,
    stream_low_stock_alerts,
    stream_threshold_crossings,
)
from tallyhouse.streaming.feed import StreamSource
from tallyhouse.streaming.ledger import UNDATED_MOVEMENTS, stream_ingest_ledger
from tallyhouse.streaming.onboarding import stream_create_products
from tallyhouse.streaming.transfers import TRANSFER_STATES, stream_overdue_transfers
from tests.one_by_one import expected_request_outcomes
from tests.support import (
    arrow_table,
    assert_same_rows,
    rows_with_ids,
    read_rows,
    recorded_tasks,
    rows_read,
    rows_shuffled,
    run_sql,
    settings,
    stop_at_commit,
    values,
)

MOVEMENT_COLUMNS = (
    "product_id warehouse_id transaction_type quantity_change reference_id created_at"
)


def with_redeliveries(rows):
    """Split ``rows`` into three ordered batches, adding duplicates of earlier rows to the last two."""
    batch_size, rng = len(rows) // 3, random.Random(0)
    return [
        rows[:batch_size],
        rows[batch_size : 2 * batch_size] + rng.sample(rows[:batch_size], 30),
        rows[2 * batch_size :] + rng.sample(rows[: 2 * batch_size], 30),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_ingest_ledger",
        "stream_stock_balances",
        "stream_sales_windows",
        "stream_low_stock_alerts",
        "stream_operator_sessions",
        "stream_overdue_transfers",
    ],
)
def test_result_is_independent_of_arrival_order(spark, messy, deliver, name):
    for batch in with_redeliveries(read_rows(messy, LEDGER)):
        feed = deliver(batch, batch_bytes=1)
    assert_same_rows(
        JOBS[name](spark, messy, feed=feed), run_sql(messy, load_statement(name))
    )


def test_crossings_are_emitted_once_across_batches_and_slices(
    spark, messy, deliver, tiny_slices
):
    for batch in with_redeliveries(
        sorted(read_rows(messy, LEDGER), key=lambda row: row["id"])
    ):
        feed = deliver(batch, batch_bytes=1)
    expected = run_sql(messy, load_statement("stream_threshold_crossings"))
    assert_same_rows(stream_threshold_crossings(spark, messy, feed=feed), expected)


def test_source_replay_matches_sql_when_hot_keys_are_split(spark, messy, tiny_slices):
    transfers_df = stream_overdue_transfers(spark, messy, feed=StreamSource(loads=2))
    assert_same_rows(
        transfers_df, run_sql(messy, load_statement("stream_overdue_transfers"))
    )


@pytest.mark.parametrize(
    "name",
    ["stream_stock_balances", "stream_sales_windows", "stream_threshold_crossings"],
)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, messy, deliver, target, name
):
    def run_stream(rows):
        return JOBS[name](spark, messy, feed=deliver(rows), target=target)

    ledger = sorted(read_rows(messy, LEDGER), key=lambda row: row["id"])
    first_batch, second_batch, third_batch = with_redeliveries(ledger)
    with stop_at_commit(1):
        run_stream(first_batch)
    with stop_at_commit(2, committed=True):
        run_stream(second_batch)
    assert_same_rows(run_stream(third_batch), run_sql(messy, load_statement(name)))


def test_streaming_onboarding_matches_sequential_reference(
    spark, messy, deliver, target
):
    def run_stream(rows):
        feed = deliver(rows, "api_requests")
        return stream_create_products(spark, messy, feed=feed, target=target)

    request_log = sorted(
        read_rows(messy, "api_requests"), key=lambda row: row["request_id"]
    )
    first_batch, second_batch, third_batch = with_redeliveries(request_log)
    with stop_at_commit(1, committed=True):
        run_stream(first_batch)
    run_stream(second_batch)
    expected = expected_request_outcomes(messy)
    assert_same_rows(run_stream(third_batch), expected)
    created = [outcome for outcome in expected if outcome["status"] == 201]
    store = Store(spark, target)
    assert_same_rows(
        store.read("products").select("sku", "name", "company_id"), created
    )
    assert_same_rows(store.read("inventory").select("product_id", "quantity"), created)


def test_ingest_writes_movements_unchanged_to_date_partitions(spark, deliver, target):
    timestamps = [
        datetime(2025, 6, 2, 23, 59, 59, 999_999),
        None,
        datetime(2025, 3, 9, 2, 30),
    ]
    rows = rows_with_ids(
        MOVEMENT_COLUMNS, *[(1, 1, "sale", -1, "SO-1", ts) for ts in timestamps]
    )
    stream_ingest_ledger(spark, {}, feed=deliver(rows[:2]), target=target)
    initial_partitions = Store(spark, target).folders(LEDGER)
    stream_ingest_ledger(spark, {}, feed=deliver(rows), target=target)

    store = Store(spark, target)
    assert store.folders(LEDGER)[:1] == initial_partitions
    assert [path[-10:] for path in store.folders(LEDGER)] == [
        "2025-06-02",
        "2025-03-09",
    ]
    assert_same_rows(
        store.read(LEDGER).drop("movement_date"), arrow_table(LEDGER, rows[::2])
    )
    assert_same_rows(store.read(UNDATED_MOVEMENTS), arrow_table(LEDGER, rows[1:2]))


def test_transfer_becomes_overdue_as_clock_advances(spark, deliver, target):
    def run_stream(row, day):
        feed, now = deliver([row]), datetime(2025, 6, day)
        states_df = stream_overdue_transfers(
            spark, {}, feed=feed, target=target, as_of=lambda: now
        )
        return values(states_df, "state")

    transfer_out, unrelated_sale, late_transfer_in = rows_with_ids(
        MOVEMENT_COLUMNS,
        (1, 1, "transfer_out", -5, "TR-1", datetime(2025, 6, 1)),
        (2, 1, "sale", -1, "SO-1", datetime(2025, 6, 9)),
        (1, 2, "transfer_in", 5, "TR-1", datetime(2025, 6, 8)),
    )
    assert run_stream(transfer_out, day=2) == [("in_transit",)]
    assert run_stream(unrelated_sale, day=9) == [("overdue",)]
    assert run_stream(late_transfer_in, day=10) == [("arrived",)]


def test_alert_expires_as_clock_advances(spark, extracts, deliver, target):
    source_dir = extracts(
        warehouses=rows_with_ids("company_id", [1]),
        products=rows_with_ids("low_stock_threshold is_active", (10, True)),
        inventory=rows_with_ids("product_id warehouse_id quantity", (1, 1, 2)),
    )
    sales = rows_with_ids(
        MOVEMENT_COLUMNS, (1, 1, "sale", -6, None, datetime(2025, 6, 1))
    )
    for now, expected in [(datetime(2025, 6, 2), [(10,)]), (datetime(2025, 7, 2), [])]:
        feed = deliver(sales)
        alerts_df = stream_low_stock_alerts(
            spark, source_dir, feed=feed, target=target, as_of=now
        )
        assert values(alerts_df, "days_until_stockout") == expected
        assert Store(spark, target).read(COUNTED_SALES).count() == len(expected)


@pytest.mark.parametrize("batch_bytes", [1, 2**30])
def test_crossings_use_id_order_not_file_order(
    spark, extracts, deliver, target, batch_bytes
):
    source_dir = extracts(
        products=rows_with_ids("low_stock_threshold is_active", (10, True))
    )
    rows = rows_with_ids(
        MOVEMENT_COLUMNS,
        *[(1, 1, "sale", n, None, None) for n in (20, -15, 7, 15, -15)],
    )
    deliver(rows[3:])
    for make_feed in (
        lambda: deliver(rows[:2], batch_bytes=batch_bytes),
        lambda: deliver(rows),
    ):
        events_df = stream_threshold_crossings(
            spark, source_dir, feed=make_feed(), target=target
        )
        assert values(events_df, "transaction_id", "balance") == [(2, 5), (5, 5)]
    store = Store(spark, target)
    assert values(store.read(OUT_OF_ORDER), "id") == [(3,)]
    assert values(store.read(CROSSING_BALANCES), "balance", "last_id") == [(12, 5)]


def test_lowest_request_id_succeeds_regardless_of_file_order(spark, extracts, deliver):
    body = json.dumps({"name": "Rivet", "sku": "R", "price": 1, "warehouse_id": 1})
    for request_id in (2, 1):
        request = {"request_id": request_id, "http_method": "POST", "body": body}
        feed = deliver([request], "api_requests", batch_bytes=1)
    source_dir = extracts(warehouses=rows_with_ids("company_id", [1]))
    responses_df = stream_create_products(spark, source_dir, feed=feed)
    assert values(responses_df, "request_id", "status") == [(1, 201), (2, 409)]


def test_idle_stream_keeps_polling_clock(spark, deliver, target):
    transfer_out = rows_with_ids(
        MOVEMENT_COLUMNS, (1, 1, "transfer_out", -5, "TR-1", datetime(2025, 6, 1))
    )
    feed = deliver(transfer_out, every="1 second", idle_seconds=4)

    def fake_clock():
        return datetime(2025, 6, 9 if TRANSFER_STATES in Store(spark, target) else 2)

    with stop_at_commit(3, committed=True):
        stream_overdue_transfers(spark, {}, feed=feed, target=target, as_of=fake_clock)
    assert values(Store(spark, target).read(TRANSFER_STATES), "state") == [("overdue",)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_stock_balances",
        "stream_low_stock_alerts",
        pytest.param("stream_ingest_ledger", marks=pytest.mark.thorough),
        pytest.param("stream_sales_windows", marks=pytest.mark.thorough),
        pytest.param("stream_threshold_crossings", marks=pytest.mark.thorough),
        pytest.param("stream_operator_sessions", marks=pytest.mark.thorough),
        pytest.param("stream_overdue_transfers", marks=pytest.mark.thorough),
    ],
)
def test_small_batch_does_not_scan_or_shuffle_full_history(
    spark, extracts, deliver, target, name
):
    num_rows = 40_000
    transaction_type = "transfer_out" if "transfers" in name else "sale"
    source_dir = extracts(
        warehouses=rows_with_ids(
            "company_id", *[[company_id] for company_id in range(400)]
        )
    )
    rows = rows_with_ids(
        f"{MOVEMENT_COLUMNS} performed_by",
        *[
            (n, n // 100 + 1, transaction_type, -1, "R", datetime(2025, 6, 9), str(n))
            for n in range(num_rows)
        ],
    )
    # Shrink Parquet pages so the ratio of page size to history size resembles production.
    with settings(spark, {"parquet.page.row.count.limit": 200}):
        JOBS[name](spark, source_dir, feed=deliver(rows[:-1]), target=target)
    with recorded_tasks(spark) as tasks:
        JOBS[name](spark, source_dir, feed=deliver([rows[0], rows[-1]]), target=target)
    assert 0 < rows_read(tasks) < num_rows / 10 and rows_shuffled(tasks) < num_rows / 10

"""Test sequential ledger jobs against Python reference loops, and the incremental jobs' output."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tallyhouse.plans.costing.costs import moving_average_cost
from tallyhouse.plans.ledger.reconciliation import (
    REJECTED_POSTINGS,
    post_movements_to_stock,
)
from tallyhouse.plans.ledger.replay import replay_without_overselling
from tallyhouse.plans.sales.rates import DAILY_SALES, refresh_daily_sales
from tallyhouse.sources.store import Store
from tests.support import (
    assert_same_rows,
    movements_by_position,
    rows_with_ids,
    read_rows,
    sample_folder,
    stop_at_commit,
    values,
)

MOVEMENT_COLUMNS = (
    "inventory_id product_id warehouse_id transaction_type quantity_change created_at"
)


def replayed(folder):
    for (product_id, warehouse_id), history in movements_by_position(folder).items():
        balance, rejected = 0, []
        for row in history:
            if balance + row["quantity_change"] < 0:
                rejected.append(row)
            else:
                balance += row["quantity_change"]
        yield {
            "product_id": product_id,
            "warehouse_id": warehouse_id,
            "final_balance": balance,
            "applied_rows": len(history) - len(rejected),
            "refused_rows": len(rejected),
            "refused_units": -sum(row["quantity_change"] for row in rejected),
            "first_refused_id": rejected[0]["id"] if rejected else None,
        }


def averaged(folder):
    costs = {row["id"]: row["cost_price"] for row in read_rows(folder, "products")}
    po_prices = defaultdict(list)
    for line in read_rows(folder, "purchase_order_items"):
        if line["unit_price"] is not None:
            po_prices[f"PO-{line['po_id']}", line["product_id"]].append(
                float(line["unit_price"])
            )
    for (product_id, warehouse_id), history in movements_by_position(folder).items():
        dated_rows = [row for row in history if row["created_at"]]
        balance = 0
        average_cost = float(costs.get(product_id) or 0)
        receipt_count = 0
        for row in dated_rows:
            units = row["quantity_change"]
            prices = po_prices[row["reference_id"], product_id]
            if row["transaction_type"] == "purchase" and units > 0 and prices:
                on_hand = max(balance, 0)
                average_cost = (on_hand * average_cost + units * min(prices)) / (
                    on_hand + units
                )
                receipt_count += 1
            balance += units
        if dated_rows:
            yield {
                "product_id": product_id,
                "warehouse_id": warehouse_id,
                "balance": balance,
                "average_cost": average_cost,
                "priced_receipts": receipt_count,
            }


SEQUENTIAL_JOB_CASES = [
    (replay_without_overselling, replayed),
    (moving_average_cost, averaged),
]


@pytest.mark.parametrize("job, loop", SEQUENTIAL_JOB_CASES)
def test_matches_reference_loop(spark, messy, job, loop):
    for folder in (messy, sample_folder("sf0.01")):
        assert_same_rows(job(spark, folder), list(loop(folder)))


@pytest.mark.parametrize("job, loop", SEQUENTIAL_JOB_CASES)
def test_matches_reference_loop_with_sliced_hot_keys(
    spark, messy, tiny_slices, job, loop
):
    assert_same_rows(job(spark, messy), list(loop(messy)))


@pytest.mark.parametrize(
    "opening, changes",
    [
        (10**6, [-9, -2, 5]),
        (200, [-7, -3, -1, 6]),
        # Even changes keep an odd opening balance odd, so an estimated balance can never
        # converge to the true one by both reaching zero.
        (1, [-40, -22, -2, 30]),
    ],
)
def test_sliced_replay_converges_for_single_position(
    spark, extracts, tiny_slices, opening, changes
):
    deltas = [opening, *random.Random(opening).choices(changes, k=600)]
    rows = [(1, 1, 1, "sale", delta, datetime(2025, 1, 1)) for delta in deltas]
    folder = extracts(inventory_transactions=rows_with_ids(MOVEMENT_COLUMNS, *rows))
    assert_same_rows(replay_without_overselling(spark, folder), list(replayed(folder)))


def june(day):
    return datetime(2025, 6, day) + timedelta(hours=12)


def test_posting_upserts_inventory_and_is_idempotent(spark, extracts, target):
    folder = extracts(
        inventory=rows_with_ids(
            "product_id warehouse_id quantity reserved_qty updated_at",
            (1, 1, 10, 4, june(2)),
            (2, 1, 1, 0, june(2)),
        ),
        inventory_transactions=rows_with_ids(
            MOVEMENT_COLUMNS,
            (1, 1, 1, "sale", -5, june(2)),
            (1, 1, 1, "sale", -3, june(3)),
            (2, 2, 1, "sale", -2, june(3)),
            (3, 3, 1, "purchase", 6, june(4)),
            (4, 4, 1, "sale", -1, june(4)),
        ),
    )
    with stop_at_commit(1):
        post_movements_to_stock(spark, folder, target=target)
    for actions in (["updated", "inserted"], ["unchanged", "unchanged"]):
        posted_df = post_movements_to_stock(spark, folder, target=target)
        assert values(posted_df, "inventory_id", "action")[::2] == list(
            zip([1, 3], actions)
        )
        store = Store(spark, target)
        assert values(
            store.read("inventory"), "id", "quantity", "reserved_qty", "updated_at"
        ) == [
            (1, 7, 4, june(3)),
            (2, 1, 0, june(2)),
            (3, 6, 0, june(4)),
        ]
        rejected_df = store.read(REJECTED_POSTINGS)
        assert values(rejected_df, "inventory_id", "pending_change") == [
            (2, -2),
            (4, -1),
        ]


def test_refresh_rewrites_only_affected_date_partitions(spark, extracts, target):
    sales = rows_with_ids(
        MOVEMENT_COLUMNS, *[(1, 1, 1, "sale", -2, june(day)) for day in (1, 2, 3, 1)]
    )
    refresh_daily_sales(
        spark, extracts(inventory_transactions=sales[:2]), target=target, loads=1
    )
    initial_partitions = set(Store(spark, target).folders(DAILY_SALES))

    folder = extracts(inventory_transactions=sales + sales)
    with stop_at_commit(2):
        refresh_daily_sales(spark, folder, target=target, loads=2)
    for _ in range(2):
        summary_df = refresh_daily_sales(spark, folder, target=target)
        assert values(summary_df, "sale_date", "sale_rows", "net_units") == [
            (june(1).date(), 2, 4),
            (june(2).date(), 1, 2),
            (june(3).date(), 1, 2),
        ]
    (unchanged_partition,) = initial_partitions & set(
        Store(spark, target).folders(DAILY_SALES)
    )
    assert unchanged_partition.endswith("2025-06-02")


def test_refresh_includes_late_arriving_movement_with_lower_id(spark, extracts, target):
    sales = rows_with_ids(
        MOVEMENT_COLUMNS, *[(1, 1, 1, "sale", -2, june(day)) for day in (1, 1, 2)]
    )
    for rows in (sales[::2], sales):
        folder = extracts(inventory_transactions=rows)
        summary_df = refresh_daily_sales(spark, folder, target=target, loads=1)
    assert values(summary_df, "sale_date", "net_units") == [
        (june(1).date(), 4),
        (june(2).date(), 2),
    ]

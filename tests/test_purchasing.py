from datetime import datetime
from decimal import Decimal

from tallyhouse.plans.catalog.merging import merge_duplicate_suppliers
from tallyhouse.plans.purchasing.prices import upsert_supply_prices
from tallyhouse.plans.purchasing.replenishment import (
    UNORDERABLE_ALERTS,
    draft_reorders,
    rebalance_stock,
)
from tallyhouse.schema import TABLES
from tallyhouse.sources.store import Store
from tallyhouse.statements import load_statement
from tests.support import (
    assert_same_rows,
    rows_with_ids,
    run_sql,
    stop_at_commit,
    values,
)


def test_draft_reorders_is_atomic_and_idempotent(spark, extracts, target):
    product_ids = range(1, 5)
    folder = extracts(
        warehouses=rows_with_ids("company_id", [7]),
        products=rows_with_ids(
            "low_stock_threshold is_active cost_price",
            *[(10, True, cost) for cost in (9, 3, None, 1)],
        ),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity", *[(p, 1, 4) for p in product_ids]
        ),
        inventory_transactions=rows_with_ids(
            "product_id warehouse_id transaction_type quantity_change created_at",
            *[
                (product_id, 1, "sale", -5, datetime(2025, 6, 20))
                for product_id in product_ids
            ],
        ),
        suppliers=rows_with_ids("is_active", [True]),
        product_suppliers=rows_with_ids(
            "product_id supplier_id supply_price", (1, 1, 2), (2, 1, None), (3, 1, None)
        ),
        purchase_orders=rows_with_ids(
            "supplier_id warehouse_id status", (1, 1, "submitted")
        ),
        purchase_order_items=rows_with_ids("po_id product_id quantity", (1, 2, 10)),
    )
    with stop_at_commit(1):
        draft_reorders(spark, folder, target=target)
    assert draft_reorders(spark, folder, target=target).count() == 2
    assert draft_reorders(spark, folder, target=target).isEmpty()

    store = Store(spark, target)
    orders = store.read("purchase_orders")
    assert values(orders, "id", "company_id", "status", "total_amount") == [
        (2, 7, "draft", 25)
    ]
    assert values(store.read("purchase_order_items")) == [
        (2, 2, 1, 11, Decimal(2)),
        (3, 2, 2, 1, Decimal(3)),
    ]
    unorderable = values(store.read(UNORDERABLE_ALERTS), "product_id", "reason")
    assert unorderable == [(3, "no_price"), (4, "no_supplier")]


def test_price_upsert_is_idempotent(spark, messy, target):
    link_columns = ["link_id", *TABLES["product_suppliers"].columns[1:]]
    first_run = upsert_supply_prices(spark, messy, target=target)
    assert set(values(first_run, "action")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    second_run = upsert_supply_prices(spark, messy, target=target)
    assert set(values(second_run, "action")) == {("unchanged",)}
    assert values(Store(spark, target).read("product_suppliers")) == values(
        first_run, *link_columns
    )


def test_merging_suppliers_reassigns_links_and_orders(spark, extracts, target):
    # The contact details are synthetic.
    folder = extracts(
        suppliers=rows_with_ids(
            "company_id contact_email contact_phone is_active",
            (1, "sales@vendor.example", None, False),
            (1, "Sales@Vendor.example", "555-0100", True),
            (1, None, "(555) 0100", True),
            (2, "sales@vendor.example", None, True),
        ),
        product_suppliers=rows_with_ids(
            "product_id supplier_id supply_price is_preferred",
            *[(1, 1, 5, False), (1, 2, 4, None), (1, 3, 9, True), (2, 1, 7, False)],
            *[(2, 3, 6, False), (3, 4, 1, False), (3, 4, 2, False)],
        ),
        purchase_orders=rows_with_ids("supplier_id", [1], [3], [4], [99]),
    )
    merged = merge_duplicate_suppliers(spark, folder, target=target)
    assert values(merged) == [(1, 2, 2, 1), (3, 2, 2, 1)]
    assert merge_duplicate_suppliers(spark, folder, target=target).isEmpty()

    store = Store(spark, target)
    assert values(store.read("suppliers"), "id") == [(2,), (4,)]
    key_columns = ["id", "supplier_id"]
    assert values(store.read("product_suppliers"), *key_columns) == [
        (3, 2),
        (5, 2),
        (6, 4),
        (7, 4),
    ]
    assert values(store.read("purchase_orders"), *key_columns) == [
        (1, 2),
        (2, 2),
        (3, 4),
        (4, 99),
    ]


def test_rebalances_one_product_across_many_warehouses(spark, extracts, tiny_slices):
    warehouse_ids = range(1, 121)
    folder = extracts(
        products=rows_with_ids("low_stock_threshold is_active", (20, True)),
        warehouses=rows_with_ids(
            "company_id is_active", *[(1, True) for _ in warehouse_ids]
        ),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity reserved_qty",
            *[(1, w, w * w % 47, w % 3) for w in warehouse_ids],
        ),
    )
    expected = run_sql(folder, load_statement("rebalance_stock"))
    assert expected.num_rows > 50
    assert_same_rows(rebalance_stock(spark, folder), expected)

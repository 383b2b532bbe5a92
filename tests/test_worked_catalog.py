"""Tests for supplier, order and catalog jobs with hand-computed expected results."""

from datetime import datetime

from pytest import approx

from tests.support import rows_with_ids


def june(day, hour=0):
    return datetime(2025, 6, day, hour)


def test_cheapest_supplier_must_be_active(result_of):
    links = [(1, 1, 9, None), (1, 2, 6, True), (1, 2, 7, False), (1, 3, 1, True)]
    assert result_of(
        "compare_supplier_choices",
        suppliers=rows_with_ids("is_active", [True], [True], [None]),
        product_suppliers=rows_with_ids(
            "product_id supplier_id supply_price is_preferred", *links
        ),
    ) == [(1, 2, 1, 9, 2, 6, 3)]


def test_zero_lead_time_overrides_supplier_default(result_of):
    links = [(1, 1, 0), (1, 1, None), (1, 2, None), (1, 3, 4)]
    assert result_of(
        "effective_lead_times",
        suppliers=rows_with_ids("lead_time_days", [5], [None]),
        product_suppliers=rows_with_ids(
            "product_id supplier_id lead_time_days", *links
        ),
    ) == [(1, 1, 1, 0, "link"), (2, 1, 1, 5, "supplier"), (3, 1, 2, None, "none")]


def test_sole_supplier_exposure_ignores_inactive_suppliers(result_of):
    sales = [
        (1, "sale", -3, june(1)),
        (1, "sale", 1, june(2)),
        (2, "sale", -9, june(1)),
    ]
    links = [(1, 1), (1, 1), (1, 3), (2, 1), (2, 2)]
    columns = "product_id transaction_type quantity_change created_at"
    assert result_of(
        "sole_supplier_exposure",
        suppliers=rows_with_ids("is_active", [True], [True], [False]),
        products=rows_with_ids("is_active price", (True, 5), (True, 5)),
        product_suppliers=rows_with_ids("product_id supplier_id", *links),
        inventory_transactions=rows_with_ids(columns, *sales) * 2,
    ) == [(1, 2, 1, 10), (2, 1, 0, 0)]


def test_order_totals_skip_unpriced_lines(result_of):
    order_lines = [(1, 2, 5), (1, -1, 3), (1, 4, None), (9, 1, 1)]
    assert result_of(
        "purchase_order_totals",
        purchase_orders=rows_with_ids("total_amount", [10], [None]),
        purchase_order_items=rows_with_ids("po_id quantity unit_price", *order_lines),
    ) == [(1, 10, 3, 1, 7, 3), (2, None, 0, 0, 0, None)]


def test_receipt_matching_covers_all_statuses(result_of):
    receipts = [
        (1, 1, 3, "PO-1"),
        (1, 2, 2, "PO-1"),
        (2, 1, 4, "PO-1"),
        (3, 1, 6, "PO-1"),
    ]
    receipts += [(4, 1, 5, "PO-01"), (5, 1, 1, "PO-1")]
    rows = rows_with_ids(
        "product_id warehouse_id quantity_change reference_id", *receipts
    )
    order_lines = [(1, product_id, 5) for product_id in (1, 2, 3, 4)]
    assert result_of(
        "match_purchase_receipts",
        purchase_orders=rows_with_ids("warehouse_id", [1]),
        purchase_order_items=rows_with_ids("po_id product_id quantity", *order_lines),
        inventory_transactions=[row | {"transaction_type": "purchase"} for row in rows]
        * 2,
    ) == [
        (1, 1, 5, 5, 2, "complete"),
        (1, 2, 5, 4, 0, "short"),
        (1, 3, 5, 6, 0, "over"),
        (1, 4, 5, None, 0, "not_received"),
        (1, 5, None, 1, 0, "unordered"),
    ]


def test_on_time_delivery_uses_calendar_days(result_of):
    orders = rows_with_ids(
        "supplier_id status order_date expected_date received_date total_amount",
        (1, "received", june(1, 23), june(3), june(3, 18), 10),
        (1, "received", june(1), june(3), june(6), None),
        (1, "received", june(9), june(9), june(8), 5),
        (1, "submitted", june(1), june(30), None, 99),
    )
    suppliers = rows_with_ids("name", ["Busy"], ["Idle"])
    assert result_of(
        "supplier_scorecard", suppliers=suppliers, purchase_orders=orders
    ) == [
        (1, 4, 2, 3.5, 0.5, 1, 15),
        (2, 0, 0, None, None, 0, 0),
    ]


def test_reverted_price_starts_new_period(result_of):
    statuses = ["received", "submitted", "cancelled", "received"]
    orders = [(1, status, june(day)) for day, status in enumerate(statuses, start=1)]
    order_lines = [(1, 1, 5), (2, 1, 5), (2, 1, 6), (3, 1, 1), (4, 1, None), (4, 1, 5)]
    assert result_of(
        "purchase_price_history",
        purchase_orders=rows_with_ids("supplier_id status order_date", *orders),
        purchase_order_items=rows_with_ids("po_id product_id unit_price", *order_lines),
    ) == [
        (1, 1, 1, 5, None, june(1), june(2), 2),
        (1, 1, 2, 6, 5, june(2), june(4), 1),
        (1, 1, 3, 5, 6, june(4), None, 1),
    ]


def test_skus_collide_after_normalization(result_of):
    skus = [
        (1, "maß"),
        (2, "\N{NO-BREAK SPACE}MASS"),
        (1, "b"),
        (1, "b"),
        (1, " "),
        (1, ""),
    ]
    assert result_of(
        "sku_collisions", products=rows_with_ids("company_id sku", *skus)
    ) == [
        ("B", 2, 1, 1, True, 3),
        ("MASS", 2, 2, 2, False, 1),
    ]


def test_duplicate_suppliers_match_transitively_and_ignore_placeholders(result_of):
    # These contact details are synthetic test data.
    suppliers = rows_with_ids(
        "company_id contact_email contact_phone",
        (1, "sales@example.com", None),
        (1, " Sales@Example.com", "555-0100"),
        (1, "n/a", "(555) 01 00"),
        (1, "n/a", "123456"),
        (1, None, "123456"),
        (2, "sales@example.com", None),
    )
    groups = result_of("duplicate_supplier_groups", suppliers=suppliers)
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_near_duplicate_names_require_80_percent_jaccard_similarity(result_of):
    names = [
        (1, "a b c d"),
        (1, "D  c b a a"),
        (1, "a b c d e"),
        (1, "a b c"),
        (2, "a b c d"),
    ]
    assert result_of(
        "near_duplicate_products", products=rows_with_ids("company_id name", *names)
    ) == [
        (1, 2, 1, 1),
        (1, 3, 1, approx(0.8)),
        (2, 3, 1, approx(0.8)),
    ]


def test_ghost_products_exclude_products_with_zero_quantity_inventory_row(result_of):
    assert result_of(
        "ghost_products",
        products=rows_with_ids(
            "company_id sku is_active", (7, "A", True), (7, None, None)
        ),
        inventory=rows_with_ids("product_id quantity", (1, 0)),
        product_bundles=rows_with_ids(
            "bundle_id component_id quantity", (5, 2, 0), (5, 2, 1)
        ),
        purchase_order_items=rows_with_ids("product_id", [2], [2], [2]),
        inventory_transactions=rows_with_ids("product_id", [2], [2]) * 2,
    ) == [(2, 7, None, None, 2, 3, 1)]


def test_tenant_isolation_audit_ignores_dangling_foreign_keys(result_of):
    assert result_of(
        "audit_tenant_isolation",
        warehouses=rows_with_ids("company_id", [7], [8]),
        products=rows_with_ids("company_id category_id", (7, 5)),
        inventory=rows_with_ids("product_id warehouse_id", (1, 1), (1, 2), (1, 3)),
        purchase_orders=rows_with_ids("company_id warehouse_id", (8, 1)),
        purchase_order_items=rows_with_ids("po_id product_id", (1, 1)),
    ) == [
        ("inventory", 2, "product_warehouse", 7, 8),
        ("purchase_order_items", 1, "order_product", 8, 7),
        ("purchase_orders", 1, "order_warehouse", 8, 7),
    ]

"""Small test cases with hand-computed expected results, independent of the reference SQL."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.schema import LEDGER
from tests.support import make_df, rows_with_ids, values

MOVEMENT_COLUMNS = "product_id warehouse_id transaction_type quantity_change created_at"


def june(day):
    return datetime(2025, 6, day)


def test_audit_reports_foreign_key_violations(spark, extracts):
    source_dir = extracts(
        companies=rows_with_ids("name", ["A"]),
        products=rows_with_ids("company_id category_id", (1, None), (2, 1)),
        inventory_transactions=rows_with_ids("product_id warehouse_id", (2, 2)) * 2,
    )
    assert values(JOBS["audit_foreign_keys"](spark, source_dir)) == [
        (LEDGER, 1, "warehouse_id", "warehouses", 2),
        ("products", 2, "category_id", "product_categories", 1),
        ("products", 2, "company_id", "companies", 2),
    ]


def test_audit_reports_duplicate_keys(spark, extracts):
    skus = [(1, "A"), (1, "A"), (2, "A"), (1, "a"), (1, None), (1, None)]
    source_dir = extracts(
        products=rows_with_ids("company_id sku", *skus),
        inventory_transactions=rows_with_ids("product_id", [1]) * 3,
    )
    assert values(JOBS["audit_unique_keys"](spark, source_dir)) == [
        (LEDGER, 1, "primary_key", 3, 1),
        ("products", 1, "unique_key", 2, 1),
        ("products", 2, "unique_key", 2, 1),
    ]


def test_cascade_deleted_rows_do_not_block_delete(spark, extracts):
    source_dir = extracts(
        products=rows_with_ids("is_active", [False], [True], [None]),
        inventory=rows_with_ids("product_id", [1], [2]),
        inventory_transactions=rows_with_ids(
            "inventory_id product_id", (1, 1), (2, 1), (2, 3)
        ),
        purchase_order_items=rows_with_ids("product_id", [1], [2]),
    )
    assert values(JOBS["blocked_deletes"](spark, source_dir)) == [
        (LEDGER, 2, "product_id", "products", 1),
        ("purchase_order_items", 1, "product_id", "products", 1),
    ]


def test_reconciliation_reports_drift_from_ledger(spark, extracts):
    movements = [("purchase", 10), ("sale", -3), ("Sale", -1)]
    source_dir = extracts(
        inventory=rows_with_ids(
            "product_id warehouse_id quantity", (1, 1, 8), (2, 1, 4)
        ),
        inventory_transactions=rows_with_ids(
            MOVEMENT_COLUMNS, *[(1, 1, *movement, None) for movement in movements]
        )
        * 2,
    )
    columns = ["inventory_id", "sale_units", "other_units", "ledger_total", "drift"]
    reconciled_df = JOBS["reconcile_stock"](spark, source_dir)
    assert values(reconciled_df, *columns) == [(1, -3, -1, 6, 2), (2, 0, 0, 0, 4)]


# Bundle 1 contains 2 x bundle 2 and 1 x product 3. Bundle 2 contains 3 x product 3 and 1 x product 4.
# Bundles 5 and 6 form a cycle, and bundle 7 contains bundle 5.
BUNDLE_RESULTS = {
    "explode_bundles": [(1, 3, 7, 2), (1, 4, 2, 2), (2, 3, 3, 1), (2, 4, 1, 1)],
    "bundle_cycles": [(5, True, 2, 5), (6, True, 2, 5), (7, False, None, None)],
    "buildable_bundles": [
        (1, 1, 2, 3, 0),
        (1, 2, 0, 4, 1),
        (2, 1, 6, 3, 0),
        (2, 2, 0, 4, 1),
    ],
    "bundle_cost_rollup": [(1, 2, 0, 18, 10, -8), (2, 2, 0, 8, 10, 2)],
    "component_demand": [(3, 1, 0, 21, 21), (4, 1, 9, 6, 15)],
    "bundle_component_alerts": [(1, 1, 1, 30, 4), (2, 1, 1, 30, 4)],
    "deduct_bundle_sales": [
        (3, 1, 1, 21, 20, 0, 1, 21, 0),
        (4, 1, 1, 6, 9, 3, 0, 15, 6),
    ],
}


@pytest.mark.parametrize("name", BUNDLE_RESULTS)
def test_bundle_jobs_handle_nested_and_cyclic_bundles(spark, extracts, name):
    edges = [
        (1, 2, 2),
        (1, 3, 1),
        (2, 3, 3),
        (2, 4, 1),
        (5, 6, 1),
        (6, 5, 1),
        (7, 5, 1),
    ]
    sales = [
        (1, 1, "sale", -3, june(5)),
        (4, 1, "sale", -9, june(5)),
        (7, 1, "sale", -1, june(5)),
    ]
    source_dir = extracts(
        warehouses=rows_with_ids("company_id", [1], [1]),
        products=rows_with_ids(
            "price cost_price low_stock_threshold is_active", *[(10, 2, 10, True)] * 7
        ),
        product_bundles=rows_with_ids("bundle_id component_id quantity", *edges),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity", (3, 1, 20), (4, 1, 9), (3, 2, 50)
        ),
        inventory_transactions=rows_with_ids(MOVEMENT_COLUMNS, *sales),
    )
    assert values(JOBS[name](spark, source_dir)) == BUNDLE_RESULTS[name]


def test_bigint_quantity_overflow_yields_null_cost_and_demand(spark, extracts):
    max_int = 2**31 - 1
    edges = [(1, 2, max_int), (2, 3, max_int), (3, 4, max_int), (1, 5, 1)]
    source_dir = extracts(
        products=rows_with_ids("price cost_price", *[(10, 1)] * 5),
        product_bundles=rows_with_ids("bundle_id component_id quantity", *edges),
        inventory_transactions=rows_with_ids(
            MOVEMENT_COLUMNS, (1, 1, "sale", -1, june(5))
        ),
    )
    costs_df = JOBS["bundle_cost_rollup"](spark, source_dir).where("bundle_id = 1")
    assert values(costs_df, "component_cost", "margin") == [(None, None)]
    demand_df = JOBS["component_demand"](spark, source_dir)
    assert values(demand_df, "product_id", "total_units") == [(4, None), (5, 1)]


def test_outlier_timestamp_does_not_mark_other_movements_late(spark, extracts):
    timestamps = [june(5) + timedelta(minutes=minute) for minute in range(200)]
    timestamps[0], timestamps[100] = june(30), june(1)
    rows = rows_with_ids(
        MOVEMENT_COLUMNS, *[(1, 1, "sale", -1, ts) for ts in timestamps]
    )
    delays_df = JOBS["ledger_arrival_delays"](
        spark, extracts(inventory_transactions=rows + rows[:2])
    )
    assert values(delays_df) == [(1, 200, 2, 1, 4)]


def test_backtest_reports_outcome_of_each_alert(spark, extracts):
    changes_by_day = {1: 12, 2: -6, 5: -6, 6: 20, 10: -12, 14: 30, 20: -30}
    movements = [
        (1, 1, "sale" if n < 0 else "purchase", n, june(day))
        for day, n in changes_by_day.items()
    ]
    source_dir = extracts(
        warehouses=rows_with_ids("company_id", [7]),
        products=rows_with_ids("low_stock_threshold is_active", (10, True)),
        inventory_transactions=rows_with_ids(MOVEMENT_COLUMNS, *movements),
    )
    assert [
        row[2:]
        for row in values(JOBS["backtest_stockout_estimates"](spark, source_dir))
    ] == [
        (date(2025, 6, 2), 7, 6, 30, "ran_out", 3, -27),
        (date(2025, 6, 10), 7, 8, 10, "restocked", 4, None),
        (date(2025, 6, 20), 7, 8, 5, "pending", None, None),
    ]


def write_two_selling_positions(extracts, **extra_tables):
    """Write extracts for one product with threshold 10 and stock of 5 and 15 in two warehouses."""
    return extracts(
        companies=rows_with_ids("name", ["A"]),
        warehouses=rows_with_ids("company_id name", (1, "East"), (1, "West")),
        products=rows_with_ids(
            "name sku low_stock_threshold is_active", ("Bolt", "B", 10, True)
        ),
        suppliers=rows_with_ids("name is_active", ("Vendor", True)),
        product_suppliers=rows_with_ids(
            "product_id supplier_id supply_price", (1, 1, 2)
        ),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity", (1, 1, 5), (1, 2, 15)
        ),
        inventory_transactions=rows_with_ids(
            MOVEMENT_COLUMNS, *[(1, w, "sale", -30, june(5)) for w in (1, 2)]
        ),
        **extra_tables,
    )


def test_threshold_override_can_trigger_or_clear_alert(spark, extracts):
    overrides_df = make_df(
        spark,
        "product_id int, warehouse_id int, threshold int",
        [(1, 1, 3), (1, 2, 20)],
    )
    source_dir = write_two_selling_positions(extracts)
    alerts_df = JOBS["warehouse_threshold_alerts"](
        spark, source_dir, thresholds=overrides_df
    )
    columns = ["warehouse_id", "threshold", "threshold_source", "newly_alerting"]
    assert values(alerts_df, *columns) == [(2, 20, "position", True)]


def test_alert_replies_contain_full_response_payload(spark, extracts):
    request_log = [
        {
            "request_id": request_id,
            "http_method": "GET",
            "company_id": company_id,
            "page_arg": page,
        }
        for request_id, company_id, page in [(1, 1, None), (2, 1, "2"), (3, 9, None)]
    ]
    expected_alert = {
        **{"product_id": 1, "product_name": "Bolt", "sku": "B"},
        **{"warehouse_id": 1, "warehouse_name": "East"},
        **{"current_stock": 5, "threshold": 10, "days_until_stockout": 5},
        "supplier": {"id": 1, "name": "Vendor", "contact_email": None},
    }
    source_dir = write_two_selling_positions(extracts, api_requests=request_log)
    assert values(JOBS["alert_replies"](spark, source_dir)) == [
        (1, 200, 1, 1, 50, 1, [expected_alert], None),
        (2, 200, 1, 2, 50, 1, [], None),
        (3, 404, None, None, None, None, None, "Company not found"),
    ]


def test_draft_order_does_not_reuse_po_id_of_orphaned_line(spark, extracts):
    orphaned_lines = rows_with_ids(
        "po_id product_id quantity unit_price", (1, 9, 5, 100)
    )
    source_dir = write_two_selling_positions(
        extracts, purchase_order_items=orphaned_lines
    )
    assert values(
        JOBS["draft_reorders"](spark, source_dir), "po_id", "order_total"
    ) == [(2, 70)]

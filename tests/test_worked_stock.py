"""Hand-computed test cases for ledger, stock and sales jobs. Every movement is duplicated."""

from datetime import date, datetime, timedelta

from pytest import approx

from tallyhouse.functions.times import AS_OF
from tests.support import rows_with_ids

DEFAULT_POSITION = {"product_id": 1, "warehouse_id": 1}


def june(day):
    return datetime(2025, 6, day)


def ledger(*rows, more=""):
    """Build duplicated ledger rows from (type, change, timestamp) plus the columns in ``more``."""
    columns = f"transaction_type quantity_change created_at {more}"
    return [DEFAULT_POSITION | row for row in rows_with_ids(columns, *rows)] * 2


def make_position_rows(columns, *rows):
    return [DEFAULT_POSITION | row for row in rows_with_ids(columns, *rows)]


def test_stock_history_orders_by_event_time_with_nulls_last(result_of):
    movements = ledger(
        ("purchase", 10, june(2)), ("sale", -3, None), ("sale", -4, june(1))
    )
    assert result_of("stock_history", inventory_transactions=movements) == [
        (1, 1, 1, june(2), 10, 6),
        (2, 1, 1, None, -3, 3),
        (3, 1, 1, june(1), -4, -4),
    ]


def test_month_without_movements_carries_balance_forward(result_of):
    movements = ledger(
        ("purchase", 10, datetime(2025, 4, 30)),
        ("sale", -4, datetime(2025, 4, 1)),
        ("sale", -7, june(30)),
        ("purchase", 5, AS_OF),
    )
    assert result_of("monthly_stock_rollforward", inventory_transactions=movements) == [
        (1, 1, date(2025, 4, 1), 0, 10, 4, 6),
        (1, 1, date(2025, 5, 1), 6, 0, 0, 6),
        (1, 1, date(2025, 6, 1), 6, 0, 7, -1),
    ]


def test_turnover_includes_opening_balance(result_of):
    movements = ledger(("purchase", 10, datetime(2025, 3, 1)), ("sale", -10, june(18)))
    assert result_of("inventory_turnover", inventory_transactions=movements) == [
        (1, 1, approx(780 / 91), 78, 10, approx(7 / 6))
    ]


def test_transfers_match_on_exact_reference_id(result_of):
    legs = [("A", -5), ("A", 5), ("B", -5), ("B", 4), ("C", -2), ("C ", 2), (None, 1)]
    rows = [
        ("transfer_in" if n > 0 else "transfer_out", n, None, reference_id)
        for reference_id, n in legs
    ]
    movements = ledger(*rows, more="reference_id")
    assert result_of("match_transfers", inventory_transactions=movements) == [
        ("A", 1, 5, 5, 2, "balanced"),
        ("B", 1, 5, 4, 2, "mismatch"),
        ("C", 1, 2, None, 1, "out_only"),
        ("C ", 1, None, 2, 1, "in_only"),
    ]


def test_returns_are_allocated_to_sale_in_arrival_order(result_of):
    movements = ledger(
        ("sale", -3, june(10), "SO-1"),
        ("return", 3, june(12), "SO-1"),
        ("return", 1, june(9), "SO-1"),
        ("return", 1, june(9), None),
        ("return", 2, june(9), None),
        more="reference_id",
    )
    assert result_of("match_returns", inventory_transactions=movements) == [
        (2, 3, 3, 2, "matched"),
        (3, 3, 4, -1, "excess"),
        (4, None, 1, None, "no_sale"),
        (5, None, 2, None, "no_sale"),
    ]


def test_gap_over_one_minute_starts_new_retry_chain(result_of):
    rows = [
        ("sale", -1, june(1) + timedelta(seconds=n), "SO-1")
        for n in (0, 60, 120, 181, 181)
    ]
    movements = ledger(*rows, more="reference_id")
    assert result_of("double_booked_movements", inventory_transactions=movements) == [
        (2, 1, 1, -1),
        (3, 2, 1, -1),
        (5, 4, 4, -1),
    ]


def test_ledger_audit_reports_multiple_violations_per_movement(result_of):
    movements = ledger(
        ("sale", -1, AS_OF, 1),
        ("Sale", 1, None, 9),
        ("return", -1, AS_OF + timedelta.resolution, 1),
        ("adjustment", 0, june(1), 2),
        more="inventory_id",
    )
    inventory = make_position_rows("warehouse_id", [1], [2])
    assert result_of(
        "audit_ledger_entries", inventory_transactions=movements, inventory=inventory
    ) == [
        (2, "undated"),
        (2, "unknown_type"),
        (3, "future"),
        (3, "unusual_sign"),
        (4, "position_mismatch"),
        (4, "zero_change"),
    ]


def test_write_offs_of_unknown_products_count_in_units_only(result_of):
    rows = [(-2, "kim", 1), (-1, "kim", 9), (-1, None, 1), (5, "kim", 1)]
    adjustments = [("adjustment", change, june(3), *rest) for change, *rest in rows]
    assert result_of(
        "shrinkage_by_operator",
        inventory_transactions=ledger(*adjustments, more="performed_by product_id"),
        products=rows_with_ids("cost_price", [3]),
    ) == [
        (1, date(2025, 6, 1), "", 1, 1, 3, 0.25),
        (1, date(2025, 6, 1), "kim", 2, 3, 6, 0.75),
    ]


def test_available_stock_flags_low_stock_caused_by_reservations(result_of):
    assert result_of(
        "available_stock",
        inventory=make_position_rows(
            "product_id quantity reserved_qty", (1, 10, 1), (1, 9, 10), (2, 10, 10)
        ),
        products=rows_with_ids("low_stock_threshold", [10]),
    ) == [
        (1, 1, 1, 9, False, True),
        (2, 1, 1, -1, True, False),
        (3, 2, 1, 0, False, False),
    ]


def test_dormant_stock_counts_voided_sale_as_activity(result_of):
    last_sale_at = datetime(2025, 5, 31, 23)
    sales = [
        ("sale", -1, last_sale_at, 1),
        ("sale", 1, june(1), 2),
        ("sale", -1, None, 3),
    ]
    assert result_of(
        "dormant_stock",
        inventory=make_position_rows(
            "warehouse_id quantity", (1, 4), (2, 4), (3, 1), (4, 0)
        ),
        products=rows_with_ids("cost_price", [2]),
        inventory_transactions=ledger(*sales, more="warehouse_id"),
    ) == [(1, 1, 1, 4, last_sale_at, 31, 8), (3, 1, 3, 1, None, None, 2)]


def test_stock_aging_allocates_on_hand_stock_to_latest_receipts(result_of):
    days_ago = {days: AS_OF - timedelta(days) for days in (0, 30, 31, 90, 91)}
    assert result_of(
        "stock_aging",
        inventory=make_position_rows("quantity", [3], [4], [9]),
        inventory_transactions=ledger(
            *(("purchase", 2, ts) for ts in days_ago.values())
        ),
    ) == [
        (1, 3, 2, 1, 0, 0, days_ago[31]),
        (2, 4, 2, 2, 0, 0, days_ago[31]),
        (3, 9, 2, 4, 2, 1, days_ago[91]),
    ]


def test_valuation_rollup_totals_are_consistent_at_every_grain(result_of):
    assert result_of(
        "stock_valuation_rollup",
        warehouses=rows_with_ids("company_id", [7]),
        products=rows_with_ids(
            "category_id cost_price price", (4, 2, 5), (None, None, 3)
        ),
        inventory=make_position_rows("product_id quantity", (1, 10), (2, -1), (3, 99)),
    ) == [
        ("category", 7, None, 4, 1, 20, 50, 0),
        ("category", 7, None, None, 1, 0, -3, 1),
        ("company", 7, None, None, 2, 20, 47, 1),
        ("total", None, None, None, 2, 20, 47, 1),
        ("warehouse", 7, 1, None, 2, 20, 47, 1),
    ]


def test_alert_clears_when_last_sale_leaves_lookback_window(result_of):
    history = result_of(
        "backfill_alert_history",
        warehouses=rows_with_ids("company_id", [7]),
        products=rows_with_ids("is_active low_stock_threshold", (True, 10)),
        inventory_transactions=ledger(
            ("purchase", 10, datetime(2025, 5, 1)),
            ("sale", -1, datetime(2025, 5, 5)),
            ("sale", -1, june(20)),
            ("purchase", 2, june(22)),
        ),
    )
    assert history == [
        (7, date(2025, 6, day), day in (1, 2, 3, 20, 21), day == 20, day in (4, 22))
        for day in range(1, 31)
    ]


def test_average_and_exponentially_smoothed_sales_rates(result_of):
    movements = ledger(
        ("sale", -14, june(1)), ("sale", -7, june(30)), ("sale", -99, AS_OF)
    )
    expected_smoothed_rate = (7 + 14 * 0.7**29) * 0.3 / (1 - 0.7**30)
    assert result_of("smoothed_sales_rate", inventory_transactions=movements) == [
        approx((1, 1, 0.7, 1, 2, expected_smoothed_rate))
    ]


def test_trend_fit_recovers_linear_sales(result_of):
    timestamps = {day: datetime(2025, 4, 1) + timedelta(day) for day in range(91)}
    rising_sales = [("sale", -3 - 2 * day, ts, 1) for day, ts in timestamps.items()]
    constant_sales = [("sale", -3, ts, 2) for ts in timestamps.values()]
    movements = ledger(*rising_sales, *constant_sales, more="warehouse_id")
    assert result_of("fit_sales_trends", inventory_transactions=movements) == [
        approx((1, 1, 2, 185, 1)),
        (1, 2, approx(0), approx(3), None),
    ]


def test_abc_class_boundaries_are_inclusive(result_of):
    sales = [("sale", -1, None, product_id) for product_id in (1, 2, 3, 4)]
    assert result_of(
        "abc_classification",
        products=rows_with_ids("company_id price", (7, 5), (7, 80), (7, 15), (8, -1)),
        inventory_transactions=ledger(*sales, more="product_id"),
    ) == [
        (1, 7, 5, 3, approx(1), "C"),
        (2, 7, 80, 1, approx(0.8), "A"),
        (3, 7, 15, 2, approx(0.95), "B"),
        (4, 8, 0, 1, None, "C"),
    ]


def test_top_sellers_use_line_count_not_units(result_of):
    sales = (
        [("sale", -1, None, 1)] * 195
        + [("sale", 1, None, 2)] * 4
        + [("sale", -999, None, 3)]
    )
    assert result_of(
        "approx_top_sellers",
        warehouses=rows_with_ids("company_id", [7]),
        inventory_transactions=ledger(*sales, more="product_id"),
    ) == [(7, 1, 195, 200), (7, 2, 4, 200)]


def test_threshold_adequacy_uses_peak_lead_time_demand(result_of):
    sales = [(-3, 1), (-2, 2), (-4, 4), (9, 5), (-5, 6)]
    assert result_of(
        "threshold_adequacy",
        products=rows_with_ids("low_stock_threshold", [5]),
        suppliers=rows_with_ids("is_active lead_time_days", (True, 9), (False, 1)),
        product_suppliers=rows_with_ids(
            "product_id supplier_id lead_time_days", (1, 1, 2), (1, 2, 1)
        ),
        inventory_transactions=ledger(
            *(("sale", change, june(day)) for change, day in sales)
        ),
    ) == [(1, 1, 2, 5, date(2025, 6, 2), 5, True)]


def test_margin_uses_latest_received_cost_as_of_sale(result_of):
    order_lines = [(1, 1, 6), (1, 1, 4), (2, 1, 9)]
    assert result_of(
        "margin_at_last_cost",
        products=rows_with_ids("price cost_price", (10, 3)),
        purchase_orders=rows_with_ids(
            "status received_date", ("received", june(5)), ("draft", june(1))
        ),
        purchase_order_items=rows_with_ids("po_id product_id unit_price", *order_lines),
        inventory_transactions=ledger(("sale", -1, june(4)), ("sale", -2, june(5))),
    ) == [(1, date(2025, 6, 1), 3, 30, 11, 0, 19)]


def test_fifo_allocates_later_receipts_to_oversold_units(result_of):
    movements = ledger(
        ("purchase", 3, june(1), "PO-1"),
        ("adjustment", -1, june(2), None),
        ("sale", -3, june(3), None),
        ("purchase", 2, june(4), "PO-1 "),
        ("sale", -4, june(5), None),
        more="reference_id",
    )
    assert result_of(
        "fifo_cost_of_sales",
        products=rows_with_ids("cost_price", [7]),
        purchase_order_items=rows_with_ids(
            "po_id product_id unit_price", (1, 1, 5), (1, 1, 2)
        ),
        inventory_transactions=movements,
    ) == [(3, 3, 11, 0, 2), (5, 4, 7, 3, 1)]


def test_overdue_order_counts_toward_on_order_units_but_not_delivery_date(result_of):
    open_orders = [(1, "submitted", AS_OF + timedelta(days)) for days in (-1, 5)]
    assert result_of(
        "stockout_before_delivery",
        companies=rows_with_ids("name", ["A"]),
        warehouses=rows_with_ids("company_id is_active", (1, True)),
        products=rows_with_ids(
            "company_id is_active low_stock_threshold", (1, True, 10)
        ),
        inventory=make_position_rows("quantity", [4]),
        inventory_transactions=ledger(("sale", -60, june(9))),
        purchase_orders=rows_with_ids(
            "warehouse_id status expected_date", *open_orders
        ),
        purchase_order_items=rows_with_ids(
            "po_id product_id quantity", (1, 1, 20), (2, 1, 30)
        ),
    ) == [(1, 2, 50, "order", 5, 3)]

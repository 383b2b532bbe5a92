"""Test onboarding against hand-computed cases and a sequential reference implementation.

All request bodies in these tests, including the malformed ones, are synthetic.
"""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.onboarding.creation import (
    create_products,
    store_onboarded_products,
)
from tallyhouse.plans.onboarding.dry_runs import (
    create_products_company_scope,
    flag_existing_skus,
    validate_requests,
)
from tallyhouse.plans.onboarding.parsing import parse_product_requests
from tallyhouse.schema import LEDGER
from tallyhouse.sources.store import Store, replace
from tallyhouse.sources.tables import open_tables
from tests.one_by_one import expected_parsed_requests, expected_request_outcomes
from tests.support import (
    assert_same_rows,
    rows_with_ids,
    read_rows,
    sample_folder,
    stop_at_commit,
    values,
)


def make_post_requests(*bodies):
    return [
        {"request_id": request_id, "http_method": "POST", "body": body}
        for request_id, body in enumerate(bodies, start=1)
    ]


EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "{}",
        " { } ",
        "[]",
        "[ ]",
        "0",
        "7",
        "true",
        "null",
        '"text"',
        "{x",
    ],
    *[
        "[1]",
        "[null]",
        '[{"name": "inside"}]',
        '["name", "sku", "price", "warehouse_id"]',
    ],
    *[
        '{"name": "a"} x',
        '{"name": "a"}{"sku": "b"}',
        '{"name": "a"},"end"]',
        '{"a": 1}, 2',
    ],
    *[
        "{'name': 'a'}",
        '{name: "a"}',
        '{"name": "a",}',
        '{"name": "a',
        '{"name": "tab\there"}',
    ],
    *[
        '{"price": NaN}',
        '{"price": Infinity}',
        '{"price": 01}',
        '{"price": .5}',
        '{"price": +1}',
    ],
    *[
        '{"name": "a" /* note */}',
        r'{"name": "\x41"}',
        '\n\t{"name"\r: "spaced"}\n',
        '{"": 1}',
    ],
    '{"name": "first", "name": "last", "price": 1, "price": null}',
    '{"Name": "upper", "extra": {"name": "inner", "name": 2}, "~name": "marked"}',
    '{"n' + chr(92) + 'u0061me": "escaped key"}',
    '{"name": "' + '\\"' * 20_000,
]
EDGE_CASE_VALUES = [
    *[
        "null",
        "true",
        "false",
        "0",
        "-0",
        "7",
        "-7",
        "5.7",
        "-0.5",
        "1e2",
        "1E400",
        "-1E400",
    ],
    *[
        "0.004",
        "0.005",
        "29.995",
        "9999999999.994",
        "9999999999.995",
        str(2**63 - 1),
        str(2**63),
    ],
    *[str(-(2**63)), "9.3e18", "1" * 60, "[]", "[1]", '{"id": 1}'],
    *map(
        json.dumps,
        ["", " ", "7", " +7 ", "007", "5.7", ".5", "7.", ".", "-0.0", "1e2", "1e"],
    ),
    *map(
        json.dumps,
        ["NaN", "Infinity", "-Infinity", "inf", "1f", "1d", "0x1", "1_0", "1,5"],
    ),
    *map(
        json.dumps,
        ["null", "true", "~", "1e-999999999", "1e999999999", "0e999999999", "٣"],
    ),
    *map(
        json.dumps,
        ["0." + "0" * 60 + "1", "1.004" + "9" * 60, "0" * 60 + "5", "--1", "1 2"],
    ),
    *map(json.dumps, ["\xa0straße\x1f\n", 'say "hi" \\', "$1", "📦 ǆ", "x" * 50_000]),
]


def test_parsing_matches_python_on_edge_cases(spark, extracts):
    def make_body(value):
        keys = ["price", "warehouse_id", "initial_quantity"]
        if not isinstance(json.loads(value), float):
            keys += ["name", "sku"]
        return "{" + ", ".join(f'"{key}": {value}' for key in keys) + "}"

    folder = extracts(
        api_requests=make_post_requests(
            *EDGE_CASE_BODIES, *map(make_body, EDGE_CASE_VALUES)
        )
    )
    assert_same_rows(
        parse_product_requests(spark, folder), expected_parsed_requests(folder)
    )


def test_parsing_matches_python_on_sample_data(spark):
    folder = sample_folder("sf0.1")
    assert_same_rows(
        parse_product_requests(spark, folder), expected_parsed_requests(folder)
    )


def test_first_failing_rule_determines_response(spark, extracts):
    cases = [
        (
            {"sku": "\t r-1 ", "initial_quantity": 100},
            201,
            "Product created successfully",
        ),
        ({"name": " ", "price": -1}, 400, "Product name cannot be empty"),
        ({"sku": ""}, 400, "SKU cannot be empty"),
        ({"price": "NaN"}, 400, "Price must be a valid number"),
        ({"price": 0}, 400, "Price must be a positive number"),
        ({"price": "0.004", "warehouse_id": 2.7}, 201, "Product created successfully"),
        ({"warehouse_id": "1.7"}, 400, "warehouse_id must be a positive integer"),
        ({"initial_quantity": None}, 400, "initial_quantity must be a valid integer"),
        ({"initial_quantity": -1}, 400, "initial_quantity cannot be negative"),
        # Failed requests do not reserve their SKU, and a conflict takes precedence over an overflow.
        ({"sku": "DUP", "warehouse_id": 99999}, 404, "Warehouse 99999 not found"),
        ({"sku": "DUP", "price": "1e10"}, 500, "Internal server error"),
        ({"sku": "dup"}, 201, "Product created successfully"),
        (
            {"sku": "DUP", "name": "n" * 256},
            409,
            "A product with SKU 'DUP' already exists",
        ),
        ({"sku": "old-%s"}, 409, "A product with SKU 'OLD-%S' already exists"),
    ]
    base_body = {"name": "Rivet", "sku": "R-2", "price": "29.99", "warehouse_id": 1}
    folder = extracts(
        warehouses=rows_with_ids("company_id is_active", (1, True), (1, False)),
        products=rows_with_ids("company_id sku is_active", (2, "OLD-%S", False)),
        api_requests=make_post_requests(
            *[json.dumps(base_body | case[0]) for case in cases], "{}", '{"sku": 1}'
        ),
    )
    responses = values(
        create_products(spark, folder), "request_id", "status", "message"
    )
    assert [response[1:] for response in responses] == [
        *[case[1:] for case in cases],
        (400, "Request body must be valid JSON"),
        (400, "Missing required fields: name, price, warehouse_id"),
    ]


def test_bulk_creation_matches_sequential_and_is_idempotent(spark, messy, target):
    expected = expected_request_outcomes(messy)
    for _ in range(2):
        assert_same_rows(create_products(spark, messy, target=target), expected)
    store = Store(spark, target)
    created = [r for r in expected if r["status"] == 201]
    assert values(store.read("products"), "id", "sku") == [
        (request["product_id"], request["sku"]) for request in created
    ]
    assert_same_rows(store.read("inventory").select("product_id", "quantity"), created)
    assert LEDGER not in store


def test_ids_do_not_depend_on_slicing(spark, messy, tiny_slices):
    receipts = create_products(spark, messy, sku_scope="company")
    assert_same_rows(receipts, expected_request_outcomes(messy, per_company=True))


def test_company_scope_reports_each_sku_conflict(spark, messy):
    for folder in (messy, sample_folder("sf0.1")):
        expected = expected_request_outcomes(folder, per_company=True)
        assert_same_rows(create_products_company_scope(spark, folder), expected)


def test_dry_runs_predict_rejected_requests(spark, messy):
    outcomes = expected_request_outcomes(messy)
    assert values(validate_requests(spark, messy)) == [
        (
            r["request_id"],
            r["status"] != 400,
            r["message"] if r["status"] == 400 else None,
        )
        for r in outcomes
    ]
    conflicts = [request for request in outcomes if request["status"] == 409]
    assert_same_rows(flag_existing_skus(spark, messy).drop("sku"), conflicts)


def test_target_warehouses_override_source_warehouses(spark, extracts, target):
    bodies = [
        {"name": "Rivet", "sku": warehouse_id, "price": 1, "warehouse_id": warehouse_id}
        for warehouse_id in (1, 2)
    ]
    requests_path = (
        extracts(api_requests=make_post_requests(*map(json.dumps, bodies)))
        + "/api_requests.parquet"
    )
    raw_tables = open_tables(
        spark, extracts(warehouses=rows_with_ids("company_id", [1], [99]))
    )
    Store(spark, target).commit(
        {"warehouses": replace(raw_tables.warehouses.where("company_id = 1"))}
    )
    receipts = create_products(spark, raw_tables, requests=requests_path, target=target)
    assert values(receipts, "request_id", "status") == [(1, 201), (2, 404)]


def test_rejects_unknown_sku_scope(spark, messy):
    with pytest.raises(ValueError, match="sku_scope"):
        create_products(spark, messy, sku_scope="warehouse")


def test_interrupted_backlog_resumes_without_orphans_or_duplicates(
    spark, messy, target
):
    with stop_at_commit(3):
        store_onboarded_products(spark, messy, target=target, loads=2)
    partial_store = Store(spark, target)
    original_rows = {name: read_rows(messy, name) for name in ("products", "inventory")}
    added_counts = {
        partial_store.read(name).count() - len(rows)
        for name, rows in original_rows.items()
    }
    assert len(added_counts) == 1 and added_counts != {0}

    stored = store_onboarded_products(
        spark, messy, target=target, loads=1, rehearse_stop_in=1
    )
    defaults = {
        "product_type": "standard",
        "low_stock_threshold": 10,
        "unit": "pieces",
        "is_active": True,
        "reserved_qty": 0,
        "created_at": datetime(2025, 7, 1),
    }
    created = [
        request | defaults
        for request in expected_request_outcomes(messy)
        if request["status"] == 201
    ]
    assert Decimal("10.00") in {request["price"] for request in created}
    assert_same_rows(stored, created)
    for name, rows in original_rows.items():
        assert_same_rows(
            Store(spark, target).read(name).where(f"id <= {len(rows)}"), rows
        )


def test_creates_one_receipt_and_inventory_row_despite_existing_data(
    spark, extracts, target
):
    folder = extracts(
        warehouses=rows_with_ids("company_id", [1]),
        products=rows_with_ids("sku", ["OLD"]),
        # The second inventory row is an orphan that references the next sequential product id.
        inventory=rows_with_ids("product_id warehouse_id", (1, 1), (2, 1)),
        api_requests=make_post_requests(
            json.dumps({"name": "N", "sku": "NEW", "price": 1, "warehouse_id": 1})
        ),
    )
    create_products(spark, folder, target=target)
    stored = store_onboarded_products(spark, folder, target=target)
    assert values(stored, "sku", "product_id", "inventory_id") == [("NEW", 3, 3)]
    assert values(Store(spark, target).read("receipts"), "request_id", "status") == [
        (1, 201)
    ]

"""Row-by-row Python reference implementation of create requests, used to verify the batch jobs."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

from tallyhouse.statements import load_statement
from tests.support import read_rows, run_sql

FIELDS = (
    "missing",
    "name",
    "sku",
    "price",
    "price_positive",
    "warehouse_id",
    "initial_quantity",
)
NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)", re.ASCII
)


def _decode_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def _parse_text(value):
    return None if isinstance(value, list | dict) else str(value).strip()


def _parse_number(value):
    if isinstance(value, str):
        return (
            Decimal(value.strip()) if NUMBER_PATTERN.fullmatch(value.strip()) else None
        )
    return Decimal(str(value)) if type(value) in (int, float) else None


def _parse_integer(value):
    if isinstance(value, str):
        value = int(value) if re.fullmatch(r"[+-]?[0-9]+", value.strip()) else None
    return (
        int(value)
        if isinstance(value, int | float) and -(2**63) <= value < 2**63
        else None
    )


def _parse_body(body):
    payload = _decode_json(body)
    if not payload or not isinstance(payload, list | dict):
        return {"usable": False, **dict.fromkeys(FIELDS)}
    payload = payload if isinstance(payload, dict) else {}
    missing_fields = [
        key for key in ("name", "sku", "price", "warehouse_id") if key not in payload
    ]
    sku = _parse_text(payload.get("sku", []))
    price = _parse_number(payload.get("price"))
    price_in_range = price is not None and price.copy_abs() < Decimal("9999999999.995")
    return {
        "usable": True,
        "missing": ", ".join(missing_fields) or None,
        "name": _parse_text(payload.get("name", [])),
        "sku": sku and sku.upper(),
        "price": (
            price.quantize(Decimal("0.01"), ROUND_HALF_UP) if price_in_range else None
        ),
        "price_positive": None if price is None else price > 0,
        "warehouse_id": _parse_integer(payload.get("warehouse_id")),
        "initial_quantity": _parse_integer(payload.get("initial_quantity", 0)),
    }


def expected_parsed_requests(folder):
    requests = read_rows(folder, "api_requests")
    bodies = {
        row["request_id"]: row["body"]
        for row in requests
        if row["http_method"] == "POST"
    }
    return [
        {"request_id": req_id, **_parse_body(bodies[req_id])}
        for req_id in sorted(bodies)
    ]


def _request_checks(request, company_id, sku_exists):
    warehouse_id = request["warehouse_id"]
    quantity = request["initial_quantity"]
    yield not request["usable"], 400, "Request body must be valid JSON"
    yield request["missing"], 400, f"Missing required fields: {request['missing']}"
    yield not request["name"], 400, "Product name cannot be empty"
    yield not request["sku"], 400, "SKU cannot be empty"
    yield request["price_positive"] is None, 400, "Price must be a valid number"
    yield not request["price_positive"], 400, "Price must be a positive number"
    yield warehouse_id is None or warehouse_id < 1, 400, "warehouse_id must be a positive integer"
    yield quantity is None, 400, "initial_quantity must be a valid integer"
    yield quantity < 0, 400, "initial_quantity cannot be negative"
    yield company_id is None, 404, f"Warehouse {warehouse_id} not found"
    yield sku_exists, 409, f"A product with SKU '{request['sku']}' already exists"
    too_long = len(request["name"]) > 255 or len(request["sku"]) > 100
    yield too_long or request[
        "price"
    ] is None or quantity >= 2**31, 500, "Internal server error"
    yield True, 201, "Product created successfully"


def _unused_ids(folder, table):
    fk_sql = f"({load_statement('all_foreign_keys')}) keys (child, id, name, parent, parent_id)"
    ids_sql = f"SELECT id FROM {table} UNION SELECT parent_id FROM {fk_sql} WHERE parent = '{table}'"
    return count(max(run_sql(folder, ids_sql)["id"].to_pylist()) + 1)


def expected_request_outcomes(folder, per_company=False):
    """Return each request's response and conflicts, plus the stored fields of created products."""
    company_by_warehouse = {
        row["id"]: row["company_id"] for row in read_rows(folder, "warehouses")
    }
    products = sorted(read_rows(folder, "products"), key=lambda row: -row["id"])
    product_ids = _unused_ids(folder, "products")
    inventory_ids = _unused_ids(folder, "inventory")
    sku_owners = {
        (per_company and row["company_id"], row["sku"]): {
            "conflict_product_id": row["id"]
        }
        for row in products
    }
    outcomes = []
    for request in expected_parsed_requests(folder):
        company_id = company_by_warehouse.get(request["warehouse_id"])
        sku_key = per_company and company_id, request["sku"]
        checks = _request_checks(request, company_id, sku_key in sku_owners)
        status, message = next(response for applies, *response in checks if applies)
        outcome = dict.fromkeys(["product_id", "sku", "warehouse_id", "quantity"])
        outcome |= dict.fromkeys(["conflict_product_id", "conflict_request_id"])
        if status == 409:
            outcome |= sku_owners[sku_key]
        if status == 201:
            sku_owners[sku_key] = {"conflict_request_id": request["request_id"]}
            outcome |= request | {"quantity": request["initial_quantity"]}
            outcome |= {
                "product_id": next(product_ids),
                "inventory_id": next(inventory_ids),
            }
        outcome |= {
            "request_id": request["request_id"],
            "status": status,
            "message": message,
        }
        outcomes.append(outcome | {"company_id": None if status == 400 else company_id})
    return outcomes

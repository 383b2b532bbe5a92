"""Generate small synthetic tables with a high rate of edge cases and data quality issues.

The data includes skewed keys, tied timestamps, timestamps on job-relevant boundaries, duplicate
rows, dangling and cross-tenant foreign keys, null optional values and numbers at their type limits.
All names, addresses and phone numbers are fictitious.
"""

import json
import random
from datetime import datetime, timedelta

INT_MAX = 2**31 - 1
DANGLING_ID = 9_000_000_001

COMPANIES = 9
WAREHOUSES = 12
CATEGORIES = 8
PRODUCTS = 60
SUPPLIERS = 16
ORDERS = 60

EDGE_TIMES = [
    datetime(*boundary) + offset * timedelta.resolution
    for boundary in [
        (2025, 3, 9, 2, 30),
        (2025, 4, 1),
        (2025, 4, 2),
        (2025, 5, 2),
        (2025, 5, 15),
        (2025, 5, 25),
        (2025, 6, 1),
        (2025, 6, 17),
        (2025, 6, 24),
        (2025, 7, 1),
    ]
    for offset in (-1, 0, 0, 1)
]
GAPS = [
    timedelta(seconds=s) for s in (0, 30, 60, 60.000001, 1800, 1800.000001, 7 * 86400)
]
WORDS = ["Red", "red", "bolt", "nut", "ÉCROU", "écrou", "m4", "zinc", "𝔙ee", "Ｚ"]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def key(self, max_id: int) -> int:
        """Return an id up to ``max_id``: 1 about a third of the time, occasionally a dangling id."""
        return self.choices([1, self.randint(1, max_id), DANGLING_ID], [30, 67, 3])[0]

    def flag(self):
        return self.choices([True, False, None], [76, 16, 8])[0]

    def time(self):
        random_time = datetime(2025, 7, 6) - timedelta(
            minutes=int(self.expovariate(1 / 60_000))
        )
        return self.maybe(
            self.choice([random_time, random_time, self.choice(EDGE_TIMES)]), 0.04
        )

    def money(self):
        return self.maybe(
            self.choices([1.25, 2, 19.99, 0, -3.5, 1234.56], [9, 9, 9, 1, 1, 3])[0]
        )

    def label(self, *common_values: str):
        return self.choices([self.choice(common_values), None, "ü" * 256], [94, 3, 3])[
            0
        ]

    def phrase(self) -> str:
        return self.choice([" ", "  ", "\t", "\xa0"]).join(
            self.sample(WORDS, self.randint(0, 7))
        )

    def rows(self, count: int, row_factory) -> list[dict]:
        return [{"id": row_id, **row_factory()} for row_id in range(1, count + 1)]


def _generate_ledger(
    rng: _RandomDataGenerator, inventory: list[dict], order_items: list[dict]
) -> list[dict]:
    multipliers = {
        "sale": -1,
        "purchase": 3,
        "adjustment": -1,
        "transfer_in": 1,
        "transfer_out": -1,
    }
    multipliers |= {"return": 1, "Sale": -1, "sale ": -1}
    rows = []
    while len(rows) < 1200:
        inventory_row = rng.choices([inventory[0], rng.choice(inventory)], [1, 2])[0]
        transaction_type = rng.choices(list(multipliers), [50, 14, 8, 7, 7, 8, 1, 1])[0]
        quantity = rng.choices([rng.randint(1, 9), 0, -3, INT_MAX], [920, 25, 54, 1])[0]
        order_item = rng.choice(
            [x for x in order_items if x["product_id"] == inventory_row["product_id"]]
            or order_items
        )
        reference_ids = {
            "purchase": [f"PO-{order_item['po_id']}"] * 5
            + [f"PO-0{order_item['po_id']}", "PO- 1", "PO-"],
            "transfer_in": ["TR-1", "TR-2", "TR-2 "],
            "transfer_out": ["TR-1", "TR-2", "TR-3"],
        }
        row = {
            "inventory_id": rng.choices(
                [inventory_row["id"], rng.randint(1, 130)], [19, 1]
            )[0],
            "product_id": rng.choices(
                [inventory_row["product_id"], rng.key(PRODUCTS)], [19, 1]
            )[0],
            "warehouse_id": inventory_row["warehouse_id"],
            "transaction_type": transaction_type,
            "quantity_change": min(multipliers[transaction_type] * quantity, INT_MAX),
            "reference_id": rng.label(
                *reference_ids.get(
                    transaction_type, ["", *(f"SO-{n}" for n in range(8))]
                )
            ),
            "performed_by": rng.label("ann", "ann", "Ann", "bo", ""),
            "created_at": rng.time(),
        }
        rows.append(row)
        while row["created_at"] and rng.random() < 0.2:
            row = {**row, "created_at": row["created_at"] + rng.choice(GAPS)}
            if transaction_type == "transfer_out":
                row |= {"transaction_type": "transfer_in", "quantity_change": quantity}
            rows.append(row)
    rng.shuffle(rows)
    rows = [{"id": 2**32 + 3 * i, **row} for i, row in enumerate(rows)]
    return rng.sample(rows + rng.sample(rows, 60) + [rows[5]] * 40, len(rows) + 100)


def _generate_requests(rng: _RandomDataGenerator) -> list[dict]:
    def generate_body() -> str:
        fields = {
            "name": rng.choices(["Rivet", " ", None, 7, "n" * 256], [40, 1, 1, 1, 2])[
                0
            ],
            "sku": rng.choice(
                ["tbd", " TBD", "A-1", "ß-1", *[f"N-{rng.randint(1, 60)}"] * 6]
            ),
            "price": rng.choices(["9.995", 4.5, 0, "1e10", "free"], [20, 20, 1, 2, 1])[
                0
            ],
            "warehouse_id": rng.choices(
                [rng.key(WAREHOUSES), "2", 2.9, "x"], [30, 2, 2, 1]
            )[0],
            "initial_quantity": rng.choices(
                [5, -1, None, 2**31, True], [30, 1, 1, 1, 1]
            )[0],
        }
        payload = json.dumps(
            {key: value for key, value in fields.items() if rng.random() > 0.02}
        )
        return rng.choices([payload, payload[:-3], None], [38, 1, 1])[0]

    def generate_query_param(*common_values: str):
        edge_case_values = ["0", "-1", "x", "", str(2**63 - 1), "9" * 20]
        return rng.choice(
            [*common_values, *common_values, None, None, *edge_case_values]
        )

    rows = []
    for i in range(300):
        request = {"request_id": 2**33 + 2 * i, "received_at": datetime(2025, 6, 30)}
        if rng.random() < 0.5:
            rows.append({**request, "http_method": "POST", "body": generate_body()})
            continue
        params = {
            "company_id": rng.maybe(rng.key(COMPANIES), 0.03),
            "warehouse_arg": rng.choice([None, generate_query_param("1", " 2 ", "3")]),
            "days_arg": rng.choice(
                [None, "1", "+7", "7", "91", "365", "0", "7.5", "99999999"]
            ),
            "page_arg": generate_query_param("1", "02", "3"),
            "per_page_arg": generate_query_param("1", "4", "100", "101"),
        }
        rows.append({**request, "http_method": "GET", **params})
    return rng.sample(rows + rng.sample(rows, 20), len(rows) + 20)


def _generate_bundles(rng: _RandomDataGenerator) -> list[dict]:
    def generate_edge() -> dict:
        bundle_id = rng.randint(2, 30)
        component_ids = [1, bundle_id + rng.randint(1, 25), DANGLING_ID]
        return {
            "bundle_id": bundle_id,
            "component_id": rng.choices(component_ids, [5, 14, 1])[0],
            "quantity": rng.choices([1, 2, 3, 0, -1], [9, 5, 3, 1, 1])[0],
        }

    cyclic_graph_edges = [
        (3, 4),
        (4, 5),
        (5, 3),
        (4, 3),
        (6, 6),
        (5, 7),
        (7, 8),
        (8, 7),
        (2, 3),
    ]
    edges = [
        {"bundle_id": a, "component_id": b, "quantity": 2}
        for a, b in cyclic_graph_edges
    ]
    edges += [generate_edge() for _ in range(55)]
    return [{"id": row_id, **row} for row_id, row in enumerate(edges, start=1)]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    companies = rng.rows(COMPANIES, lambda: {"name": rng.label("Acme")})
    warehouses = rng.rows(
        WAREHOUSES,
        lambda: {
            "company_id": rng.key(COMPANIES - 2),
            "name": rng.label("North", 'Dock "7"\n'),
            "is_active": rng.flag(),
        },
    )
    products = rng.rows(
        PRODUCTS,
        lambda: {
            "company_id": rng.key(COMPANIES - 2),
            "category_id": rng.maybe(rng.key(CATEGORIES), 0.3),
            "name": rng.label(rng.phrase(), rng.phrase(), "red bolt m4 zinc"),
            "sku": rng.label(
                "A-1", " a-1\xa0", "ß-1", "SS-1", " ", f"P-{rng.randint(1, 99)}"
            ),
            "price": rng.money(),
            "cost_price": rng.money(),
            "low_stock_threshold": rng.choice(
                [None, 0, -1, 5, 10, 10, 20, 20, 40, INT_MAX]
            ),
            "is_active": rng.flag(),
            "created_at": rng.choice(
                [datetime(2024, 5, 1), datetime(2024, 5, 1), rng.time()]
            ),
        },
    )
    inventory = rng.rows(
        120,
        lambda: {
            "product_id": rng.key(PRODUCTS),
            "warehouse_id": rng.key(WAREHOUSES),
            "quantity": rng.choices(
                [rng.randint(-2, 30), 0, 400, INT_MAX], [40, 6, 3, 1]
            )[0],
            "reserved_qty": rng.choices([0, 2, 15, -1, -INT_MAX - 1], [30, 9, 9, 1, 1])[
                0
            ],
            "last_counted_at": rng.maybe(rng.time(), 0.3),
            "updated_at": rng.time(),
        },
    )
    companies[0] |= {"name": "Acme"}
    warehouses[0] |= {"company_id": 1, "name": "Main", "is_active": True}
    products[0] |= {
        "company_id": 1,
        "category_id": None,
        "name": "Best seller",
        "sku": "B-1",
    }
    products[0] |= {
        "price": 5,
        "cost_price": 2.5,
        "low_stock_threshold": 20,
        "is_active": True,
    }
    inventory[0] |= {
        "product_id": 1,
        "warehouse_id": 1,
        "quantity": 3,
        "reserved_qty": 0,
    }
    order_items = rng.rows(
        150,
        lambda: {
            "po_id": rng.key(ORDERS),
            "product_id": rng.key(PRODUCTS // 2),
            "quantity": rng.choices([rng.randint(1, 12), 0, -4], [18, 1, 1])[0],
            "unit_price": rng.money(),
        },
    )
    return {
        "companies": companies,
        "warehouses": warehouses,
        "product_categories": rng.rows(
            CATEGORIES,
            lambda: {
                "company_id": rng.key(COMPANIES),
                "name": rng.label(
                    "Tools", " tools", "Parts", " MISC ", "Misc", "misc\t"
                ),
            },
        ),
        "products": products,
        "product_bundles": _generate_bundles(rng),
        "suppliers": rng.rows(
            SUPPLIERS,
            lambda: {
                "company_id": rng.choice([1, rng.key(COMPANIES)]),
                "name": rng.label("Alder", "alder", "𝔙ine", "Ｚed"),
                "contact_email": rng.label(
                    "a@x.example", " A@X.example", "b@x.example", "n/a"
                ),
                "contact_phone": rng.label(
                    "555-0100", "(555) 0100", "555 0101", "123", "n/a"
                ),
                "lead_time_days": rng.choice([None, 3, 3, 7, 0, -2, 45, INT_MAX]),
                "is_active": rng.flag(),
            },
        ),
        "product_suppliers": rng.rows(
            110,
            lambda: {
                "product_id": rng.key(PRODUCTS),
                "supplier_id": rng.key(SUPPLIERS),
                "supply_price": rng.money(),
                "lead_time_days": rng.choice([None, None, None, 0, 4, 20]),
                "is_preferred": rng.choice([True, False, False, None]),
            },
        ),
        "inventory": inventory,
        "inventory_transactions": _generate_ledger(rng, inventory, order_items),
        "purchase_orders": rng.rows(
            ORDERS,
            lambda: {
                "company_id": rng.key(3),
                "supplier_id": rng.key(SUPPLIERS // 2),
                "warehouse_id": rng.key(WAREHOUSES),
                "status": rng.label(
                    "received", "received", "submitted", "draft", "Received"
                ),
                "total_amount": rng.money(),
                "order_date": rng.time(),
                "expected_date": rng.time(),
                "received_date": rng.time(),
            },
        ),
        "purchase_order_items": order_items,
        "api_requests": _generate_requests(rng),
    }

"""Tests for the tables the integrity jobs write. Their reference SQL covers the return values."""

import json
from collections import Counter

from tallyhouse.plans.integrity.deletes import (
    BLOCKED_PRODUCTS,
    cascade_delete_products,
    detach_categories,
    purge_tenants,
)
from tallyhouse.plans.integrity.quarantine import (
    QUARANTINE,
    load_tables_with_quarantine,
)
from tallyhouse.schema import LEDGER, TABLES
from tallyhouse.sources.store import Store
from tallyhouse.statements import load_statement
from tests.support import (
    assert_same_rows,
    rows_with_ids,
    read_rows,
    collect_records,
    run_sql,
    stop_at_commit,
    values,
)

ROW_CLASSIFICATIONS = ("repeated", "invalid", "orphan", "duplicate", "loaded")


def classify_rows(folder):
    """Classify rows one at a time, parent tables first, using the rules in the reference SQL."""

    def run_query(name):
        return [
            tuple(row.values())
            for row in run_sql(folder, load_statement(name)).to_pylist()
        ]

    invalid = {
        row[:2] for row in run_query("audit_row_rules") + run_query("audit_type_bounds")
    }
    unique_keys = {row[:2]: (row[0], *row[2:]) for row in run_query("all_unique_keys")}
    parents = {}
    for table, row_id, _, parent, parent_id, _ in run_query("all_foreign_keys"):
        parents.setdefault((table, row_id), set()).add((parent, parent_id))

    seen = set()
    loaded = set()
    used_unique_keys = set()
    for table in TABLES:
        for row in sorted(read_rows(folder, table), key=lambda row: row["id"]):
            row_key = table, row["id"]
            conditions = [
                row_key in seen,
                row_key in invalid,
                not parents.get(row_key, set()) <= loaded,
                unique_keys.get(row_key, row_key) in used_unique_keys,
                True,
            ]
            status = ROW_CLASSIFICATIONS[conditions.index(True)]
            seen.add(row_key)
            if status == "loaded":
                loaded.add(row_key)
                used_unique_keys.add(unique_keys.get(row_key, row_key))
            yield table, status, row


def expected_counts(classified):
    counts = Counter((table, status) for table, status, _ in classified)
    return [
        {
            "table_name": table,
            "read_rows": sum(counts[table, status] for status in ROW_CLASSIFICATIONS),
            **{
                f"{status}_rows": counts[table, status]
                for status in ROW_CLASSIFICATIONS
            },
        }
        for table in TABLES
    ]


def test_load_classifies_every_row_and_writes_clean_tables(spark, messy, target):
    classified = list(classify_rows(messy))
    assert {status for _, status, _ in classified} == set(ROW_CLASSIFICATIONS)
    counts_df = load_tables_with_quarantine(spark, messy, target=target)
    assert_same_rows(counts_df, expected_counts(classified))

    store = Store(spark, target)
    loaded = [entry for entry in classified if entry[1] == "loaded"]
    for name in TABLES:
        rows = [row for table, _, row in loaded if table == name]
        assert_same_rows(store.read(name).drop("movement_date"), rows)
    quarantined = collect_records(store.read(QUARANTINE))
    assert {
        (r["table_name"], r["row_id"], r["reason"]): r["row_count"] for r in quarantined
    } == (
        Counter(
            (table, row["id"], status)
            for table, status, row in classified
            if status != "loaded"
        )
    )
    for row in quarantined:
        assert row["rules"] and json.loads(row["record"])["id"] == row["row_id"]
    assert_same_rows(
        load_tables_with_quarantine(spark, target), expected_counts(loaded)
    )


def write_three_tenants(extracts):
    """Write three tenants: 1 is active, 2 is inactive and deletable, 3 is inactive with an order."""
    return extracts(
        companies=rows_with_ids("name", ["Trading"], ["Idle"], ["Idle with an order"]),
        warehouses=rows_with_ids(
            "company_id is_active", (1, True), (2, False), (3, None)
        ),
        product_categories=rows_with_ids(
            "company_id name", (1, "Tools"), (2, " MISC ")
        ),
        products=rows_with_ids(
            "company_id category_id is_active",
            (1, 2, True),
            (2, 2, False),
            (3, 1, False),
        ),
        product_bundles=rows_with_ids(
            "bundle_id component_id quantity", (1, 2, 1), (1, 3, 1)
        ),
        suppliers=rows_with_ids("company_id", [1], [2]),
        product_suppliers=rows_with_ids(
            "product_id supplier_id", (1, 1), (1, 2), (2, 1)
        ),
        inventory=rows_with_ids("product_id warehouse_id", (1, 1), (2, 2), (3, 3)),
        inventory_transactions=rows_with_ids(
            "inventory_id product_id warehouse_id", (1, 1, 1), (2, 2, 2), (3, 3, 3)
        ),
        purchase_orders=rows_with_ids("company_id supplier_id warehouse_id", (3, 1, 1)),
        purchase_order_items=rows_with_ids("po_id product_id", (1, 3)),
    )


def stored_ids(store):
    return {
        t: [i for (i,) in values(store.read(t), "id")] for t in TABLES if t in store
    }


def test_purge_writes_remaining_rows_after_failed_commit(spark, extracts, target):
    folder = write_three_tenants(extracts)
    with stop_at_commit(1):
        purge_tenants(spark, folder, target=target)
    assert stored_ids(Store(spark, target)) == {}

    outcomes_df = purge_tenants(spark, folder, target=target)
    assert values(outcomes_df, "company_id", "outcome") == [
        (2, "deleted"),
        (3, "blocked"),
    ]
    store = Store(spark, target)
    assert stored_ids(store) == {
        **dict.fromkeys(
            ["companies", "warehouses", "products", "inventory", LEDGER], [1, 3]
        ),
        **dict.fromkeys(["product_categories", "suppliers", "product_suppliers"], [1]),
        **dict.fromkeys(["purchase_orders", "purchase_order_items"], [1]),
        "product_bundles": [2],
    }
    assert values(store.read("products"), "id", "category_id") == [(1, None), (3, 1)]


def test_cascade_delete_writes_affected_tables_and_blocked_products(
    spark, extracts, target
):
    cascade_delete_products(spark, write_three_tenants(extracts), target=target)
    store = Store(spark, target)
    assert stored_ids(store) == {
        **dict.fromkeys(["products", "inventory", LEDGER], [1, 3]),
        "product_bundles": [2],
        "product_suppliers": [1, 2],
    }
    assert values(store.read(BLOCKED_PRODUCTS)) == [(3, 1)]


def test_detach_categories_keeps_products_and_is_idempotent(spark, extracts, target):
    folder = write_three_tenants(extracts)
    detach_categories(spark, folder, target=target)
    rerun_df = detach_categories(spark, target, target=target)
    assert values(rerun_df) == [(1, None, False), (2, None, False), (3, 1, False)]
    store = Store(spark, target)
    assert values(store.read("product_categories"), "id") == [(1,)]
    assert_same_rows(
        store.read("products").drop("category_id"), read_rows(folder, "products")
    )

"""Test that jobs run in sequence on a shared store neither lose nor duplicate data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.plans.integrity import tenants
from tallyhouse.plans.integrity.tenants import HELD_ROWS, open_tenant
from tallyhouse.schema import LEDGER, TABLES
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import open_for_update, open_tables, mark_ids_unique
from tests.support import rows_with_ids, stop_at_commit, values

MOVEMENT_COLUMNS = (
    "inventory_id product_id warehouse_id transaction_type quantity_change created_at"
)
POSTED = datetime(2025, 6, 10)
LATER = datetime(2025, 6, 20)
MOVEMENTS = rows_with_ids(
    MOVEMENT_COLUMNS,
    (1, 1, 1, "sale", -3, LATER),
    (2, 2, 2, "sale", -1, POSTED),
    (3, 3, 1, "sale", -1, POSTED),
    (1, 1, 1, "sale", -2, LATER),
)


@pytest.fixture
def two_tenants(extracts):
    """Build extracts where tenant 2 is idle, product 3 is discontinued and supplier 2 is invalid."""
    body = {
        "name": "New",
        "sku": "N",
        "price": 1,
        "warehouse_id": 1,
        "initial_quantity": 5,
    }
    return extracts(
        companies=rows_with_ids("name", ["Trading"], ["Idle"]),
        warehouses=rows_with_ids(
            "company_id name is_active", (1, "A", True), (2, "B", False)
        ),
        product_categories=rows_with_ids("company_id name", (1, "Misc")),
        products=rows_with_ids(
            "company_id category_id name sku price low_stock_threshold is_active",
            (1, 1, "Bolt", "B", 5, 10, True),
            (2, None, "Nut", "T", 5, 0, True),
            (1, None, "Old", "O", 5, 10, False),
        ),
        suppliers=rows_with_ids(
            "company_id name is_active", (1, "Vendor", True), (1, None, True)
        ),
        product_suppliers=rows_with_ids(
            "product_id supplier_id supply_price", (1, 1, 2)
        ),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity reserved_qty updated_at",
            *[
                (product_id, warehouse_id, 11, 0, POSTED)
                for product_id, warehouse_id in ((1, 1), (2, 2), (3, 1))
            ],
        ),
        inventory_transactions=MOVEMENTS[:3] + MOVEMENTS[:1],
        api_requests=[
            {"request_id": 1, "http_method": "POST", "body": json.dumps(body)}
        ],
    )


def collect_ids(df):
    return [row_id for (row_id,) in values(df, "id")]


def assert_declared_types(tables):
    for name, table in TABLES.items():
        expected_dtypes = [
            (field.name, field.type.simpleString()) for field in table.fields
        ]
        assert tables[name].select(table.columns).dtypes == expected_dtypes


@pytest.mark.parametrize("in_place", [True, False])
def test_chained_jobs_keep_store_consistent(
    spark, two_tenants, deliver, target, in_place
):
    source = two_tenants
    target = two_tenants if in_place else target
    for job_name in (
        "load_tables_with_quarantine",
        "create_products",
        "stream_ingest_ledger",
        "post_movements_to_stock",
        "detach_categories",
        "cascade_delete_products",
        "purge_tenants",
    ):
        options = (
            {"feed": deliver(MOVEMENTS[2:])} if job_name.startswith("stream") else {}
        )
        JOBS[job_name](spark, source, target=target, **options)

    tables = open_tables(spark, target)
    assert [
        collect_ids(tables[name]) for name in ("products", "inventory", LEDGER)
    ] == [[1, 4]] * 3
    assert (collect_ids(tables.companies), collect_ids(tables.product_categories)) == (
        [1],
        [],
    )
    assert_declared_types(tables)
    alerts = JOBS["low_stock_alerts"](spark, target)
    assert values(alerts, "product_id", "current_stock", "days_until_stockout") == [
        (1, 6, 36)
    ]


@pytest.mark.parametrize("in_place", [True, False])
def test_ingest_appends_to_extracted_ledger(spark, extracts, deliver, target, in_place):
    source = extracts(inventory_transactions=MOVEMENTS[:3])
    target = source if in_place else target
    feed = deliver(MOVEMENTS[2:] if in_place else MOVEMENTS[3:])
    JOBS["stream_ingest_ledger"](spark, source, feed=feed, target=target)
    assert collect_ids(open_for_update(spark, source, target)[0].ledger) == [1, 2, 3, 4]


def test_deleted_product_id_is_not_reused(spark, two_tenants):
    JOBS["cascade_delete_products"](spark, two_tenants, target=two_tenants)
    receipts = JOBS["create_products"](spark, two_tenants, target=two_tenants)
    assert values(receipts, "product_id") == [(4,)]


def test_ledger_marked_unique_is_deduplicated_after_union(spark, extracts):
    ledger = open_tables(spark, extracts(inventory_transactions=MOVEMENTS[:1])).ledger
    sales = JOBS["recent_sales"](spark, {LEDGER: mark_ids_unique(ledger).union(ledger)})
    assert values(sales, "total_sold") == [(3,)]


def test_nightly_run_is_idempotent_when_interrupted_after_each_stage(
    spark, two_tenants, target
):
    def run_nightly(**options):
        return values(
            JOBS["nightly_replenishment"](spark, two_tenants, target=target, **options)
        )

    # Each interruption occurs after a stage commits but before it is marked as complete.
    for commit_number in (3, 3, 3, 3):
        with stop_at_commit(commit_number, committed=True):
            run_nightly()
    expected = [
        (1, 1, 3, 24, 1, 1, 1, 1, Decimal(10)),
        (2, 0, 1, 11, 0, None, 0, 0, Decimal(0)),
    ]
    assert run_nightly() == run_nightly() == expected
    assert_declared_types(open_tables(spark, target))
    with pytest.raises(ValueError, match="new target"):
        run_nightly(as_of=datetime(2025, 7, 2))


def test_tenant_split_holds_back_cross_tenant_references(spark, extracts, target):
    folder = extracts(
        companies=rows_with_ids("name", ["One"], ["Two"]),
        warehouses=rows_with_ids("company_id", [1], [2], [9]),
        product_categories=rows_with_ids("company_id", [2]),
        products=rows_with_ids("company_id category_id", (1, None), (2, 1), (1, 1)),
        inventory=rows_with_ids(
            "product_id warehouse_id", (1, 1), (2, 2), (3, 1), (8, 1)
        ),
        inventory_transactions=MOVEMENTS * 2,
    )
    for _ in range(2):
        JOBS["split_tenants"](spark, folder, target=target)
    assert values(Store(spark, target).read(HELD_ROWS).drop("record")) == [
        ("inventory", 3, 1, "held_back:product_id"),
        ("inventory", 4, 1, "missing:product_id"),
        (LEDGER, 3, 1, "held_back:inventory_id"),
        ("products", 3, 1, "other_tenant:category_id"),
        ("warehouses", 3, None, "no_owner"),
    ]
    tenant = open_tenant(spark, target, 1)
    assert (
        collect_ids(tenant.companies),
        collect_ids(tenant.ledger),
        collect_ids(tenant.suppliers),
    ) == ([1], [1, 4], [])
    assert JOBS["audit_foreign_keys"](spark, tenant).isEmpty()


def test_tenant_split_file_count_scales_with_rows_not_tenants(
    spark, extracts, target, monkeypatch
):
    monkeypatch.setattr(tenants, "GROUP_ROWS", 25)
    company_ids = range(1, 61)
    folder = extracts(
        companies=rows_with_ids("name", *[["Shop"] for _ in company_ids]),
        warehouses=rows_with_ids(
            "company_id", *[[company_id] for company_id in company_ids] * 2
        ),
    )
    counts = JOBS["split_tenants"](spark, folder, target=target)
    table_sizes = [("companies", 1, 0), ("warehouses", 2, 0)]
    assert values(counts) == [
        (company_id, *size) for company_id in company_ids for size in table_sizes
    ]
    assert len(list(Path(target).glob("tenants-*/warehouses/*/*.parquet"))) == 5
    for company_id in (1, 17, 60):
        warehouses = open_tenant(spark, target, company_id).warehouses
        assert (collect_ids(warehouses), len(warehouses.inputFiles())) == (
            [company_id, company_id + 60],
            1,
        )
        assert warehouses.columns == TABLES["warehouses"].columns
    assert collect_ids(open_tenant(spark, target, 61).warehouses) == []


def test_ledger_corrections_are_traceable_and_idempotent(spark, extracts, target):
    duplicate_sales = [(1, 1, 1, "sale", -2, POSTED, "SO-1")] * 2
    folder = extracts(
        inventory=rows_with_ids(
            "product_id warehouse_id quantity updated_at", (1, 1, 7, POSTED)
        ),
        inventory_transactions=rows_with_ids(
            f"{MOVEMENT_COLUMNS} reference_id", *duplicate_sales
        )
        + MOVEMENTS[3:],
    )
    with stop_at_commit(1):
        JOBS["book_ledger_corrections"](spark, folder, target=target)
    for expected_count in (2, 0):
        assert (
            JOBS["book_ledger_corrections"](spark, folder, target=target).count()
            == expected_count
        )
    tables = open_for_update(spark, folder, target)[0]
    assert values(
        tables.ledger.where("id > 4"), "id", "reference_id", "quantity_change"
    ) == [
        (5, "balancing-1", 9),
        (6, "reversal-2", 2),
    ]
    assert_declared_types(tables)

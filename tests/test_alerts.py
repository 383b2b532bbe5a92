"""Alert tests with hand-computed results. The lookback window is 2024-01-01 to 2024-01-31."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tallyhouse.plans.alerts.history import merge_alert_state
from tallyhouse.plans.alerts.low_stock import low_stock_alerts
from tallyhouse.plans.alerts.report import (
    export_alert_pages,
    get_export_folder,
    low_stock_report,
)
from tallyhouse.plans.alerts.requests import answer_alert_requests
from tallyhouse.sources.store import Store
from tallyhouse.statements import load_statement
from tests.support import (
    rows_with_ids,
    read_rows,
    collect_records,
    run_sql,
    values,
    write_tables,
)

AS_OF = datetime(2024, 1, 31)
CUTOFF = datetime(2024, 1, 1)
MID = datetime(2024, 1, 15)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        companies=rows_with_ids("name", ["One"], ["Two"], ["No sites"]),
        warehouses=rows_with_ids(
            "company_id name is_active",
            (1, "Main", True),
            (1, "Closed", False),
            (2, "Far", True),
        ),
        products=rows_with_ids(
            "name low_stock_threshold is_active",
            ("Anchor", 20, True),
            ("Bolt", 22, True),
            ("Clamp", 10, True),
            ("Dowel", 10, True),
            ("Eyelet", 10, True),
            ("Flange", None, True),
            ("Gasket", 0, True),
            ("Hinge", 10, False),
            ("Insert", 10, True),
            ("Joint", 10, True),
            ("Knob", 10, True),
        ),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity reserved_qty",
            *[(1, 1, 10, 0), (1, 2, 2, 0), (2, 1, 11, 0), (3, 1, 0, 0), (4, 1, 3, 0)],
            *[(5, 1, 10, 9), (6, 1, 1, 0), (7, 1, 0, 0), (8, 1, 1, 0), (9, 1, 1, 0)],
            *[(10, 1, 9, 0), (11, 3, 1, 0)],
        ),
        inventory_transactions=rows_with_ids(
            "product_id warehouse_id transaction_type quantity_change created_at",
            (1, 1, "sale", -30, MID),
            (1, 1, "sale", -20, MID),
            (1, 2, "sale", -3, MID),
            (2, 1, "sale", -11, CUTOFF),
            (3, 1, "sale", -4, MID),
            (4, 1, "sale", -5, MID),
            (4, 1, "sale", 5, MID),
            *[(product_id, 1, "sale", -1, MID) for product_id in (5, 6, 7, 8)],
            (9, 1, "sale", -1, CUTOFF - timedelta.resolution),
            (9, 1, "transfer_out", -1, MID),
            (10, 1, "sale", -30, datetime(2024, 2, 15)),
            (11, 3, "sale", -15, MID),
        ),
        suppliers=rows_with_ids(
            "name lead_time_days is_active",
            ("Alder", 9, True),
            ("Birch", 3, True),
            ("Cedar", None, True),
            ("Dogwood", 1, False),
            ("Aspen", 3, True),
        ),
        product_suppliers=rows_with_ids(
            "product_id supplier_id is_preferred lead_time_days",
            *[(1, 1, True, None), (1, 2, False, None)],
            *[(2, 1, False, 1), (2, 2, False, None), (2, 3, False, None)],
            (3, 4, True, None),
            *[(4, 2, True, None), (4, 3, None, None)],
            *[(10, 2, True, None), (10, 5, True, None)],
        ),
        api_requests=[
            {
                "request_id": request_id,
                "http_method": "GET",
                "company_id": 1,
                "days_arg": str(days),
            }
            for request_id, days in enumerate([30, 31], start=1)
        ],
    )


def test_alerts_are_ranked_with_days_until_stockout_and_supplier(spark, shop):
    alerts_df = low_stock_alerts(spark, shop, as_of=AS_OF)
    columns = ["product_name", "warehouse_id", "days_until_stockout", "supplier_name"]
    assert values(alerts_df, "company_id", "alert_rank", *columns) == [
        # Out of stock; its only supplier is inactive.
        (1, 1, "Clamp", 1, 0, None),
        # Inactive warehouses also raise alerts; is_preferred takes precedence over lead time.
        (1, 2, "Anchor", 2, 20, "Alder"),
        # Net sales are zero; a null is_preferred sorts ahead of true.
        (1, 3, "Dowel", 1, None, "Cedar"),
        (1, 4, "Anchor", 1, 6, "Alder"),
        # The cutoff is inclusive; 11 / (11 / 30) is just above 30 in floating point;
        # per-product lead time overrides are ignored.
        (1, 5, "Bolt", 1, 31, "Birch"),
        # Future-dated sales are included; supplier name is the tiebreaker for equal lead times.
        (1, 6, "Joint", 1, 9, "Aspen"),
        (2, 1, "Knob", 3, 2, None),
    ]


@pytest.mark.parametrize(
    "options, expected",
    [
        (
            {"company_id": 1, "per_page": 4, "page": 2},
            [(["Bolt", "Joint"], 6, 2, 4, 2)],
        ),
        ({"company_id": 1, "per_page": 4, "page": 3}, [([], 6, 3, 4, 2)]),
        (
            {"company_id": 2, "per_page": 101, "page": 0, "days": 0},
            [(["Knob"], 1, 1, 50, 1)],
        ),
        ({"company_id": 2, "days": 10**12}, [(["Knob"], 1, 1, 50, 1)]),
        ({"company_id": 1, "warehouse_id": 2}, [(["Anchor"], 1, 1, 50, 1)]),
        ({"company_id": 1, "warehouse_id": 3}, [([], 0, 1, 50, 0)]),
        ({"company_id": 99}, []),
    ],
)
def test_report_pagination(spark, shop, options, expected):
    report_df = low_stock_report(spark, shop, as_of=AS_OF, **options)
    columns = ["alerts.product_name", "total_alerts", "page", "per_page", "total_pages"]
    assert values(report_df, *columns) == expected


def test_timezone_aware_as_of_must_be_utc(spark, shop):
    assert low_stock_alerts(spark, shop, as_of=AS_OF.replace(tzinfo=UTC)).count() == 7
    with pytest.raises(ValueError, match="UTC"):
        low_stock_alerts(
            spark, shop, as_of=datetime.fromisoformat("2024-01-31T00:00+02:00")
        )


def test_request_lookback_preserves_time_of_day(spark, shop):
    responses_df = answer_alert_requests(spark, shop, as_of=AS_OF + timedelta(hours=9))
    assert set(values(responses_df, "days", "total_alerts")) == {(30, 5), (31, 7)}


def expected_pages(folder, per_page):
    """Yield each tenant's report pages by paginating the reference SQL's alerts in Python."""
    alerts = (
        run_sql(folder, load_statement("low_stock_alerts"))
        .sort_by("alert_rank")
        .to_pylist()
    )
    for company in read_rows(folder, "companies"):
        records = [
            as_record(alert) for alert in alerts if alert["company_id"] == company["id"]
        ]
        pages = [
            records[start : start + per_page]
            for start in range(0, len(records), per_page)
        ]
        for page_number, page in enumerate(pages or [[]], start=1):
            yield {
                "company_id": company["id"],
                "alerts": page,
                "total_alerts": len(records),
                "page": page_number,
                "per_page": per_page,
                "total_pages": len(pages),
            }


def as_record(alert):
    drop_prefixes = ("company_id", "alert_rank", "inventory_id", "supplier_")
    supplier = {
        "id": alert["supplier_id"],
        "name": alert["supplier_name"],
        "contact_email": alert["supplier_email"],
    }
    record = {
        name: value
        for name, value in alert.items()
        if not name.startswith(drop_prefixes)
    }
    return {**record, "supplier": None if supplier["id"] is None else supplier}


def test_report_returns_first_page_for_each_tenant(spark, messy):
    report = collect_records(
        low_stock_report(spark, messy, per_page=4).orderBy("company_id")
    )
    assert report == [page for page in expected_pages(messy, 4) if page["page"] == 1]


def test_export_round_trips_and_rerun_leaves_no_stale_pages(spark, messy, target):
    for per_page in (2, 25):
        exported_df = export_alert_pages(spark, messy, target=target, per_page=per_page)
        rows = collect_records(exported_df.orderBy("company_id", "page"))
        pages = list(expected_pages(messy, per_page))
        assert [json.loads(row["document"]) for row in rows] == pages
        assert spark.read.json(get_export_folder(Store(spark, target))).count() == len(
            pages
        )
        for row, page in zip(rows, pages):
            assert row["product_ids"] == [
                alert["product_id"] for alert in page["alerts"]
            ]
            assert row["without_supplier"] == sum(
                not a["supplier"] for a in page["alerts"]
            )


def test_alert_state_tracks_alert_lifecycle(spark, extracts, target):
    def run_merge(day, quantity):
        folder = extracts(
            warehouses=rows_with_ids("company_id", [1]),
            products=rows_with_ids("low_stock_threshold is_active", (10, True)),
            inventory=rows_with_ids(
                "product_id warehouse_id quantity", (1, 1, quantity)
            ),
            inventory_transactions=rows_with_ids(
                "product_id warehouse_id transaction_type quantity_change created_at",
                (1, 1, "sale", -1, MID),
            ),
        )
        state_df = merge_alert_state(
            spark, folder, target=target, as_of=jan(day), days_back=[0]
        )
        return values(state_df, "state", "opened_at", "resolved_at", "last_stock")

    def jan(day):
        return datetime(2024, 1, day)

    assert run_merge(20, quantity=5) == [("new", jan(20), None, 5)]
    assert run_merge(20, quantity=5) == [("new", jan(20), None, 5)]
    assert run_merge(21, quantity=4) == [("ongoing", jan(20), None, 4)]
    assert run_merge(22, quantity=50) == [("resolved", jan(20), jan(22), 4)]
    assert run_merge(23, quantity=50) == [("resolved", jan(20), jan(22), 4)]
    assert run_merge(24, quantity=1) == [("new", jan(24), None, 1)]

"""Check that each job with a reference SQL statement matches it in both rows and data types."""

import math

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.operators import joins
from tallyhouse.plans.alerts import requests
from tallyhouse.schema import LEDGER
from tallyhouse.sources.scratch import materialize
from tallyhouse.statements import has_statement, load_statement
from tests.messy import generate_messy_tables
from tests.support import assert_same_rows, run_sql, sample_folder, values, write_tables

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
# test_streams.py compares streaming jobs with their SQL under tougher delivery conditions.
BATCH_JOBS = [name for name in JOBS_WITH_SQL if not name.startswith("stream_")]

ORDER_SENSITIVE_JOBS = [
    "low_stock_alerts",
    "answer_alert_requests",
    "stock_history",
    "stockout_episodes",
    "match_returns",
    "double_booked_movements",
    "ledger_arrival_delays",
    "stock_aging",
    "stocktake_plan",
    "abc_classification",
    "purchase_price_history",
    "upsert_supply_prices",
    "draft_reorders",
    "rebalance_stock",
    "margin_at_last_cost",
    "fifo_cost_of_sales",
    "buildable_bundles",
]

MANY_TO_MANY_JOBS = [
    "answer_alert_requests",
    "frequent_baskets",
    "near_duplicate_products",
    "buildable_bundles",
    "component_demand",
    "bundle_component_alerts",
    "deduct_bundle_sales",
]

ALWAYS_EMPTY = [
    "low_stock_report",
    "alert_replies",
    "store_onboarded_products",
    "audit_foreign_keys",
    "book_ledger_corrections",
    "refresh_daily_sales",
    "stream_ingest_ledger",
    "stream_low_stock_alerts",
]


def assert_matches_statement(spark, job_name, source_dir):
    expected = run_sql(source_dir, load_statement(job_name))
    assert expected.num_rows, "these tables give the job nothing to find"
    assert_same_rows(JOBS[job_name](spark, source_dir), expected)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_on_messy_tables(spark, messy, name):
    assert_matches_statement(spark, name, messy)


@pytest.mark.parametrize("name", ORDER_SENSITIVE_JOBS)
def test_matches_sql_when_hot_keys_are_split(spark, messy, tiny_slices, name):
    assert_matches_statement(spark, name, messy)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write the messy tables plus near-duplicate product names and orders with identical items."""
    tables = generate_messy_tables(seed=1)
    words = "one two three four five six seven eight nine ten".split()
    product_names = [
        " ".join(word for word in words if word != omitted) for omitted in words
    ]
    sale = {"warehouse_id": 1, "transaction_type": "sale", "quantity_change": -1}
    extra_rows = {
        "products": [{"company_id": 1, "name": name} for name in product_names],
        LEDGER: [
            sale | {"product_id": n % 6, "reference_id": f"ALL-{n // 6}"}
            for n in range(36)
        ],
    }
    for table, rows in extra_rows.items():
        tables[table] = [
            *tables[table],
            *(row | {"id": 2**50 + n} for n, row in enumerate(rows)),
        ]
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.mark.parametrize("name", MANY_TO_MANY_JOBS)
def test_matches_sql_with_tiled_many_to_many_joins(spark, crowded, monkeypatch, name):
    grid_dfs = []

    def materialize_spy(df):
        grid_dfs.append(materialize(df))
        return grid_dfs[-1]

    monkeypatch.setattr(joins, "TILE_ROWS", 1)
    monkeypatch.setattr(joins, "materialize", materialize_spy)
    monkeypatch.setattr(requests, "RUN_LENGTH", 3)
    assert_matches_statement(spark, name, crowded)
    assert (
        max(
            math.prod(shape)
            for grid_df in grid_dfs
            for (shape,) in values(grid_df, "_grid")
        )
        > 1
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, name):
    assert_matches_statement(spark, name, sample_folder("sf0.01"))


def mark_thorough_except(default_jobs):
    return [
        pytest.param(job, marks=() if job in default_jobs else pytest.mark.thorough)
        for job in JOBS
    ]


@pytest.mark.parametrize("name", mark_thorough_except(ALWAYS_EMPTY))
def test_handles_empty_tables(spark, extracts, name):
    rows = JOBS[name](spark, extracts()).collect()
    assert len(rows) == (11 if name == "load_tables_with_quarantine" else 0)

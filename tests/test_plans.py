"""Test the physical plan properties that determine whether the jobs scale."""

import re
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.alerts.low_stock import (
    attach_supplier,
    get_open_alerts,
    scope_tables,
)
from tallyhouse.plans.alerts.views import recent_sales
from tallyhouse.plans.integrity.audits import audit_foreign_keys
from tallyhouse.plans.integrity.deletes import blocked_deletes
from tallyhouse.plans.integrity.quarantine import load_tables_with_quarantine
from tallyhouse.plans.ledger.balances import stock_history
from tallyhouse.plans.onboarding.parsing import parse_product_requests
from tallyhouse.plans.stock.stocktake import stocktake_plan
from tallyhouse.sources.tables import open_tables
from tallyhouse.streaming.feed import StreamSource
from tallyhouse.streaming.ledger import stream_ingest_ledger
from tests.support import rows_with_ids, recorded_tasks, rows_shuffled, settings, values


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def find_ledger_scan(plan):
    (scan,) = [
        section for section in plan.split("\n\n") if "inventory_transactions" in section
    ]
    return scan


def test_alerts_push_down_filters_and_prune_columns(spark, messy, capsys):
    tables = open_tables(spark, messy)
    plan = explain_plan(
        attach_supplier(get_open_alerts(tables, AS_OF, 30), tables), capsys
    )
    assert "EqualTo(transaction_type,sale)" in find_ledger_scan(plan)
    assert "GreaterThanOrEqual(created_at,2025-06-01T00:00)" in find_ledger_scan(plan)
    assert "Output [6]" in find_ledger_scan(plan)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_warehouse_filter_is_pushed_down_to_ledger_scan(spark, messy, capsys):
    tables = scope_tables(open_tables(spark, messy), company_id=1, warehouse_id=5)
    assert "EqualTo(warehouse_id,5)" in find_ledger_scan(
        explain_plan(get_open_alerts(tables, AS_OF, 30), capsys)
    )


def test_ingested_ledger_prunes_partitions_and_skips_deduplication(
    spark, extracts, target, capsys
):
    sales = [(1, 1, "sale", -1, AS_OF - timedelta(days)) for days in (1, 100)]
    columns = "product_id warehouse_id transaction_type quantity_change created_at"
    raw_folder = extracts(inventory_transactions=rows_with_ids(columns, *sales) * 2)
    stream_ingest_ledger(spark, raw_folder, feed=StreamSource(loads=1), target=target)

    def count_shuffles(plan):
        return len(re.findall(r"\) Exchange", plan))

    plan = explain_plan(recent_sales(spark, target), capsys)
    assert re.search(r"PartitionFilters: .*movement_date#\d+ >= 2025-06-01", plan)
    assert (
        count_shuffles(plan),
        count_shuffles(explain_plan(recent_sales(spark, raw_folder), capsys)),
    ) == (1, 2)
    assert values(recent_sales(spark, target)) == values(
        recent_sales(spark, raw_folder)
    )


def test_running_balances_deduplicate_within_single_shuffle_and_sort(
    spark, messy, capsys
):
    plan = explain_plan(stock_history(spark, messy), capsys)
    assert re.findall(r"\) (Exchange|Sort|HashAggregate)\b", plan) == [
        "Exchange",
        "Sort",
    ]


def test_top_n_limit_is_applied_before_shuffle(spark, messy, capsys):
    assert "row_number(), 20, Partial" in explain_plan(
        stocktake_plan(spark, messy), capsys
    )


def test_request_parsing_preprocesses_body_once_without_python_udfs(
    spark, messy, capsys
):
    plan = explain_plan(parse_product_requests(spark, messy), capsys)
    assert (plan.count("regexp_replace("), plan.count("from_json(")) == (1, 2)
    assert "Python" not in plan


def test_lookup_allows_aqe_skew_join_optimization(spark, capsys):
    df = spark.range(0, 60_000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, -1, id % 5000)")
    )
    totals = df.groupBy("key").agg(F.sum("id"))
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, cluster_like_conf):
        for join_fn, expect_skew_join in [(DataFrame.join, False), (lookup, True)]:
            joined = join_fn(df, totals, "key")
            joined.toArrow()
            assert ("skew=true" in explain_plan(joined, capsys)) == expect_skew_join


def test_foreign_key_audit_does_not_shuffle_ledger(spark, extracts):
    num_rows = 20_000
    folder = extracts(
        warehouses=rows_with_ids("name", ["Only"]),
        products=rows_with_ids("name", ["Only"]),
        inventory=rows_with_ids("product_id warehouse_id", (1, 1)),
        inventory_transactions=rows_with_ids(
            "inventory_id product_id warehouse_id", (1, 9, 1), *[(1, 1, 1)] * num_rows
        ),
    )
    with recorded_tasks(spark) as tasks:
        # Simulate parent tables too large to broadcast; only the few missing ids are small enough.
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            audit = audit_foreign_keys(spark, folder)
        assert values(audit, "row_id", "column_name") == [(1, "product_id")]
    assert rows_shuffled(tasks) < num_rows / 100


def test_delete_dry_run_shuffles_ledger_at_most_once(spark, extracts):
    num_rows = 20_000
    folder = extracts(
        warehouses=rows_with_ids("is_active", [True]),
        products=rows_with_ids("is_active", [True], [False]),
        inventory=rows_with_ids("product_id warehouse_id", (1, 1)),
        inventory_transactions=rows_with_ids(
            "inventory_id product_id warehouse_id", (1, 2, 1), *[(1, 1, 1)] * num_rows
        ),
    )
    with recorded_tasks(spark) as tasks:
        # Simulate tables too large to broadcast; only the few parents to delete are small enough.
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            blockers = blocked_deletes(spark, folder)
        assert values(blockers, "row_id", "column_name") == [(1, "product_id")]
    assert rows_shuffled(tasks) < 1.1 * num_rows


def test_load_shuffles_full_ledger_rows_only_once(spark, extracts, target):
    num_rows = 20_000
    movements = rows_with_ids(
        "inventory_id product_id warehouse_id transaction_type quantity_change",
        (9, 1, 1, "sale", -1),
        *[(1, 1, 1, "sale", -1)] * num_rows,
    )
    folder = extracts(
        companies=rows_with_ids("name", ["Only"]),
        warehouses=rows_with_ids("company_id name", (1, "Only")),
        products=rows_with_ids("company_id name sku price", (1, "Only", "O", 1)),
        inventory=rows_with_ids(
            "product_id warehouse_id quantity reserved_qty", (1, 1, 0, 0)
        ),
        inventory_transactions=movements + movements[:3],
    )
    with recorded_tasks(spark) as tasks:
        load_tables_with_quarantine(spark, folder, target=target)
    assert values(open_tables(spark, target).ledger, "id") == [
        (n + 2,) for n in range(num_rows)
    ]
    # The ids are shuffled once to find duplicates, and the full rows once to partition by day.
    assert rows_shuffled(tasks) < 2.1 * num_rows

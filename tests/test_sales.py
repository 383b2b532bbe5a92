"""Test estimates and samples against exact results, and basket analysis on skewed basket sizes."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import pytest

from tallyhouse.plans.sales.baskets import frequent_baskets
from tallyhouse.plans.sales.summaries import (
    approx_distinct_sales,
    approx_sale_value_percentiles,
)
from tallyhouse.plans.stock.stocktake import stocktake_sample
from tallyhouse.sources.tables import open_tables
from tallyhouse.statements import load_statement
from tests.support import (
    assert_same_rows,
    rows_with_ids,
    read_rows,
    collect_records,
    run_sql,
    sample_folder,
    values,
)


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy):
    return messy if request.param == "messy" else sample_folder("sf0.1")


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = run_sql(folder, load_statement("exact_distinct_sales"))
    exact = exact.sort_by(
        [("company_id", "ascending"), ("period", "ascending")]
    ).to_pylist()
    estimates = collect_records(
        approx_distinct_sales(spark, folder).orderBy("company_id", "period")
    )
    for estimate, expected in zip(estimates, exact, strict=True):
        for column in ("products_sold", "customer_orders"):
            assert estimate.pop(column) == pytest.approx(
                expected.pop(column), rel=0.05, abs=2
            )
        assert estimate == expected


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact = (
        run_sql(folder, load_statement("sorted_sale_values"))
        .sort_by("company_id")
        .to_pylist()
    )
    estimates = collect_records(
        approx_sale_value_percentiles(spark, folder).orderBy("company_id")
    )
    for estimate, expected in zip(estimates, exact, strict=True):
        sales = expected["sale_values"]
        assert (estimate["sale_rows"], estimate["max_value"]) == (len(sales), sales[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            lower_rank = bisect_left(sales, estimate[column])
            upper_rank = bisect_right(sales, estimate[column])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(sales) - 0.005
                <= quantile
                <= upper_rank / len(sales) + 0.005
            )


def test_stratified_sample_draws_unbiased_ten_percent_per_warehouse(spark):
    folder = sample_folder("sf0.1")
    inventory_ids = defaultdict(list)
    sampled = defaultdict(list)
    for row in sorted(read_rows(folder, "inventory"), key=lambda row: row["id"]):
        inventory_ids[row["warehouse_id"]].append(row["id"])
    for row in collect_records(stocktake_sample(spark, folder)):
        sampled[row["warehouse_id"]].append(row)
    relative_ranks = []
    for warehouse_id, ids in inventory_ids.items():
        assert len({row["inventory_id"] for row in sampled[warehouse_id]}) == math.ceil(
            len(ids) / 10
        )
        assert sum(row["weight"] for row in sampled[warehouse_id]) == pytest.approx(
            len(ids)
        )
        relative_ranks += [
            (ids.index(row["inventory_id"]) + 0.5) / len(ids)
            for row in sampled[warehouse_id]
        ]
    assert fmean(relative_ranks) == pytest.approx(0.5, abs=0.03)


def test_sample_depends_on_seed_not_input_order(spark, messy, tiny_slices):
    shuffled = {
        "inventory": open_tables(spark, messy).inventory.repartition(5, "quantity")
    }
    sample = values(stocktake_sample(spark, messy))
    assert values(stocktake_sample(spark, shuffled)) == sample
    assert values(stocktake_sample(spark, messy, seed=1)) != sample


@pytest.mark.parametrize("large", [1, 6, 1000])
def test_frequent_baskets_are_exact_for_any_large_basket_threshold(
    spark, extracts, large
):
    rng = random.Random(3)
    basket_sizes = [40, 38, 35, 20, 20, 12, *rng.choices([1, 2, 3, 5, 7], k=60)]
    rows = [
        (product_id, 1, "sale", -1, f"SO-{order_id}")
        for order_id, size in enumerate(basket_sizes)
        for product_id in rng.sample(range(max(size + 5, 14)), size)
    ]
    columns = "product_id warehouse_id transaction_type quantity_change reference_id"
    folder = extracts(inventory_transactions=rows_with_ids(columns, *rows))
    expected = run_sql(folder, load_statement("frequent_baskets"))
    assert 0 < expected["product_c"].null_count < expected.num_rows
    assert_same_rows(frequent_baskets(spark, folder, large=large), expected)

"""Tests for the ML models: holdout accuracy, leakage of future data, and edge cases."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.operators import joins
from tallyhouse.plans.models.anomalies import detect_unusual_movements
from tallyhouse.plans.models.categories import suggest_categories
from tallyhouse.plans.models.deliveries import predict_delivery_days
from tallyhouse.plans.models.demand import (
    cluster_demand_patterns,
    estimate_lost_sales,
    forecast_demand,
)
from tallyhouse.plans.models.stockouts import predict_stockout_risk
from tallyhouse.plans.movements import created_on_or_after
from tallyhouse.sources.tables import open_tables
from tallyhouse.statements import load_statement
from tests.support import (
    assert_same_rows,
    movements_by_position,
    rows_with_ids,
    read_rows,
    recorded_tasks,
    collect_records,
    run_sql,
    sample_folder,
    values,
)

SCALES = ["sf0.01", pytest.param("sf0.1", marks=pytest.mark.thorough)]
START = datetime(2025, 6, 17)
MOVEMENT_COLUMNS = (
    "product_id warehouse_id transaction_type quantity_change performed_by created_at"
)


def with_altered_future_movements(spark, folder):
    tables = open_tables(spark, folder)
    altered_quantity = when(created_on_or_after(START), -77).otherwise(
        col("quantity_change")
    )
    ledger_df = tables.ledger.withColumn("quantity_change", altered_quantity)
    return tables.replacing(inventory_transactions=ledger_df)


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_flat_rate_baseline(spark, scale):
    pdf = forecast_demand(spark, sample_folder(scale)).toArrow().to_pandas()
    errors = (
        pdf[["forecast_units", "flat_units"]].sub(pdf.actual_units, axis=0).pow(2).sum()
    )
    assert errors.forecast_units < 0.95 * errors.flat_units


def test_forecast_is_complete_and_has_no_data_leakage(spark, messy):
    daily_sales = defaultdict(Counter)
    for row in run_sql(messy, load_statement("refresh_daily_sales")).to_pylist():
        daily_sales[row["product_id"]][(row["sale_date"] - START.date()).days] += row[
            "net_units"
        ]
    expected = [
        {
            "product_id": product_id,
            "forecast_date": START.date() + timedelta(day),
            "flat_units": abs(sum(units_by_day[past_day] for past_day in range(-30, 0)))
            / 30,
            "actual_units": units_by_day[day],
        }
        for product_id, units_by_day in daily_sales.items()
        if min(units_by_day) < 0
        for day in range(14)
    ]
    forecast_df = forecast_demand(spark, messy)
    assert_same_rows(forecast_df.drop("forecast_units"), expected)
    assert all(
        0 <= units < math.inf for (units,) in values(forecast_df, "forecast_units")
    )
    altered_df = forecast_demand(spark, with_altered_future_movements(spark, messy))
    assert values(altered_df.drop("actual_units")) == values(
        forecast_df.drop("actual_units")
    )


@pytest.mark.parametrize("scale", SCALES)
def test_stockout_risk_meets_auc_threshold(spark, scale):
    rows = values(predict_stockout_risk(spark, sample_folder(scale)), "risk", "ran_out")
    negatives = [risk for risk, ran_out in rows if not ran_out]
    double_ranks = [
        bisect_left(negatives, risk) + bisect_right(negatives, risk)
        for risk, ran_out in rows
        if ran_out
    ]
    assert fmean(double_ranks) / 2 / len(negatives) >= 0.75


def test_stockout_risk_is_complete_and_has_no_data_leakage(spark, messy):
    expected = []
    for (product_id, warehouse_id), history in movements_by_position(messy).items():
        observed = [
            r
            for r in history
            if r["created_at"] and r["created_at"] < datetime(2025, 7, 1)
        ]
        opening = sum(
            row["quantity_change"] for row in observed if row["created_at"] < START
        )
        deltas = [
            row["quantity_change"] for row in observed if row["created_at"] >= START
        ]
        if opening > 0:
            expected.append(
                (
                    product_id,
                    warehouse_id,
                    opening,
                    min(accumulate(deltas, initial=opening)) <= 0,
                )
            )
    risk_df = predict_stockout_risk(spark, messy)
    assert values(risk_df.drop("risk")) == sorted(expected)
    assert all(0 <= risk <= 1 for (risk,) in values(risk_df, "risk"))
    altered_df = predict_stockout_risk(
        spark, with_altered_future_movements(spark, messy)
    )
    assert values(altered_df.drop("ran_out")) == values(risk_df.drop("ran_out"))


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_predictions_beat_stated_lead_times(spark, scale):
    pdf = (
        predict_delivery_days(spark, sample_folder(scale))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    errors = (
        pdf[["predicted_days", "stated_days"]].sub(pdf.actual_days, axis=0).abs().mean()
    )
    assert errors.predicted_days < 0.8 * errors.stated_days


def test_delivery_predictions_cover_unknown_suppliers_and_ignore_future_receipts(
    spark, messy
):
    tables = open_tables(spark, messy)
    cutoff = datetime(2025, 5, 15)
    predicted = values(predict_delivery_days(spark, tables), "po_id", "predicted_days")
    assert [po_id for po_id, _ in predicted] == [
        row["id"]
        for row in read_rows(messy, "purchase_orders")
        if row["status"] in ("submitted", "received")
        and (row["order_date"] or datetime.min) >= cutoff
    ]
    assert all(0 <= days < math.inf for _, days in predicted)
    masked_date = expr(
        "if(received_date < TIMESTAMP_NTZ '2025-05-15', received_date, NULL)"
    )
    orders_df = tables.purchase_orders.withColumn("received_date", masked_date)
    altered_df = predict_delivery_days(
        spark, tables.replacing(purchase_orders=orders_df)
    )
    assert values(altered_df, "po_id", "predicted_days") == predicted


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.4), ("sf0.1", 0.7)])
def test_category_suggestions_meet_holdout_accuracy(spark, scale, accuracy):
    rows = collect_records(suggest_categories(spark, sample_folder(scale)))
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    hits = [
        row["suggested_label"] == row["known_label"]
        for row in rows
        if row["known_label"]
    ]
    assert fmean(hits) >= accuracy


def test_category_suggestions_handle_uninformative_names(spark, extracts):
    train_date = datetime(2024, 1, 1)
    holdout_date = datetime(2025, 2, 1)
    folder = extracts(
        product_categories=rows_with_ids(
            "name", [" Tools"], ["PARTS"], ["Misc"], [None]
        ),
        products=rows_with_ids(
            "name category_id created_at",
            *[
                ("red saw", 1, train_date),
                ("blue saw", 1, train_date),
                ("red nut", 2, train_date),
                (None, 2, holdout_date),
            ],
            *[
                ("Blue NUT nut", 1, holdout_date),
                ("", 3, train_date),
                ("unheard of", 4, train_date),
                ("nut", 99, None),
            ],
        ),
    )
    assert values(suggest_categories(spark, folder).drop("confidence")) == [
        (5, "tools", "parts"),
        (6, None, "tools"),
        (7, None, "tools"),
        (8, None, "parts"),
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_demand_patterns_form_compact_clusters(spark, scale):
    pdf = cluster_demand_patterns(spark, sample_folder(scale)).toArrow().to_pandas()
    shares = np.stack(pdf.weekday_shares)
    labels = pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3} and pdf.sale_rows.min() >= 30
    assert np.allclose(shares.sum(axis=1), 1)
    centroids = np.stack(
        [shares[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assert np.allclose(pdf.distance, distances[np.arange(len(labels)), labels])
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(pdf.distance**2) <= 0.55 * np.sum((shares - shares.mean(axis=0)) ** 2)


def test_fewer_patterns_than_clusters(spark, extracts):
    monday = datetime(2025, 6, 2)
    sunday = datetime(2025, 6, 8, 23, 59)
    sale_dates = {1: monday, 2: monday, 3: sunday}
    sales = [
        (product_id, 1, "sale", -1, None, day) for product_id, day in sale_dates.items()
    ] * 30
    folder = extracts(inventory_transactions=rows_with_ids(MOVEMENT_COLUMNS, *sales))
    assert values(cluster_demand_patterns(spark, folder)) == [
        (1, 30, [1, 0, 0, 0, 0, 0, 0], 1, 0),
        (2, 30, [1, 0, 0, 0, 0, 0, 0], 1, 0),
        (3, 30, [0, 0, 0, 0, 0, 0, 1], 0, 0),
    ]


def test_lost_sales_extrapolate_in_stock_sales_rate(spark, extracts):
    def make_movement(day, transaction_type, units, product_id=1):
        return (
            product_id,
            1,
            transaction_type,
            units,
            None,
            datetime(2025, 6, 1) + timedelta(day),
        )

    folder = extracts(
        products=rows_with_ids("price", [2.5]),
        inventory_transactions=rows_with_ids(
            MOVEMENT_COLUMNS,
            # A sale with no earlier receipt in the ledger.
            make_movement(-9, "sale", -4),
            make_movement(0, "purchase", 34),
            make_movement(10, "sale", -30),
            # A backorder during the stockout.
            make_movement(12, "sale", -3),
            make_movement(20, "purchase", 23),
            make_movement(25, "sale", -10),
            make_movement(0, "purchase", 5, product_id=2),
        ),
    )
    assert values(estimate_lost_sales(spark, folder)) == [
        (1, 1, 1, 20, 10, 2, 3, 17, 42.5)
    ]


def test_days_out_of_stock_match_stockout_episodes(spark, messy):
    totals_sql = f"""
        SELECT product_id, warehouse_id, count(*) AS stockouts,
               sum(duration_hours) / 24 AS days_out_of_stock
        FROM ({load_statement("stockout_episodes")}) GROUP BY ALL"""
    expected = run_sql(messy, totals_sql)
    assert_same_rows(
        estimate_lost_sales(spark, messy).select(expected.schema.names), expected
    )


def test_detects_injected_anomalies(spark, extracts):
    def noon(day):
        return datetime(2025, 1, 1, 12) + timedelta(day % 150)

    normal_sales = [
        (1, 1, "sale", -1 - day % 3, "ann", noon(day)) for day in range(3000)
    ]
    entry_error = (1, 1, "sale", -2000, "ann", noon(0))
    night_write_off = (1, 1, "adjustment", -2, "ann", datetime(2025, 3, 1, 3))
    anonymous_sale = (2, 2, "sale", -1, None, None)
    ledger = rows_with_ids(
        MOVEMENT_COLUMNS, entry_error, night_write_off, anonymous_sale, *normal_sales
    )
    scored_df = detect_unusual_movements(
        spark, extracts(inventory_transactions=ledger + ledger[:9])
    )
    rows = values(scored_df, "transaction_id", "unusual", "score")
    assert [transaction_id for transaction_id, unusual, _ in rows if unusual] == [1, 2]
    assert len(rows) == len(ledger) and all(0 <= score < math.inf for *_, score in rows)


def test_label_ranked_fourth_per_token_can_score_highest(spark, extracts):
    # Three labels occur only with "red" and three only with "bolt", four times each.
    # The last label occurs with both tokens.
    examples = [("red" if label <= 3 else "bolt", label) for label in range(1, 7)]
    examples = examples * 4 + [("red", 7), ("bolt", 7)] * 3
    folder = extracts(
        product_categories=rows_with_ids("name", *"abcdefg"),
        products=rows_with_ids(
            "name category_id created_at",
            *[(*example, datetime(2024, 1, 1)) for example in examples],
            ("red bolt", None, None),
        ),
    )
    suggested = values(
        suggest_categories(spark, folder), "suggested_label", "confidence"
    )
    assert suggested == [("g", pytest.approx(2 * 9 / (2 * 9 + 6 * 16)))]


def test_category_scoring_bounds_shuffle_read_per_task(spark, extracts, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 2000)
    num_labels, num_unlabeled = 100, 300
    folder = extracts(
        product_categories=rows_with_ids(
            "name", *[[f"kind {n:02d}"] for n in range(num_labels)]
        ),
        products=rows_with_ids(
            "name category_id created_at",
            *[("bolt", label + 1, datetime(2024, 1, 1)) for label in range(num_labels)],
            *[("bolt", None, None)] * num_unlabeled,
        ),
    )
    with recorded_tasks(spark) as tasks:
        suggested = values(
            suggest_categories(spark, folder), "suggested_label", "confidence"
        )
    assert suggested == [("kind 00", pytest.approx(1 / num_labels))] * num_unlabeled
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks) < 4000
    )


def test_forecast_trains_on_full_history(spark, extracts):
    def make_sales(product_id, weeks):
        return [
            (product_id, 1, "sale", -7, None, START - timedelta(weeks=week))
            for week in weeks
        ]

    rows = (
        make_sales(1, range(1, 41)) + make_sales(2, range(1, 41)) + make_sales(2, [30])
    )
    forecast_df = forecast_demand(
        spark, extracts(inventory_transactions=rows_with_ids(MOVEMENT_COLUMNS, *rows))
    )
    (_, steady_total), (_, spike_total) = values(
        forecast_df.groupBy("product_id").sum("forecast_units")
    )
    assert steady_total == pytest.approx(14) and spike_total != pytest.approx(14)

"""Predict stockout risk per position from ledger history.

Time is bucketed into periods of one horizon each; period 0 is the prediction period.
"""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    struct,
)

from tallyhouse.functions.times import days_since, start_of_day
from tallyhouse.plans.models.demand import BACKTEST_START, HORIZON_DAYS
from tallyhouse.plans.movements import (
    POSITION_KEY,
    signed_quantity,
    created_before,
    chronological_ordering,
    units_in,
    units_out,
    with_running_balance,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, open_tables


def _aggregate_by_period(
    ledger: DataFrame, start: datetime, horizon: int, min_period: int
) -> DataFrame:
    """Collect an array of period totals per position, merging older history into ``min_period``."""
    period = greatest(
        floor(days_since(start.date(), "created_at") / horizon), lit(min_period)
    )
    movements = ledger.where(created_before(start + timedelta(days=horizon)))
    return (
        with_running_balance(movements, chronological_ordering(ledger))
        .groupBy(*POSITION_KEY, period.alias("period"))
        .agg(
            F.sum(signed_quantity()).alias("change"),
            F.sum(units_in()).alias("units_in"),
            F.sum(units_out()).alias("units_out"),
            count_if(signed_quantity() < 0).alias("issues"),
            (F.min("balance") <= 0).cast("int").alias("ran_out"),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            collect_list(
                struct("period", "change", "units_in", "units_out", "issues", "ran_out")
            ).alias("periods")
        )
    )


def _sum_over_periods(field: str, start_offset: int, end_offset: int) -> Column:
    """Sum ``field`` over an inclusive range of periods, given as offsets from the row's period."""
    current_period = col("period")
    in_range = F.filter(
        "periods",
        lambda p: (p["period"] - current_period).between(start_offset, end_offset),
    )
    return aggregate(in_range, lit(0).cast("bigint"), lambda acc, p: acc + p[field])


def _build_examples(
    periods: DataFrame, training_periods: int, feature_periods: int
) -> DataFrame:
    """Build features and a label for each position and period with a positive opening balance."""
    balance = col("start_balance")
    demand = _sum_over_periods("units_out", -feature_periods, -1)
    features = {
        "stock": log(balance),
        "demand": log1p(demand),
        "pressure": demand / (demand + feature_periods * balance),
        "issues": log1p(_sum_over_periods("issues", -feature_periods, -1)),
        "last_demand": log1p(_sum_over_periods("units_out", -1, -1)),
        "last_supply": log1p(_sum_over_periods("units_in", -1, -1)),
        "past_stockouts": _sum_over_periods("ran_out", -feature_periods, -1),
    }
    examples = (
        periods.withColumn("period", explode(sequence(lit(-training_periods), lit(0))))
        .withColumn(
            "start_balance",
            _sum_over_periods("change", -training_periods - feature_periods - 1, -1),
        )
        .where(balance > 0)
        .withColumns({"ran_out": _sum_over_periods("ran_out", 0, 0), **features})
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    return assembled.select(
        *POSITION_KEY, "period", "start_balance", "features", "ran_out"
    )


def predict_stockout_risk(
    spark: SparkSession,
    source: Source,
    *,
    start: datetime = BACKTEST_START,
    horizon: int = HORIZON_DAYS,
    training_periods: int = 4,
    feature_periods: int = 6,
) -> DataFrame:
    """Predict each in-stock position's stockout probability within ``horizon`` days of ``start``.

    A logistic regression is trained on the periods before ``start``, with stock level, recent
    demand and past stockouts as features. ``ran_out`` is the outcome recorded so far.

    The training set is bounded: one example per position for each of the last ``training_periods``.
    Recent demand covers the last ``feature_periods``. Balances are computed from the full history.
    """
    ledger = open_tables(spark, source).ledger
    periods = _aggregate_by_period(
        ledger, start_of_day(start), horizon, -training_periods - feature_periods - 1
    )
    examples = materialize(_build_examples(periods, training_periods, feature_periods))
    training = examples.where(col("period") < 0)
    to_score = examples.where(col("period") == 0)

    example_count, stockout_count = training.agg(
        count("*"), count_if(col("ran_out") == 1)
    ).first()
    if 0 < stockout_count < example_count:
        regression = GeneralizedLinearRegression(
            family="binomial",
            labelCol="ran_out",
            predictionCol="risk",
            regParam=1e-3,
            tol=1e-4,
        )
        scored = regression.fit(training).transform(to_score)
    else:
        # Fitting needs both classes in the training set, so fall back to the smoothed base rate.
        scored = to_score.withColumn(
            "risk", lit((stockout_count + 1) / (example_count + 2))
        )
    return scored.select(
        *POSITION_KEY,
        "start_balance",
        F.round("risk", 6).alias("risk"),
        (col("ran_out") == 1).alias("ran_out"),
    )

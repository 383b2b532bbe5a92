"""Streaming state tracking for warehouse transfers, whose legs can arrive out of order."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.times import AS_OF, timestamp_ntz_literal
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.loads import collect_timestamp_literal
from tallyhouse.operators.ordered import Ordering, last_non_null, running_sum
from tallyhouse.plans.movements import signed_quantity, has_timestamp, is_movement_type
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, Store, append, upsert
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.streaming.feed import Clock, StreamSource, StreamingJob, read_clock

TRANSFER_LEGS = "transfer_legs"
TRANSFER_STATES = "transfer_states"

_EVALUATED_AT = "transfers_judged_at"
_TRANSFER_KEY = ["product_id", "reference_id"]
# Tie-break order for events with equal timestamps; makes the transit window inclusive at both ends.
_SENT, _ARRIVED, _DUE = range(3)


def _arrivals_before_deadline(legs: DataFrame, max_transit: timedelta) -> DataFrame:
    """For each outgoing leg, aggregate the arrivals between its departure and its ``deadline``.

    Arrived units are the difference between a running total at those two times. This avoids a
    many-to-many join of outgoing and incoming legs that share a reference.
    """

    def make_event(kind: int, event_time: Column) -> Column:
        return struct(lit(kind).alias("kind"), event_time.alias("at"))

    created_at = col("created_at")
    kind = col("kind")
    event_time = col("at")
    outgoing_events = array(
        make_event(_SENT, created_at), make_event(_DUE, created_at + lit(max_transit))
    )
    leg_events = when(is_movement_type("transfer_out"), outgoing_events).otherwise(
        array(make_event(_ARRIVED, created_at))
    )
    events = legs.select("id", *_TRANSFER_KEY, "quantity_change", inline(leg_events))
    descending = Ordering.fit(
        events, _TRANSFER_KEY, [event_time, kind, "id"]
    ).reversed()
    running_totals = descending.scan(
        events,
        later_units=running_sum(when(kind == _ARRIVED, signed_quantity())),
        next_arrival=last_non_null(when(kind == _ARRIVED, event_time)),
    )
    later_units = col("later_units")
    first_arrival = F.min("next_arrival")
    return (
        running_totals.where(kind != _ARRIVED)
        .groupBy(col("id").alias("transaction_id"))
        .agg(
            F.max(-signed_quantity()).alias("units_sent"),
            F.sum(when(kind == _SENT, later_units).otherwise(-later_units)).alias(
                "units_arrived"
            ),
            when(first_arrival <= F.max(event_time), first_arrival).alias(
                "first_arrival_at"
            ),
            F.max(event_time).alias("deadline"),
        )
    )


def _state(now: datetime) -> Column:
    is_complete = col("units_arrived") >= col("units_sent")
    return (
        when(col("first_arrival_at").isNotNull() & is_complete, "arrived")
        .when(col("deadline") > timestamp_ntz_literal(now), "in_transit")
        .otherwise("overdue")
    )


def _recompute_transfer_states(
    new_legs: DataFrame, store: Store, max_transit: timedelta, now: datetime
) -> DataFrame:
    """Return the transfers affected by the new legs, plus those overdue since the last batch."""
    # A transfer that was due before the oldest new leg cannot be affected by it.
    is_recent = col("created_at") >= collect_timestamp_literal(
        new_legs, F.min("created_at") - lit(max_transit)
    )
    stored_legs = store.read(
        TRANSFER_LEGS, keys_of=new_legs.select(*_TRANSFER_KEY), where=is_recent
    )
    recomputed = _arrivals_before_deadline(
        materialize(union_all([new_legs, stored_legs])), max_transit
    )
    last_evaluated_at = datetime.fromisoformat(store.progress[_EVALUATED_AT])
    if now == last_evaluated_at:
        return recomputed
    is_newly_due = col("deadline").between(
        timestamp_ntz_literal(last_evaluated_at), timestamp_ntz_literal(now)
    )
    newly_overdue = store.read(TRANSFER_STATES, where=is_newly_due).where(
        col("state") != _state(now)
    )
    return union_all(
        [recomputed, newly_overdue.join(recomputed, "transaction_id", "left_anti")]
    )


def stream_overdue_transfers(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
    as_of: datetime | Clock = AS_OF,
    days: int = 7,
) -> DataFrame:
    """Track the state of every outgoing transfer: arrived within ``days``, in transit or overdue.

    An arrival counts toward every outgoing leg with the same product and ``reference_id`` whose
    transit window contains it. ``as_of`` can be a clock, which is read once per batch.
    """
    store = Store(spark, target)
    max_transit = timedelta(days=days)
    progress = {}

    def build_plan(movements: DataFrame) -> DataFrame:
        is_matchable_arrival = (
            is_movement_type("transfer_in") & col("reference_id").isNotNull()
        )
        legs = movements.where(
            has_timestamp() & (is_movement_type("transfer_out") | is_matchable_arrival)
        )
        return legs.select(
            "id", *_TRANSFER_KEY, "transaction_type", "quantity_change", "created_at"
        )

    def compute_changes(legs: DataFrame) -> dict[str, TableChange]:
        now = read_clock(as_of)
        progress[_EVALUATED_AT] = now.isoformat()
        is_first_batch = TRANSFER_LEGS not in store
        transfers = (
            _arrivals_before_deadline(legs, max_transit)
            if is_first_batch
            else _recompute_transfer_states(legs, store, max_transit, now)
        )
        states = transfers.withColumn("state", _state(now))
        return {
            TRANSFER_LEGS: append(legs.sortWithinPartitions(*_TRANSFER_KEY)),
            TRANSFER_STATES: upsert(states, ["transaction_id"]),
        }

    job = StreamingJob(
        TRANSFER_STATES,
        store,
        build_plan,
        compute_changes,
        has_clock=callable(as_of),
        notes=progress,
    )
    job.run(open_tables(spark, source), feed)
    return store.read(TRANSFER_STATES).drop("deadline")

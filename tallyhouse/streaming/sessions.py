"""Streaming sessionization of movements by warehouse operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    make_interval,
    session_window,
)

from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.loads import collect_timestamp_literal
from tallyhouse.plans.movements import signed_quantity, has_timestamp
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableChange, Store, upsert
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.streaming.feed import StreamSource, StreamingJob

SESSIONS = "operator_sessions"

_OPERATOR_KEY = ["warehouse_id", "performed_by"]
# Including the end time in the key lets reads of the stored files skip old sessions.
_SESSION_KEY = [*_OPERATOR_KEY, "ended_at"]


def _aggregate_spans(spans: DataFrame, window: Column) -> DataFrame:
    return (
        spans.groupBy(*_OPERATOR_KEY, window.alias("window"))
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("movements").alias("movements"),
            F.sum("units_handled").alias("units_handled"),
        )
        .drop("window")
    )


def _bucket_into_spans(movements: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate movements into tumbling windows the length of the session gap.

    A session cannot split within such a window. Each operator is left with at most one row per
    window, however many movements they have.
    """
    movement_spans = movements.select(
        *_OPERATOR_KEY,
        col("created_at").alias("started_at"),
        col("created_at").alias("ended_at"),
        lit(1).alias("movements"),
        F.abs(signed_quantity()).alias("units_handled"),
    )
    return _aggregate_spans(
        movement_spans, F.window("started_at", f"{gap_minutes} minutes")
    )


def _merge_spans_into_sessions(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_minutes`` apart."""
    span_seconds = (col("ended_at") - col("started_at")).cast("decimal(18,6)")
    gap_duration = make_interval(mins=lit(gap_minutes), secs=span_seconds)
    return _aggregate_spans(spans, session_window("started_at", gap_duration))


def _find_mergeable_sessions(
    store: Store, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return stored sessions that end late enough to merge with a new span of the same operator."""
    cutoff = F.min("started_at") - make_dt_interval(mins=lit(gap_minutes))
    is_recent = col("ended_at") >= collect_timestamp_literal(spans, cutoff)
    recent_sessions = store.read(
        SESSIONS, keys_of=spans.select(*_OPERATOR_KEY), where=is_recent
    )
    operator_cutoffs = spans.groupBy(*_OPERATOR_KEY).agg(cutoff.alias("since"))
    mergeable = lookup(recent_sessions, operator_cutoffs, _OPERATOR_KEY).where(
        col("ended_at") >= col("since")
    )
    return mergeable.drop("since")


def stream_operator_sessions(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize movements per warehouse and operator, splitting on gaps over ``gap_minutes``.

    A late-arriving movement can extend a stored session or merge two of them. Each batch upserts
    the sessions it changed and deletes the ones they supersede.
    """
    store = Store(spark, target)

    def build_plan(movements: DataFrame) -> DataFrame:
        projected = movements.select(
            "id", *_OPERATOR_KEY, "created_at", "quantity_change"
        )
        return projected.where(has_timestamp() & col("performed_by").isNotNull())

    def compute_changes(movements: DataFrame) -> dict[str, TableChange]:
        spans = _bucket_into_spans(movements, gap_minutes)
        if SESSIONS not in store:
            return {
                SESSIONS: upsert(
                    _merge_spans_into_sessions(spans, gap_minutes), _SESSION_KEY
                )
            }
        spans = materialize(spans)
        mergeable = materialize(_find_mergeable_sessions(store, spans, gap_minutes))
        merged = _merge_spans_into_sessions(union_all([spans, mergeable]), gap_minutes)
        changed = merged.join(mergeable, [*_SESSION_KEY, "movements"], "left_anti")
        return {
            SESSIONS: upsert(
                changed,
                _SESSION_KEY,
                deleted=mergeable.join(merged, _SESSION_KEY, "left_anti"),
            )
        }

    StreamingJob(SESSIONS, store, build_plan, compute_changes).run(
        open_tables(spark, source), feed
    )
    return store.read(SESSIONS).select(
        *_OPERATOR_KEY, "started_at", "ended_at", "movements", "units_handled"
    )

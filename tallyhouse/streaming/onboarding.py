"""Streaming product onboarding from the request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import AS_OF
from tallyhouse.plans.onboarding.creation import RECEIPTS, OnboardingProcessor
from tallyhouse.schema import REQUEST_LOG
from tallyhouse.sources.store import TableChange, Store
from tallyhouse.sources.tables import Source, open_tables
from tallyhouse.streaming.feed import Clock, StreamSource, StreamingJob, read_clock


def stream_create_products(
    spark: SparkSession,
    source: Source,
    *,
    feed: StreamSource = StreamSource(),
    target: str | None = None,
    as_of: datetime | Clock = AS_OF,
    sku_scope: str = "global",
) -> DataFrame:
    """Onboard products from the request stream, producing the same receipts as a single bulk run.

    All pending requests are processed in ``request_id`` order. A redelivered request does not get
    a second receipt. ``as_of`` can be a clock, which is read once per batch.
    """
    tables = open_tables(spark, source)
    store = Store(spark, target)
    processor = OnboardingProcessor(tables, store, sku_scope)

    def build_plan(requests: DataFrame) -> DataFrame:
        return requests.where(col("http_method") == "POST").select(
            "request_id", "http_method", "body"
        )

    def compute_changes(requests: DataFrame) -> dict[str, TableChange]:
        return processor.changes(requests, read_clock(as_of))

    options = {"table": REQUEST_LOG.name, "drops_repeats": False, "in_id_order": True}
    StreamingJob("create_products", store, build_plan, compute_changes, **options).run(
        tables, feed
    )
    return store.read(RECEIPTS)

"""Batch processing of the alert request log.

Requests differ in tenant, warehouse, lookback and page, but many share a *ranking*: the alerts of
one tenant or warehouse for one lookback. All of a tenant's rankings use the same sort order and
differ only in which rows they filter out, so its candidates are sorted once and split into small
*chunks* (the ``run`` column). Each ranking counts its alerts per chunk and explodes only the
chunks at or near a requested page.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tallyhouse.functions.numbers import floor_div, coalesce_zero, parse_integer
from tallyhouse.functions.times import AS_OF, age_in_days, start_of_day
from tallyhouse.operators.joins import fan_out_join, lookup, union_all
from tallyhouse.operators.ordered import row_number, running_sum, scan
from tallyhouse.plans.alerts.arguments import DAYS_ARG, PAGE_ARG, PER_PAGE_ARG
from tallyhouse.plans.alerts.low_stock import (
    attach_supplier,
    filter_below_threshold,
    urgency_order,
    get_monitored_positions,
    with_daily_sales_rate,
    with_days_until_stockout,
    with_urgency_ratio,
)
from tallyhouse.plans.alerts.report import with_alert_record, with_page_counts
from tallyhouse.plans.movements import (
    POSITION_KEY,
    deduplicate_movements,
    has_timestamp,
    is_movement_type,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Source, Tables, open_tables, load_request_log

OK, NOT_FOUND = 200, 404
# The service's error message for an unknown tenant. Clients depend on the exact text.
UNKNOWN_COMPANY_MESSAGE = "Company not found"

# Maximum candidates per chunk. Affects only how the work is split, not the results.
RUN_LENGTH = 256

# A ranking is keyed by scope (a tenant with an optional warehouse filter) and lookback.
_RANKING_KEY = ["scope", "lookback"]


def parse_alert_requests(log: DataFrame) -> DataFrame:
    """Parse and deduplicate GET requests, resetting malformed or out-of-range arguments."""

    def parse_arg(name: str) -> Column:
        return parse_integer(trim(f"{name}_arg"))

    return (
        log.where(col("http_method") == "GET")
        .select(
            "request_id",
            "company_id",
            parse_arg("warehouse").alias("warehouse_filter"),
            DAYS_ARG.column(parse_arg("days")).alias("days"),
            PAGE_ARG.column(parse_arg("page")).alias("page"),
            PER_PAGE_ARG.column(parse_arg("per_page")).cast("int").alias("per_page"),
        )
        .distinct()
    )


def find_unknown_company_requests(
    requests: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return requests whose ``company_id`` is null or matches no company."""
    company_ids = companies.select(col("id").alias("company_id"))
    return requests.join(company_ids, "company_id", "left_anti")


def _scope_key(warehouse: Column) -> Column:
    return struct("company_id", warehouse.cast("bigint").alias("warehouse_filter"))


def _build_alert_candidates(
    tables: Tables, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Return requesting tenants' low-stock rows that alert for some lookback, with daily sales.

    A sale's ``age`` is the shortest lookback that includes it, so ``sales`` holds at most one
    entry per day of history, and a row alerts for any lookback of at least ``last_sale_age``.
    """
    max_lookbacks = requests.groupBy("company_id").agg(F.max("days").alias("longest"))
    low_stock = filter_below_threshold(get_monitored_positions(tables)).drop(
        "sku", "cost_price", "warehouse_name"
    )
    low_stock = materialize(lookup(low_stock, max_lookbacks, "company_id"))
    time_of_day = lit(as_of - start_of_day(as_of))
    age = greatest(age_in_days(col("created_at") - time_of_day, as_of), lit(1))
    sale_rows = tables.ledger.where(is_movement_type("sale") & has_timestamp())
    join_condition = [
        *(sale_rows[name] == low_stock[name] for name in POSITION_KEY),
        age <= low_stock["longest"],
    ]
    sales = (
        deduplicate_movements(
            sale_rows.join(low_stock, join_condition, "left_semi"),
            *POSITION_KEY,
            age.alias("age"),
        )
        .groupBy(*POSITION_KEY, "age")
        .agg(F.sum("quantity_change").alias("change"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.min("age").alias("last_sale_age"),
            collect_list(struct("age", "change")).alias("sales"),
        )
    )
    return lookup(low_stock.drop("longest"), sales, POSITION_KEY)


def _with_ranking_key(
    requests: DataFrame, candidates: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add the ranking key to each request, dropping requests for unknown tenants.

    All lookbacks long enough to include all of a tenant's candidates produce the same ranking.
    Capping the lookback limits a scope to one ranking per day of history, regardless of the
    requested values.
    """
    max_sale_ages = candidates.groupBy("company_id").agg(
        F.max("last_sale_age").alias("longest")
    )
    tenants = companies.select(col("id").alias("company_id")).join(
        max_sale_ages, "company_id", "left"
    )
    return lookup(requests, tenants, "company_id").withColumns(
        {
            "scope": _scope_key(col("warehouse_filter")),
            "lookback": least("days", coalesce_zero("longest")),
        }
    )


def _chunk_candidates(candidates: DataFrame) -> DataFrame:
    """Split each scope's candidates into numbered chunks, each with a sorted ``members`` array."""
    candidates = with_urgency_ratio(candidates)
    ranked = scan(candidates, ["company_id"], urgency_order(), place=row_number())
    scopes = explode(array(_scope_key(lit(None)), _scope_key(col("warehouse_id"))))
    member = struct("place", "last_sale_age", "inventory_id")
    return (
        ranked.withColumn("scope", scopes)
        .groupBy(
            "company_id", "scope", floor_div(col("place"), RUN_LENGTH).alias("run")
        )
        .agg(sort_array(collect_list(member)).alias("members"))
        .drop("company_id")
    )


def _filter_alerting_members() -> Column:
    return F.filter(
        "members", lambda member: member["last_sale_age"] <= col("lookback")
    )


def _compute_chunk_rank_ranges(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``first_rank`` and ``last_rank`` for each ranking and chunk that has alerts."""
    counts = (
        fan_out_join(chunks, requests.select(*_RANKING_KEY).distinct(), ["scope"])
        .select(*_RANKING_KEY, "run", size(_filter_alerting_members()).alias("alerts"))
        .where(col("alerts") > 0)
    )
    counts = scan(
        materialize(counts), _RANKING_KEY, ["run"], last_rank=running_sum(col("alerts"))
    )
    return counts.withColumn("first_rank", col("last_rank") - col("alerts") + 1)


def _fetch_rows_near_ranks(
    requested_ranks: DataFrame, rank_ranges: DataFrame, chunks: DataFrame
) -> DataFrame:
    """Return the inventory ID at every rank in the same bucket as one of ``requested_ranks``."""

    def rank_bucket(rank_col: str) -> Column:
        return floor_div(col(rank_col), RUN_LENGTH).alias("stretch")

    join_key = [*_RANKING_KEY, "stretch"]
    requested_buckets = requested_ranks.select(
        *_RANKING_KEY, rank_bucket("alert_rank")
    ).distinct()
    chunk_buckets = explode(
        sequence(rank_bucket("first_rank"), rank_bucket("last_rank"))
    )
    return (
        lookup(
            rank_ranges.withColumn("stretch", chunk_buckets),
            requested_buckets,
            join_key,
            "left_semi",
        )
        .join(chunks, ["scope", "run"])
        .select(
            *join_key,
            "first_rank",
            posexplode(_filter_alerting_members()["inventory_id"]),
        )
        .withColumn("alert_rank", col("first_rank") + col("pos"))
        .where(rank_bucket("alert_rank") == col("stretch"))
        .select(*_RANKING_KEY, "alert_rank", col("col").alias("inventory_id"))
    )


def _page_ranks() -> Column:
    """Return the array of ranks on the requested page, or ``[0]`` for an empty page."""
    page, per_page = col("page"), col("per_page")
    ranks = sequence((page - 1) * per_page + 1, least(page * per_page, "total_alerts"))
    return when(page <= col("total_pages"), ranks).otherwise(array(lit(0)))


def _units_sold_in_lookback() -> Column:
    recent_sales = F.filter("sales", lambda day: day["age"] <= col("days"))
    zero = lit(0).cast("bigint")
    return F.abs(aggregate(recent_sales, zero, lambda acc, day: acc + day["change"]))


def answer_alert_requests(
    spark: SparkSession,
    source: Source,
    *,
    requests: str | DataFrame | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Evaluate each logged alert request using its own tenant, warehouse, lookback and page.

    Returns one row per request and alert on its page. An empty page yields one row with rank 0
    and correct totals. An unknown tenant yields one row with rank 0 and status 404.
    """
    tables = open_tables(spark, source)
    parsed_requests = parse_alert_requests(load_request_log(spark, tables, requests))
    candidates = materialize(_build_alert_candidates(tables, parsed_requests, as_of))
    valid_requests = materialize(
        _with_ranking_key(parsed_requests, candidates, tables.companies)
    )
    chunks = materialize(_chunk_candidates(candidates))
    rank_ranges = _compute_chunk_rank_ranges(chunks, valid_requests)

    totals = rank_ranges.groupBy(*_RANKING_KEY).agg(
        F.sum("alerts").alias("total_alerts")
    )
    requests_with_totals = lookup(valid_requests, totals, _RANKING_KEY, "left").fillna(
        0, ["total_alerts"]
    )
    requested_ranks = with_page_counts(requests_with_totals, col("per_page"))
    requested_ranks = requested_ranks.withColumn("alert_rank", explode(_page_ranks()))
    page_rows = (
        requested_ranks.join(
            _fetch_rows_near_ranks(requested_ranks, rank_ranges, chunks),
            [*_RANKING_KEY, "alert_rank"],
            "left",
        )
        .join(
            candidates.select("inventory_id", "current_stock", "sales"),
            "inventory_id",
            "left",
        )
        .withColumns({"total_sold": _units_sold_in_lookback(), "status": lit(OK)})
    )
    ok_rows = with_days_until_stockout(with_daily_sales_rate(page_rows, col("days")))
    not_found_rows = find_unknown_company_requests(
        parsed_requests, tables.companies
    ).select("request_id", lit(0).alias("alert_rank"), lit(NOT_FOUND).alias("status"))
    return union_all([ok_rows, not_found_rows]).select(
        "request_id",
        "alert_rank",
        "status",
        "days",
        "page",
        "per_page",
        "total_alerts",
        "total_pages",
        "inventory_id",
        "days_until_stockout",
    )


def alert_replies(
    spark: SparkSession,
    source: Source,
    *,
    requests: str | DataFrame | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the full API response for each logged alert request.

    A response contains the totals and the page's ``alerts`` as nested records with suppliers.
    For an unknown tenant it contains only the ``error``.
    """
    tables = open_tables(spark, source)
    details = attach_supplier(
        filter_below_threshold(get_monitored_positions(tables)), tables
    )
    response_rows = answer_alert_requests(spark, tables, requests=requests, as_of=as_of)
    ranked_alert = when(col("alert_rank") > 0, struct("alert_rank", "alert"))
    is_ok = col("status") == OK
    return (
        with_alert_record(response_rows.join(details, "inventory_id", "left"))
        .groupBy(
            "request_id", "status", "total_alerts", "page", "per_page", "total_pages"
        )
        .agg(
            when(is_ok, sort_array(collect_list(ranked_alert))["alert"]).alias("alerts")
        )
        .withColumn("error", when(~is_ok, UNKNOWN_COMPANY_MESSAGE))
    )

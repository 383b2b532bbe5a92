"""Client-facing alert reports: paginated nested records with totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.numbers import ceil_div, coalesce_zero
from tallyhouse.functions.times import AS_OF
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import first_rows
from tallyhouse.plans.alerts.arguments import DAYS_ARG, PAGE_ARG, PER_PAGE_ARG
from tallyhouse.plans.alerts.low_stock import (
    attach_supplier,
    filter_below_threshold,
    filter_with_recent_sales,
    low_stock_alerts,
    get_open_alerts,
    scope_tables,
    scope_to_company,
    urgency_order,
    get_monitored_positions,
    with_urgency_ratio,
)
from tallyhouse.plans.movements import LOOKBACK_DAYS, sales_in_lookback
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Source, open_for_update, open_tables

# Schema of the service's alert report, plus company_id.
ALERTS_TYPE = """array<struct<
    product_id: bigint, product_name: string, sku: string,
    warehouse_id: bigint, warehouse_name: string,
    current_stock: int, threshold: int, days_until_stockout: bigint,
    supplier: struct<id: bigint, name: string, contact_email: string>>>"""
REPORT_FIELDS = {
    "company_id": "bigint",
    "alerts": ALERTS_TYPE,
    "total_alerts": "bigint",
    "page": "bigint",
    "per_page": "int",
    "total_pages": "bigint",
}
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_FIELDS.items()
)

ALERT_PAGES = "alert_pages"
EXPORT_PAGE_SIZE = 25


def with_alert_record(alerts: DataFrame) -> DataFrame:
    """Add the client-facing ``alert`` struct. Its ``supplier`` field is null if there is none."""
    supplier = struct(
        col("supplier_id").alias("id"),
        col("supplier_name").alias("name"),
        col("supplier_email").alias("contact_email"),
    )
    record = struct(
        "product_id",
        "product_name",
        "sku",
        "warehouse_id",
        "warehouse_name",
        "current_stock",
        "threshold",
        "days_until_stockout",
        when(col("supplier_id").isNotNull(), supplier).alias("supplier"),
    )
    return alerts.withColumn("alert", record)


def count_alerts(alerts: DataFrame, companies: DataFrame) -> DataFrame:
    """Return ``total_alerts`` for every company, with 0 for companies without alerts."""
    counts = alerts.groupBy("company_id").count()
    return (
        companies.select(col("id").alias("company_id"))
        .join(counts, "company_id", "left")
        .select("company_id", coalesce_zero("count").alias("total_alerts"))
    )


def with_page_counts(counts: DataFrame, per_page: Column | int) -> DataFrame:
    """Add ``per_page`` and ``total_pages``. ``total_pages`` is 0 when there are no alerts."""
    return counts.withColumns(
        {
            "per_page": lit(per_page),
            "total_pages": ceil_div(col("total_alerts"), per_page),
        }
    )


def paginate(alerts: DataFrame, per_page: int) -> DataFrame:
    """Return one row per company and ``page``, with that page's ``alerts`` sorted by rank."""
    sorted_alerts = sort_array(collect_list(struct("alert_rank", "alert")))
    return (
        with_alert_record(alerts)
        .withColumn("page", ceil_div(col("alert_rank"), per_page))
        .groupBy("company_id", "page")
        .agg(sorted_alerts["alert"].alias("alerts"))
    )


def _build_report(pages: DataFrame, totals: DataFrame, empty_page: int) -> DataFrame:
    """Join pages to totals. A company with no pages gets an empty one numbered ``empty_page``."""
    non_empty_pages = lookup(pages, totals, "company_id")
    empty_pages = totals.where(col("total_pages") < empty_page).withColumns(
        {"page": lit(empty_page), "alerts": array().cast(ALERTS_TYPE)}
    )
    return non_empty_pages.unionByName(empty_pages).select(*REPORT_FIELDS)


def alert_totals(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    per_page: int = PER_PAGE_ARG.default,
) -> DataFrame:
    """Count alerts and pages per tenant without computing estimates, suppliers or ranks."""
    tables = open_tables(spark, source)
    sale_rows = sales_in_lookback(tables.ledger, as_of, DAYS_ARG.value(days))
    alerts = filter_with_recent_sales(
        filter_below_threshold(get_monitored_positions(tables)), sale_rows
    )
    return with_page_counts(
        count_alerts(alerts, tables.companies), PER_PAGE_ARG.value(per_page)
    )


def low_stock_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    company_id: int | None = None,
    warehouse_id: int | None = None,
    page: int = PAGE_ARG.default,
    per_page: int = PER_PAGE_ARG.default,
) -> DataFrame:
    """Return one page of alerts per tenant, with totals across all pages.

    A page past the end is empty but still has correct totals. An unknown tenant returns no row.
    """
    tables = scope_tables(open_tables(spark, source), company_id, warehouse_id)
    page = PAGE_ARG.value(page)
    per_page = PER_PAGE_ARG.value(per_page)
    alerts = with_urgency_ratio(materialize(get_open_alerts(tables, as_of, days)))
    top_alerts = first_rows(
        alerts, ["company_id"], urgency_order(), page * per_page, "alert_rank"
    )
    page_alerts = top_alerts.where(ceil_div(col("alert_rank"), per_page) == page)
    counts = scope_to_company(count_alerts(alerts, tables.companies), company_id)
    pages = paginate(attach_supplier(page_alerts, tables), per_page)
    return _build_report(pages, with_page_counts(counts, per_page), empty_page=page)


def export_report_json(report: DataFrame, store: Store) -> str:
    """Write the pages as JSON Lines with explicit nulls and return the output folder.

    Each export is written to a new, dedicated folder. Once the write completes, that folder
    replaces the previous one as the path returned by ``get_export_folder``.
    """
    document = to_json(struct(*REPORT_FIELDS), {"ignoreNullFields": "false"})
    folder_name = store.new_folder_name(ALERT_PAGES)
    report.select(document).write.text(f"{store.root}/{folder_name}")
    store.commit({}, **{ALERT_PAGES: folder_name})
    return get_export_folder(store)


def get_export_folder(store: Store) -> str:
    """Return the folder that contains only the current export, readable by any JSON reader."""
    return f"{store.root}/{store.progress[ALERT_PAGES]}"


def read_report_json(store: Store) -> DataFrame:
    """Read the exported pages with the report schema, keeping the raw JSON in ``document``."""
    documents = store.spark.read.text(get_export_folder(store)).select(
        from_json("value", REPORT_SCHEMA).alias("report"),
        col("value").alias("document"),
    )
    return documents.select("report.*", "document")


def export_alert_pages(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    per_page: int = EXPORT_PAGE_SIZE,
) -> DataFrame:
    """Export all pages of every tenant's alert report as JSON and return a summary row per page.

    A tenant without alerts gets one empty page. The result is read back from the exported files
    in the ``target`` store (see ``get_export_folder``).
    """
    tables, store = open_for_update(spark, source, target)
    per_page = PER_PAGE_ARG.value(per_page)
    alerts = low_stock_alerts(spark, tables, as_of=as_of, days=days)
    totals = with_page_counts(count_alerts(alerts, tables.companies), per_page)
    export_report_json(
        _build_report(paginate(alerts, per_page), totals, empty_page=1), store
    )

    alerts_without_supplier = F.filter(
        "alerts", lambda alert: alert["supplier"].isNull()
    )
    return read_report_json(store).select(
        "company_id",
        "page",
        "total_alerts",
        "total_pages",
        col("alerts.product_id").alias("product_ids"),
        size(alerts_without_supplier).cast("bigint").alias("without_supplier"),
        "document",
    )

"""Registry of jobs by name. Each job is called as ``job(spark, source, **options)``."""

from tallyhouse.plans import nightly
from tallyhouse.plans.alerts import (
    backtest,
    history,
    low_stock,
    position_thresholds,
    report,
    requests,
    views,
)
from tallyhouse.plans.bundles import deduction, planning, structure
from tallyhouse.plans.catalog import duplicates, ghosts, merging
from tallyhouse.plans.costing import costs
from tallyhouse.plans.integrity import audits, deletes, quarantine, tenants
from tallyhouse.plans.ledger import (
    arrivals,
    balances,
    corrections,
    losses,
    matching,
    reconciliation,
    replay,
)
from tallyhouse.plans.models import anomalies, categories, deliveries, demand, stockouts
from tallyhouse.plans.onboarding import creation, dry_runs, parsing
from tallyhouse.plans.purchasing import (
    orders,
    prices,
    replenishment,
    sourcing,
    thresholds,
)
from tallyhouse.plans.sales import baskets, rates, summaries
from tallyhouse.plans.stock import levels, stocktake
from tallyhouse.streaming import alerts, ledger, onboarding, sessions, transfers

_ALL_JOBS = (
    low_stock.low_stock_alerts,
    report.low_stock_report,
    report.alert_totals,
    report.export_alert_pages,
    requests.answer_alert_requests,
    history.backfill_alert_history,
    history.merge_alert_state,
    requests.alert_replies,
    position_thresholds.warehouse_threshold_alerts,
    backtest.backtest_stockout_estimates,
    views.explain_alerts,
    views.stock_positions,
    views.below_threshold,
    views.recent_sales,
    views.supplier_candidates,
    views.preferred_supplier,
    views.unknown_companies,
    parsing.parse_product_requests,
    dry_runs.validate_requests,
    dry_runs.flag_existing_skus,
    dry_runs.create_products_company_scope,
    creation.create_products,
    creation.store_onboarded_products,
    audits.audit_row_rules,
    audits.audit_type_bounds,
    audits.audit_unique_keys,
    audits.audit_foreign_keys,
    audits.audit_tenant_isolation,
    quarantine.load_tables_with_quarantine,
    deletes.blocked_deletes,
    deletes.cascade_delete_products,
    deletes.purge_tenants,
    deletes.detach_categories,
    tenants.split_tenants,
    balances.stock_history,
    balances.stockout_episodes,
    balances.monthly_stock_rollforward,
    balances.inventory_turnover,
    matching.match_transfers,
    matching.match_returns,
    matching.double_booked_movements,
    reconciliation.audit_ledger_entries,
    reconciliation.reconcile_stock,
    reconciliation.post_movements_to_stock,
    corrections.book_ledger_corrections,
    replay.replay_without_overselling,
    arrivals.ledger_arrival_delays,
    losses.shrinkage_by_operator,
    levels.available_stock,
    levels.dormant_stock,
    levels.stock_aging,
    levels.stock_valuation_rollup,
    stocktake.stocktake_plan,
    stocktake.stocktake_sample,
    rates.smoothed_sales_rate,
    rates.fit_sales_trends,
    rates.refresh_daily_sales,
    summaries.abc_classification,
    summaries.approx_distinct_sales,
    summaries.approx_sale_value_percentiles,
    summaries.approx_top_sellers,
    baskets.frequent_baskets,
    sourcing.compare_supplier_choices,
    sourcing.effective_lead_times,
    sourcing.sole_supplier_exposure,
    orders.purchase_order_totals,
    orders.match_purchase_receipts,
    orders.supplier_scorecard,
    prices.purchase_price_history,
    prices.upsert_supply_prices,
    replenishment.stockout_before_delivery,
    replenishment.draft_reorders,
    nightly.nightly_replenishment,
    replenishment.rebalance_stock,
    thresholds.threshold_adequacy,
    thresholds.recommend_thresholds,
    costs.margin_at_last_cost,
    costs.fifo_cost_of_sales,
    costs.moving_average_cost,
    structure.explode_bundles,
    structure.bundle_cycles,
    planning.buildable_bundles,
    planning.bundle_cost_rollup,
    planning.component_demand,
    planning.bundle_component_alerts,
    deduction.deduct_bundle_sales,
    duplicates.sku_collisions,
    duplicates.duplicate_supplier_groups,
    duplicates.near_duplicate_products,
    duplicates.duplicate_product_groups,
    merging.merge_duplicate_suppliers,
    ghosts.ghost_products,
    demand.forecast_demand,
    demand.cluster_demand_patterns,
    demand.estimate_lost_sales,
    stockouts.predict_stockout_risk,
    deliveries.predict_delivery_days,
    categories.suggest_categories,
    anomalies.detect_unusual_movements,
    ledger.stream_ingest_ledger,
    ledger.stream_stock_balances,
    ledger.stream_sales_windows,
    alerts.stream_low_stock_alerts,
    alerts.stream_threshold_crossings,
    onboarding.stream_create_products,
    sessions.stream_operator_sessions,
    transfers.stream_overdue_transfers,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}

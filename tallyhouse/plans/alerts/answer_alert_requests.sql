WITH typed AS (
    SELECT DISTINCT request_id, company_id,
           TRY_CAST(regexp_extract(COLUMNS('_arg$'), '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    FROM api_requests WHERE http_method = 'GET'
), requests AS (
    SELECT request_id, company_id, warehouse_arg AS warehouse_filter,
           if(days_arg >= 1, days_arg, 30) AS days,
           if(page_arg >= 1, page_arg, 1) AS page,
           if(per_page_arg BETWEEN 1 AND 100, per_page_arg, 50)::INTEGER AS per_page
    FROM typed WHERE company_id IN (SELECT id FROM companies)
), alerts AS (
    SELECT r.request_id, i.id AS inventory_id,
           i.quantity / (nullif(abs(sum(m.quantity_change)), 0)::DOUBLE / r.days) AS days_left,
           row_number() OVER (
               PARTITION BY r.request_id
               ORDER BY i.quantity / nullif(p.low_stock_threshold, 0) NULLS LAST,
                        p.name NULLS LAST, p.id, w.id, i.id) AS alert_rank
    FROM requests r
    JOIN warehouses w ON w.company_id = r.company_id AND w.id = coalesce(r.warehouse_filter, w.id)
    JOIN inventory i ON i.warehouse_id = w.id
    JOIN products p ON p.id = i.product_id AND p.is_active AND p.low_stock_threshold > i.quantity
    JOIN {{distinct_ledger}} m ON m.product_id = p.id AND m.warehouse_id = w.id
    WHERE m.transaction_type = 'sale' AND DATE '2025-07-01' - m.created_at::DATE <= r.days
    GROUP BY r.request_id, r.days, i.id, i.quantity, p.id, p.name, p.low_stock_threshold, w.id
), totals AS (
    SELECT r.*, (SELECT count(*) FROM alerts a WHERE a.request_id = r.request_id) AS total_alerts
    FROM requests r
)
SELECT t.request_id, coalesce(a.alert_rank, 0) AS alert_rank, 200 AS status, t.days, t.page,
       t.per_page, t.total_alerts, ceil(t.total_alerts / t.per_page)::BIGINT AS total_pages,
       a.inventory_id, ceil(a.days_left)::BIGINT AS days_until_stockout
FROM totals t
LEFT JOIN alerts a ON a.request_id = t.request_id AND (a.alert_rank - 1) // t.per_page + 1 = t.page
UNION ALL BY NAME
SELECT request_id, 0 AS alert_rank, 404 AS status FROM typed ANTI JOIN requests USING (request_id)

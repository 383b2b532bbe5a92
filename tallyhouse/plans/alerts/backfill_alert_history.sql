WITH days AS (
    SELECT DATE '2025-05-31' + n::INTEGER AS day FROM range(31) t(n)
), alerting AS (
    SELECT w.company_id, m.product_id, m.warehouse_id, d.day
    FROM {{distinct_ledger}} m
    JOIN days d ON m.created_at::DATE <= d.day
    JOIN warehouses w ON w.id = m.warehouse_id
    JOIN products p ON p.id = m.product_id AND p.is_active
    GROUP BY ALL
    HAVING sum(m.quantity_change) < max(p.low_stock_threshold)
       AND bool_or(m.transaction_type = 'sale' AND m.created_at::DATE > d.day - 30)
), compared AS (
    SELECT company_id, day, today, yesterday
    FROM (SELECT *, true AS today FROM alerting)
    FULL JOIN (SELECT * REPLACE (day + 1 AS day), true AS yesterday FROM alerting)
        USING (company_id, product_id, warehouse_id, day)
)
SELECT company_id, day AS alert_date, count(today) AS alerts,
       count(today) FILTER (yesterday IS NULL) AS opened,
       count(yesterday) FILTER (today IS NULL) AS cleared
FROM (SELECT DISTINCT company_id, day FROM warehouses JOIN days ON day >= '2025-06-01')
LEFT JOIN compared USING (company_id, day)
GROUP BY ALL

WITH days AS (
    SELECT unnest(range(min(created_at)::DATE, DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM inventory_transactions
), standing AS MATERIALIZED (
    SELECT m.product_id, m.warehouse_id, d.day, w.company_id, p.low_stock_threshold AS threshold,
           sum(m.quantity_change)::BIGINT AS balance,
           abs(sum(m.quantity_change)
               FILTER (m.transaction_type = 'sale' AND m.created_at::DATE > d.day - 30)) AS sold
    FROM {{distinct_ledger}} m
    JOIN days d ON m.created_at::DATE <= d.day
    JOIN warehouses w ON w.id = m.warehouse_id
    JOIN products p ON p.id = m.product_id AND p.is_active
    GROUP BY ALL
), alerting AS (
    FROM standing WHERE balance < threshold AND sold IS NOT NULL
), opened AS (
    FROM alerting
    ANTI JOIN (SELECT * REPLACE (day + 1 AS day) FROM alerting) USING (product_id, warehouse_id, day)
)
SELECT o.product_id, o.warehouse_id, o.day AS opened_on, o.company_id, o.balance,
       ceil(o.balance / (nullif(o.sold, 0)::DOUBLE / 30))::BIGINT AS estimated_days,
       CASE WHEN e.balance <= 0 THEN 'ran_out' WHEN e.balance > 0 THEN 'restocked'
            ELSE 'pending' END AS outcome,
       (e.day - o.day)::INTEGER AS actual_days,
       if(outcome = 'ran_out', actual_days - estimated_days, NULL) AS error_days
FROM opened o
ASOF LEFT JOIN (FROM standing WHERE balance <= 0 OR balance >= threshold) e
    ON e.product_id = o.product_id AND e.warehouse_id = o.warehouse_id AND o.day <= e.day

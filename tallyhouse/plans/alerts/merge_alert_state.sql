WITH alerting AS (
    SELECT i.id, w.company_id, i.run_at,
           i.quantity - coalesce(sum(m.quantity_change) FILTER (
               m.created_at >= i.run_at AND m.created_at < '2025-07-01'), 0) AS stock
    FROM (SELECT *, unnest([TIMESTAMP '2025-06-24', TIMESTAMP '2025-07-01']) AS run_at
          FROM inventory) i
    JOIN warehouses w ON w.id = i.warehouse_id
    JOIN products p ON p.id = i.product_id AND p.is_active
    JOIN {{distinct_ledger}} m ON m.product_id = p.id AND m.warehouse_id = w.id
    GROUP BY i.id, i.quantity, w.company_id, i.run_at
    HAVING stock < max(p.low_stock_threshold)
       AND bool_or(m.transaction_type = 'sale' AND m.created_at < i.run_at
                   AND m.created_at >= i.run_at - INTERVAL 30 DAY)
)
SELECT id AS inventory_id, company_id,
       CASE WHEN count(*) = 2 THEN 'ongoing' WHEN min(run_at) = '2025-07-01' THEN 'new'
            ELSE 'resolved' END AS state,
       min(run_at) AS opened_at,
       if(state = 'resolved', TIMESTAMP '2025-07-01', NULL) AS resolved_at,
       arg_max(stock, run_at)::BIGINT AS last_stock
FROM alerting GROUP BY id, company_id

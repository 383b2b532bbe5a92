SELECT transaction_id AS start_id, product_id, warehouse_id, created_at AS started_at,
       min(created_at) FILTER (balance > 0) OVER (
           PARTITION BY product_id, warehouse_id ORDER BY created_at DESC, transaction_id DESC
       ) AS ended_at,
       date_diff('microsecond', created_at, coalesce(ended_at, TIMESTAMP '2025-07-01'))
           / 3600e6 AS duration_hours
FROM {{stock_history}}
WHERE created_at < '2025-07-01'
QUALIFY balance <= 0 AND balance - quantity_change > 0

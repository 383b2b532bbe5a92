SELECT product_id, warehouse_id, created_at::DATE AS sale_date, count(*) AS sale_rows,
       -sum(quantity_change)::BIGINT AS net_units
FROM {{distinct_ledger}} WHERE transaction_type = 'sale' AND created_at IS NOT NULL
GROUP BY ALL

SELECT m.warehouse_id, (m.created_at::DATE - back::INTEGER)::TIMESTAMP AS window_start,
       count(*) AS sale_rows, -sum(m.quantity_change)::BIGINT AS net_units,
       coalesce(sum(-m.quantity_change * p.price), 0)::DECIMAL(38, 2) AS revenue
FROM (SELECT *, unnest(range(7)) AS back FROM {{distinct_ledger}}) m
LEFT JOIN products p ON p.id = m.product_id
WHERE m.transaction_type = 'sale' AND m.created_at IS NOT NULL
GROUP BY ALL

SELECT i.id AS inventory_id, i.product_id, i.warehouse_id, i.quantity,
       max(m.created_at) AS last_sale_at,
       (DATE '2025-07-01' - last_sale_at::DATE)::INTEGER AS idle_days,
       (i.quantity::BIGINT * p.cost_price)::DECIMAL(38, 2) AS stock_value
FROM inventory i
JOIN products p ON p.id = i.product_id
LEFT JOIN inventory_transactions m
    ON m.product_id = i.product_id AND m.warehouse_id = i.warehouse_id
   AND m.transaction_type = 'sale'
WHERE i.quantity > 0
GROUP BY i.id, i.product_id, i.warehouse_id, i.quantity, p.cost_price
HAVING count(*) FILTER (m.created_at >= '2025-06-01') = 0

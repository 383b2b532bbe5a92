SELECT m.id AS transaction_id, m.product_id, m.warehouse_id, m.created_at,
       sum(m.quantity_change) OVER (PARTITION BY m.product_id, m.warehouse_id ORDER BY m.id)
           ::BIGINT AS balance,
       p.low_stock_threshold AS threshold
FROM {{distinct_ledger}} m JOIN products p ON p.id = m.product_id AND p.is_active
QUALIFY balance < threshold AND balance - m.quantity_change >= threshold

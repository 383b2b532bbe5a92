SELECT id AS transaction_id, product_id, warehouse_id, created_at,
       quantity_change::INTEGER AS quantity_change,
       sum(quantity_change) OVER (
           PARTITION BY product_id, warehouse_id ORDER BY created_at NULLS LAST, id
       )::BIGINT AS balance
FROM {{distinct_ledger}}

SELECT product_id, warehouse_id, sum(quantity_change)::BIGINT AS balance, count(*) AS movements,
       last(id ORDER BY created_at NULLS FIRST, id) AS last_id,
       last(transaction_type ORDER BY created_at NULLS FIRST, id) AS last_type,
       max(created_at) AS last_at
FROM {{distinct_ledger}} GROUP BY ALL

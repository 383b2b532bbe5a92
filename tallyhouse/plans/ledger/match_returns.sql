WITH sales AS (
    SELECT product_id, warehouse_id, reference_id, -sum(quantity_change)::BIGINT AS sold_units,
           min(created_at) AS sold_at
    FROM {{distinct_ledger}} WHERE transaction_type = 'sale' GROUP BY ALL
)
SELECT id AS transaction_id, sold_units,
       sum(quantity_change) OVER (
           PARTITION BY product_id, warehouse_id, reference_id, if(reference_id IS NULL, id, NULL)
           ORDER BY id)::BIGINT AS returned_units,
       (created_at::DATE - sold_at::DATE)::INTEGER AS days_after_sale,
       CASE WHEN sold_units IS NULL THEN 'no_sale' WHEN returned_units > sold_units THEN 'excess'
            ELSE 'matched' END AS state
FROM {{distinct_ledger}} LEFT JOIN sales USING (product_id, warehouse_id, reference_id)
WHERE transaction_type = 'return'

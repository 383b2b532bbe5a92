SELECT reference_id, product_id,
       -sum(quantity_change) FILTER (transaction_type = 'transfer_out')::BIGINT AS units_out,
       sum(quantity_change) FILTER (transaction_type = 'transfer_in')::BIGINT AS units_in,
       count(*) AS legs,
       CASE WHEN units_out IS NULL THEN 'in_only' WHEN units_in IS NULL THEN 'out_only'
            WHEN units_out = units_in THEN 'balanced' ELSE 'mismatch' END AS state
FROM {{distinct_ledger}}
WHERE transaction_type IN ('transfer_out', 'transfer_in') AND reference_id IS NOT NULL
GROUP BY reference_id, product_id

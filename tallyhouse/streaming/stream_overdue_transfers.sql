WITH ledger AS {{distinct_ledger}}
SELECT sent.id AS transaction_id, -sent.quantity_change AS units_sent,
       coalesce(sum(came.quantity_change), 0)::BIGINT AS units_arrived,
       min(came.created_at) AS first_arrival_at,
       CASE WHEN count(came.id) > 0 AND units_arrived >= units_sent THEN 'arrived'
            WHEN sent.created_at + INTERVAL 7 DAY > '2025-07-01' THEN 'in_transit'
            ELSE 'overdue' END AS state
FROM ledger sent
LEFT JOIN ledger came
    ON came.transaction_type = 'transfer_in' AND came.product_id = sent.product_id
   AND came.reference_id = sent.reference_id
   AND came.created_at BETWEEN sent.created_at AND sent.created_at + INTERVAL 7 DAY
WHERE sent.transaction_type = 'transfer_out' AND sent.created_at IS NOT NULL
GROUP BY sent.id, sent.quantity_change, sent.created_at

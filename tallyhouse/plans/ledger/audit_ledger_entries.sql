SELECT * FROM (
    SELECT m.id AS transaction_id, unnest([
        if(transaction_type NOT IN
           ('purchase', 'sale', 'adjustment', 'transfer_in', 'transfer_out', 'return'),
           'unknown_type', NULL),
        if(transaction_type IN ('sale', 'transfer_out') AND quantity_change > 0
           OR transaction_type IN ('purchase', 'transfer_in', 'return') AND quantity_change < 0,
           'unusual_sign', NULL),
        if(quantity_change = 0, 'zero_change', NULL),
        if(created_at IS NULL, 'undated', NULL),
        if(created_at > '2025-07-01', 'future', NULL),
        if(i.product_id <> m.product_id OR i.warehouse_id <> m.warehouse_id,
           'position_mismatch', NULL)]) AS rule
    FROM {{distinct_ledger}} m LEFT JOIN inventory i ON i.id = m.inventory_id
) WHERE rule IS NOT NULL

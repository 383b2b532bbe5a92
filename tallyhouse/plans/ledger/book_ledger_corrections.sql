WITH reversals AS (
    SELECT 'reversal' AS kind, id AS source_id, inventory_id, product_id, warehouse_id,
           transaction_type, -quantity_change::BIGINT AS quantity_change, created_at
    FROM {{distinct_ledger}} WHERE id IN (SELECT transaction_id FROM {{double_booked_movements}})
), movements AS (
    FROM {{distinct_ledger}} UNION ALL BY NAME FROM reversals
), balancings AS (
    SELECT 'balancing', id, id, product_id, warehouse_id, 'adjustment',
           quantity - (SELECT coalesce(sum(m.quantity_change), 0)::BIGINT FROM movements m
                       WHERE m.inventory_id = i.id
                         AND (m.created_at > i.updated_at) IS NOT TRUE) AS difference,
           updated_at
    FROM inventory i
)
SELECT kind, source_id,
       (SELECT greatest(max(id), 0) FROM inventory_transactions)
           + row_number() OVER (ORDER BY kind, source_id) AS transaction_id,
       * EXCLUDE (kind, source_id)
FROM (FROM reversals UNION ALL FROM balancings WHERE difference <> 0)

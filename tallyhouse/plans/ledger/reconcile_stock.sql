SELECT i.id AS inventory_id, product_id, warehouse_id, i.quantity,
       sum(if(transaction_type = 'purchase', quantity_change, 0))::BIGINT AS purchase_units,
       sum(if(transaction_type = 'sale', quantity_change, 0))::BIGINT AS sale_units,
       sum(if(transaction_type = 'adjustment', quantity_change, 0))::BIGINT AS adjustment_units,
       sum(if(transaction_type = 'transfer_in', quantity_change, 0))::BIGINT AS transfer_in_units,
       sum(if(transaction_type = 'transfer_out', quantity_change, 0))::BIGINT AS transfer_out_units,
       sum(if(transaction_type = 'return', quantity_change, 0))::BIGINT AS return_units,
       sum(if(transaction_type NOT IN
              ('purchase', 'sale', 'adjustment', 'transfer_in', 'transfer_out', 'return'),
              quantity_change, 0))::BIGINT AS other_units,
       coalesce(sum(quantity_change), 0)::BIGINT AS ledger_total,
       i.quantity - ledger_total AS drift
FROM inventory i LEFT JOIN {{distinct_ledger}} USING (product_id, warehouse_id)
GROUP BY i.id, product_id, warehouse_id, i.quantity

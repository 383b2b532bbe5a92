SELECT DISTINCT * REPLACE (quantity_change::BIGINT AS quantity_change) FROM inventory_transactions

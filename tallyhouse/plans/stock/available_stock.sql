SELECT i.id AS inventory_id, i.product_id, i.warehouse_id,
       i.quantity::BIGINT - i.reserved_qty AS available, available < 0 AS oversold,
       coalesce(available < p.low_stock_threshold AND i.quantity >= p.low_stock_threshold, false)
           AS hidden_low
FROM inventory i LEFT JOIN products p ON p.id = i.product_id

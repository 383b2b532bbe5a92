SELECT i.id AS inventory_id, w.company_id, i.product_id, i.warehouse_id, p.sku,
       i.quantity AS current_stock, p.low_stock_threshold AS threshold, p.name AS product_name,
       w.name AS warehouse_name
FROM inventory i JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id

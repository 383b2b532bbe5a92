SELECT * EXCLUDE (product_name, warehouse_name), current_stock / nullif(threshold, 0) AS ratio
FROM {{stock_positions}}
WHERE current_stock < threshold AND product_id IN (SELECT id FROM products WHERE is_active)

SELECT i.id AS inventory_id, w.company_id, i.quantity AS current_stock,
       p.low_stock_threshold AS threshold, s.total_sold,
       ceil(i.quantity / nullif(s.daily_sales_rate, 0))::BIGINT AS days_until_stockout,
       CASE WHEN i.id IN (SELECT a.inventory_id FROM {{low_stock_alerts}} a) THEN 'alert'
            WHEN w.id IS NULL THEN 'unknown_warehouse'
            WHEN p.id IS NULL THEN 'unknown_product'
            WHEN p.is_active IS NOT TRUE THEN 'inactive_product'
            WHEN p.low_stock_threshold IS NULL THEN 'no_threshold'
            WHEN i.quantity >= p.low_stock_threshold THEN 'enough_stock'
            ELSE 'not_selling' END AS verdict
FROM inventory i
LEFT JOIN {{recent_sales}} s USING (product_id, warehouse_id)
LEFT JOIN products p ON p.id = i.product_id
LEFT JOIN warehouses w ON w.id = i.warehouse_id

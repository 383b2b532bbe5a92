SELECT 'products' AS table_name, id, company_id AS first_part, sku AS second_part
FROM products WHERE sku IS NOT NULL
UNION ALL SELECT 'product_bundles', id, bundle_id, component_id::VARCHAR FROM product_bundles
UNION ALL SELECT 'product_suppliers', id, product_id, supplier_id::VARCHAR FROM product_suppliers
UNION ALL SELECT 'inventory', id, product_id, warehouse_id::VARCHAR FROM inventory

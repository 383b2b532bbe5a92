SELECT 'companies' AS table_name, id FROM companies
UNION ALL SELECT 'warehouses', id FROM warehouses
UNION ALL SELECT 'product_categories', id FROM product_categories
UNION ALL SELECT 'products', id FROM products
UNION ALL SELECT 'product_bundles', id FROM product_bundles
UNION ALL SELECT 'suppliers', id FROM suppliers
UNION ALL SELECT 'product_suppliers', id FROM product_suppliers
UNION ALL SELECT 'inventory', id FROM inventory
UNION ALL SELECT 'inventory_transactions', id FROM inventory_transactions
UNION ALL SELECT 'purchase_orders', id FROM purchase_orders
UNION ALL SELECT 'purchase_order_items', id FROM purchase_order_items

SELECT 'companies' AS table_name, id AS row_id, 'not_null:name' AS rule
FROM companies WHERE name IS NULL
UNION SELECT 'warehouses', id, 'not_null:name' FROM warehouses WHERE name IS NULL
UNION SELECT 'product_categories', id, 'not_null:name' FROM product_categories WHERE name IS NULL
UNION SELECT 'suppliers', id, 'not_null:name' FROM suppliers WHERE name IS NULL
UNION SELECT 'products', id, 'not_null:name' FROM products WHERE name IS NULL
UNION SELECT 'products', id, 'not_null:sku' FROM products WHERE sku IS NULL
UNION SELECT 'products', id, 'not_null:price' FROM products WHERE price IS NULL
UNION SELECT 'products', id, 'check:price' FROM products WHERE price < 0
UNION SELECT 'products', id, 'check:cost_price' FROM products WHERE cost_price < 0
UNION SELECT 'products', id, 'check:low_stock_threshold' FROM products WHERE low_stock_threshold < 0
UNION SELECT 'product_bundles', id, 'check:quantity' FROM product_bundles WHERE quantity <= 0
UNION SELECT 'product_bundles', id, 'check:self_bundle' FROM product_bundles
      WHERE bundle_id = component_id
UNION SELECT 'inventory', id, 'check:quantity' FROM inventory WHERE quantity < 0
UNION SELECT 'inventory', id, 'check:reserved_qty' FROM inventory WHERE reserved_qty < 0
UNION SELECT 'purchase_order_items', id, 'check:quantity' FROM purchase_order_items
      WHERE quantity <= 0
UNION SELECT 'purchase_order_items', id, 'not_null:unit_price' FROM purchase_order_items
      WHERE unit_price IS NULL

SELECT * FROM (
    SELECT 'warehouses', id, 'company_id', 'companies', company_id, 'cascade'
    FROM warehouses
    UNION
    SELECT 'product_categories', id, 'company_id', 'companies', company_id, 'cascade'
    FROM product_categories
    UNION
    SELECT 'products', id, 'company_id', 'companies', company_id, 'cascade'
    FROM products
    UNION
    SELECT 'products', id, 'category_id', 'product_categories', category_id, 'set null'
    FROM products
    UNION
    SELECT 'product_bundles', id, 'bundle_id', 'products', bundle_id, 'cascade'
    FROM product_bundles
    UNION
    SELECT 'product_bundles', id, 'component_id', 'products', component_id, 'cascade'
    FROM product_bundles
    UNION
    SELECT 'suppliers', id, 'company_id', 'companies', company_id, 'cascade'
    FROM suppliers
    UNION
    SELECT 'product_suppliers', id, 'product_id', 'products', product_id, 'cascade'
    FROM product_suppliers
    UNION
    SELECT 'product_suppliers', id, 'supplier_id', 'suppliers', supplier_id, 'cascade'
    FROM product_suppliers
    UNION
    SELECT 'inventory', id, 'product_id', 'products', product_id, 'cascade'
    FROM inventory
    UNION
    SELECT 'inventory', id, 'warehouse_id', 'warehouses', warehouse_id, 'cascade'
    FROM inventory
    UNION
    SELECT 'inventory_transactions', id, 'inventory_id', 'inventory', inventory_id, 'cascade'
    FROM inventory_transactions
    UNION
    SELECT 'inventory_transactions', id, 'product_id', 'products', product_id, 'no action'
    FROM inventory_transactions
    UNION
    SELECT 'inventory_transactions', id, 'warehouse_id', 'warehouses', warehouse_id, 'no action'
    FROM inventory_transactions
    UNION
    SELECT 'purchase_orders', id, 'company_id', 'companies', company_id, 'no action'
    FROM purchase_orders
    UNION
    SELECT 'purchase_orders', id, 'supplier_id', 'suppliers', supplier_id, 'no action'
    FROM purchase_orders
    UNION
    SELECT 'purchase_orders', id, 'warehouse_id', 'warehouses', warehouse_id, 'no action'
    FROM purchase_orders
    UNION
    SELECT 'purchase_order_items', id, 'po_id', 'purchase_orders', po_id, 'cascade'
    FROM purchase_order_items
    UNION
    SELECT 'purchase_order_items', id, 'product_id', 'products', product_id, 'no action'
    FROM purchase_order_items
) keys (table_name, row_id, column_name, parent_table, parent_id, on_delete)
WHERE parent_id IS NOT NULL

WITH texts (table_name, row_id, column_name, value, max_length) AS (
    SELECT 'companies', id, 'name', name, 255 FROM companies
    UNION SELECT 'companies', id, 'email', email, 255 FROM companies
    UNION SELECT 'companies', id, 'phone', phone, 50 FROM companies
    UNION SELECT 'warehouses', id, 'name', name, 255 FROM warehouses
    UNION SELECT 'product_categories', id, 'name', name, 255 FROM product_categories
    UNION SELECT 'products', id, 'name', name, 255 FROM products
    UNION SELECT 'products', id, 'sku', sku, 100 FROM products
    UNION SELECT 'products', id, 'product_type', product_type, 50 FROM products
    UNION SELECT 'products', id, 'unit', unit, 50 FROM products
    UNION SELECT 'suppliers', id, 'name', name, 255 FROM suppliers
    UNION SELECT 'suppliers', id, 'contact_email', contact_email, 255 FROM suppliers
    UNION SELECT 'suppliers', id, 'contact_phone', contact_phone, 50 FROM suppliers
    UNION SELECT 'inventory_transactions', id, 'transaction_type', transaction_type, 50
          FROM inventory_transactions
    UNION SELECT 'inventory_transactions', id, 'reference_id', reference_id, 100
          FROM inventory_transactions
    UNION SELECT 'inventory_transactions', id, 'performed_by', performed_by, 255
          FROM inventory_transactions
    UNION SELECT 'purchase_orders', id, 'status', status, 50 FROM purchase_orders
)
SELECT table_name, row_id, column_name, length(value)::INTEGER AS actual_length, max_length
FROM texts WHERE length(value) > max_length

WITH RECURSIVE claimed (table_name, row_id, company_id) AS (
    SELECT 'companies', id, id FROM companies
    UNION SELECT 'warehouses', id, company_id FROM warehouses
    UNION SELECT 'product_categories', id, company_id FROM product_categories
    UNION SELECT 'products', id, company_id FROM products
    UNION SELECT 'suppliers', id, company_id FROM suppliers
    UNION SELECT 'purchase_orders', id, company_id FROM purchase_orders
    UNION SELECT 'product_bundles', r.id, company_id
        FROM product_bundles r LEFT JOIN products p ON p.id = r.bundle_id
    UNION SELECT 'product_suppliers', r.id, company_id
        FROM product_suppliers r LEFT JOIN products p ON p.id = r.product_id
    UNION SELECT 'inventory', r.id, company_id
        FROM inventory r LEFT JOIN warehouses p ON p.id = r.warehouse_id
    UNION SELECT 'inventory_transactions', r.id, company_id
        FROM inventory_transactions r LEFT JOIN warehouses p ON p.id = r.warehouse_id
    UNION SELECT 'purchase_order_items', r.id, company_id
        FROM purchase_order_items r LEFT JOIN purchase_orders p ON p.id = r.po_id
), owned AS MATERIALIZED (
    SELECT table_name, row_id, c.id AS company_id
    FROM claimed LEFT JOIN companies c ON c.id = claimed.company_id
), links (table_name, row_id, column_name, parent_table, parent_id) AS MATERIALIZED (
    FROM {{all_foreign_keys}}
), faulty AS (
    SELECT table_name, row_id FROM owned WHERE company_id IS NULL
    UNION ALL
    SELECT l.table_name, l.row_id
    FROM links l JOIN owned o USING (table_name, row_id)
    LEFT JOIN owned p ON p.table_name = l.parent_table AND p.row_id = l.parent_id
    WHERE p.company_id IS DISTINCT FROM o.company_id
), held AS (
    FROM faulty
    UNION
    SELECT l.table_name, l.row_id
    FROM links l JOIN held h ON h.table_name = l.parent_table AND h.row_id = l.parent_id
)
SELECT company_id, table_name, count(*) - count(held.row_id) AS exported_rows,
       count(held.row_id) AS held_rows
FROM owned LEFT JOIN held USING (table_name, row_id)
GROUP BY ALL

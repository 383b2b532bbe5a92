WITH targets AS (
    SELECT 'warehouses' AS parent_table, id AS parent_id FROM warehouses WHERE NOT is_active
    UNION ALL SELECT 'products', id FROM products WHERE NOT is_active
    UNION ALL SELECT 'suppliers', id FROM suppliers WHERE NOT is_active
), cascaded AS (
    SELECT 'inventory_transactions' AS table_name, m.id AS row_id
    FROM inventory_transactions m JOIN inventory i ON i.id = m.inventory_id
    WHERE i.product_id IN (SELECT id FROM products WHERE NOT is_active)
       OR i.warehouse_id IN (SELECT id FROM warehouses WHERE NOT is_active)
)
SELECT table_name, row_id, column_name, parent_table, parent_id
FROM {{all_foreign_keys}}
JOIN targets USING (parent_table, parent_id)
ANTI JOIN cascaded USING (table_name, row_id)
WHERE on_delete = 'no action'

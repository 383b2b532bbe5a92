SELECT * FROM (
    SELECT 'products', p.id, 'product_category', p.company_id, c.company_id
    FROM products p JOIN product_categories c ON c.id = p.category_id
    UNION ALL
    SELECT 'product_bundles', e.id, 'bundle_component', b.company_id, c.company_id
    FROM product_bundles e
    JOIN products b ON b.id = e.bundle_id JOIN products c ON c.id = e.component_id
    UNION ALL
    SELECT 'product_suppliers', l.id, 'product_supplier', p.company_id, s.company_id
    FROM product_suppliers l
    JOIN products p ON p.id = l.product_id JOIN suppliers s ON s.id = l.supplier_id
    UNION ALL
    SELECT 'inventory', i.id, 'product_warehouse', p.company_id, w.company_id
    FROM inventory i
    JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id
    UNION ALL
    SELECT 'purchase_orders', o.id, 'order_supplier', o.company_id, s.company_id
    FROM purchase_orders o JOIN suppliers s ON s.id = o.supplier_id
    UNION ALL
    SELECT 'purchase_orders', o.id, 'order_warehouse', o.company_id, w.company_id
    FROM purchase_orders o JOIN warehouses w ON w.id = o.warehouse_id
    UNION ALL
    SELECT 'purchase_order_items', l.id, 'order_product', o.company_id, p.company_id
    FROM purchase_order_items l
    JOIN purchase_orders o ON o.id = l.po_id JOIN products p ON p.id = l.product_id
) ties (table_name, row_id, rule, company_id, other_company_id)
WHERE company_id <> other_company_id

SELECT id AS product_id, company_id, sku, is_active,
       (SELECT count(DISTINCT m.id) FROM inventory_transactions m WHERE m.product_id = p.id)
           AS movements,
       (SELECT count(*) FROM purchase_order_items l WHERE l.product_id = p.id) AS order_lines,
       (SELECT count(DISTINCT bundle_id) FROM product_bundles WHERE component_id = p.id)
           AS parent_bundles
FROM products p WHERE id NOT IN (SELECT i.product_id FROM inventory i)

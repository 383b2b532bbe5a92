WITH paid AS (
    SELECT l.product_id, o.supplier_id, l.unit_price
    FROM purchase_order_items l JOIN purchase_orders o ON o.id = l.po_id
    WHERE l.unit_price > 0 AND o.status = 'received' AND o.order_date IS NOT NULL
      AND l.product_id IN (SELECT id FROM products) AND o.supplier_id IN (SELECT id FROM suppliers)
    QUALIFY row_number() OVER (
        PARTITION BY l.product_id, o.supplier_id ORDER BY o.order_date DESC, l.id DESC) = 1
)
SELECT product_id, supplier_id, id AS old_link_id,
       coalesce(id, (SELECT greatest(max(id), 0) FROM product_suppliers)
                    + row_number() OVER (PARTITION BY id ORDER BY product_id, supplier_id))
           AS link_id,
       coalesce(unit_price, l.supply_price) AS supply_price, lead_time_days,
       if(id IS NULL, false, is_preferred) AS is_preferred,
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN unit_price IS NULL OR unit_price = l.supply_price THEN 'unchanged'
            ELSE 'updated' END AS action
FROM product_suppliers l FULL JOIN paid USING (product_id, supplier_id)

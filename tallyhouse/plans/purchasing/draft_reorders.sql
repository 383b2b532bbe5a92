WITH lines AS (
    SELECT a.*,
           (a.sold + a.threshold - a.current_stock - (
               SELECT coalesce(sum(l.quantity), 0)
               FROM purchase_order_items l JOIN purchase_orders o ON o.id = l.po_id
               WHERE l.product_id = a.product_id AND o.warehouse_id = a.warehouse_id
                 AND l.quantity > 0 AND o.status IN ('draft', 'submitted')))::BIGINT AS quantity,
           coalesce((SELECT min(supply_price) FROM product_suppliers l
                     WHERE l.product_id = a.product_id AND l.supplier_id = a.supplier_id),
                    a.cost_price) AS unit_price
    FROM {{alert_details}} a WHERE a.supplier_id IS NOT NULL
)
SELECT inventory_id,
       greatest((SELECT max(id) FROM purchase_orders), (SELECT max(po_id) FROM purchase_order_items), 0)
           + dense_rank() OVER (ORDER BY supplier_id, warehouse_id) AS po_id,
       company_id, supplier_id, warehouse_id, product_id, quantity, unit_price,
       sum(quantity * unit_price) OVER (PARTITION BY supplier_id, warehouse_id)::DECIMAL(38, 2)
           AS order_total
FROM lines WHERE quantity > 0 AND unit_price IS NOT NULL

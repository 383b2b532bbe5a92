SELECT g.supplier_id,
       first(s.id) OVER (PARTITION BY g.group_id ORDER BY s.is_active IS NOT TRUE, s.id) AS kept_id,
       (SELECT count(*) FROM product_suppliers l WHERE l.supplier_id = s.id) AS links,
       (SELECT count(*) FROM purchase_orders o WHERE o.supplier_id = s.id) AS orders
FROM {{duplicate_supplier_groups}} g JOIN suppliers s ON s.id = g.supplier_id
QUALIFY kept_id <> s.id

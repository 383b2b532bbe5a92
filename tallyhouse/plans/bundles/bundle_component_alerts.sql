SELECT r.bundle_id, a.warehouse_id, count(DISTINCT a.product_id) AS low_components,
       min(a.days_until_stockout) AS days_until_stockout,
       first(a.product_id ORDER BY a.days_until_stockout NULLS LAST, a.product_id)
           AS first_component_id
FROM {{bundle_reach}} r JOIN {{alert_details}} a ON a.product_id = r.part_id
WHERE r.bundle_id <> r.part_id AND r.bundle_id IN (SELECT id FROM products WHERE is_active)
GROUP BY ALL

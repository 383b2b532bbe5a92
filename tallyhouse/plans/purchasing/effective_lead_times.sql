SELECT l.id AS link_id, l.product_id, l.supplier_id,
       coalesce(l.lead_time_days, s.lead_time_days) AS lead_time_days,
       CASE WHEN l.lead_time_days IS NOT NULL THEN 'link'
            WHEN s.lead_time_days IS NOT NULL THEN 'supplier' ELSE 'none' END AS taken_from
FROM product_suppliers l JOIN suppliers s ON s.id = l.supplier_id

SELECT l.product_id, l.supplier_id, l.supply_price, s.name AS supplier_name,
       s.contact_email AS supplier_email, s.lead_time_days AS supplier_lead_days,
       row_number() OVER (
           PARTITION BY l.product_id
           ORDER BY l.is_preferred DESC NULLS FIRST, s.lead_time_days NULLS LAST,
                    s.name NULLS LAST, s.id, l.id) AS choice
FROM product_suppliers l JOIN suppliers s ON s.id = l.supplier_id
WHERE s.is_active

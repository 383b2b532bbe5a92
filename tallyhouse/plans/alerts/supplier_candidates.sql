SELECT l.supplier_id, l.id AS link_id, l.product_id, l.supply_price,
       l.lead_time_days AS link_lead_days, l.is_preferred, s.name AS supplier_name,
       s.contact_email AS supplier_email, s.lead_time_days AS supplier_lead_days
FROM product_suppliers l JOIN suppliers s ON s.id = l.supplier_id
WHERE s.is_active

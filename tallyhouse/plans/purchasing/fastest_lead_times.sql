SELECT p.id AS product_id, p.low_stock_threshold AS threshold,
       greatest(1, coalesce((
           SELECT min(coalesce(l.lead_time_days, s.lead_time_days, 7))
           FROM product_suppliers l JOIN suppliers s ON s.id = l.supplier_id
           WHERE l.product_id = p.id AND s.is_active), 7)) AS lead_days
FROM products p

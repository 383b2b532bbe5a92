SELECT product_id, supplier_id, supplier_name, supplier_email, supplier_lead_days
FROM {{ranked_links}} WHERE choice = 1

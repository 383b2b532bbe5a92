SELECT company_id, alert_rank, inventory_id, product_id, product_name, sku, warehouse_id,
       warehouse_name, current_stock, threshold, days_until_stockout, supplier_id, supplier_name,
       supplier_email
FROM {{alert_details}}

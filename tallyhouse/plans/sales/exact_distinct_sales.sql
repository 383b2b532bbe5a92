SELECT company_id, period, count(DISTINCT product_id) AS products_sold,
       count(DISTINCT reference_id) AS customer_orders, max(created_at) AS last_sale_at
FROM (SELECT m.*, w.company_id, unnest([strftime(m.created_at, '%Y-%m'), 'all']) AS period
      FROM inventory_transactions m JOIN warehouses w ON w.id = m.warehouse_id
      WHERE m.transaction_type = 'sale' AND m.created_at IS NOT NULL)
GROUP BY ALL

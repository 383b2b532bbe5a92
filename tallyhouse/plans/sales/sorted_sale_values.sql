SELECT w.company_id, list_sort(list(-m.quantity_change * p.price)) AS sale_values
FROM {{distinct_ledger}} m
JOIN warehouses w ON w.id = m.warehouse_id
JOIN products p ON p.id = m.product_id
WHERE m.transaction_type = 'sale' AND m.quantity_change < 0 AND p.price IS NOT NULL
GROUP BY ALL

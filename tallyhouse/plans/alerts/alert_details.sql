SELECT w.company_id, i.id AS inventory_id, i.product_id, p.name AS product_name, p.sku,
       i.warehouse_id, w.name AS warehouse_name, i.quantity AS current_stock,
       p.low_stock_threshold AS threshold, p.cost_price, sold,
       ceil(i.quantity / (nullif(sold, 0)::DOUBLE / 30))::BIGINT AS days_until_stockout,
       c.supplier_id, c.supplier_name, c.supplier_email, c.supplier_lead_days,
       row_number() OVER (
           PARTITION BY w.company_id
           ORDER BY i.quantity / nullif(p.low_stock_threshold, 0) NULLS LAST, p.name NULLS LAST,
                    i.product_id, i.warehouse_id, i.id) AS alert_rank
FROM (SELECT *, (SELECT abs(sum(m.quantity_change))::BIGINT FROM {{distinct_ledger}} m
                 WHERE (m.product_id, m.warehouse_id) = (x.product_id, x.warehouse_id)
                   AND m.transaction_type = 'sale' AND m.created_at >= '2025-06-01') AS sold
      FROM inventory x) i
JOIN products p ON p.id = i.product_id AND p.is_active
JOIN warehouses w ON w.id = i.warehouse_id
LEFT JOIN {{ranked_links}} c ON c.product_id = i.product_id AND c.choice = 1
WHERE sold IS NOT NULL AND p.low_stock_threshold > i.quantity

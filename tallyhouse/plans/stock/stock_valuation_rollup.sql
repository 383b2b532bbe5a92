SELECT CASE WHEN grouping(i.warehouse_id) = 0 THEN 'warehouse'
            WHEN grouping(p.category_id) = 0 THEN 'category'
            WHEN grouping(w.company_id) = 0 THEN 'company' ELSE 'total' END AS grain,
       w.company_id, i.warehouse_id, p.category_id, count(*) AS stock_rows,
       coalesce(sum(i.quantity::BIGINT * p.cost_price), 0)::DECIMAL(38, 2) AS cost_value,
       coalesce(sum(i.quantity::BIGINT * p.price), 0)::DECIMAL(38, 2) AS retail_value,
       count(*) - count(p.cost_price) AS uncosted_rows
FROM inventory i JOIN products p ON p.id = i.product_id JOIN warehouses w ON w.id = i.warehouse_id
GROUP BY GROUPING SETS (
    (w.company_id, i.warehouse_id), (w.company_id, p.category_id), (w.company_id), ())
HAVING count(*) > 0

SELECT w.company_id, m.product_id, count(*) AS estimated_sales,
       sum(count(*)) OVER (PARTITION BY w.company_id)::BIGINT AS company_sales
FROM {{distinct_ledger}} m JOIN warehouses w ON w.id = m.warehouse_id
WHERE m.transaction_type = 'sale'
GROUP BY w.company_id, m.product_id
QUALIFY estimated_sales * 50 >= company_sales

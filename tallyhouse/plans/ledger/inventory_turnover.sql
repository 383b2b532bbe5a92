WITH closing AS (
    SELECT product_id, warehouse_id, day,
           sum(if(created_at::DATE - DATE '2025-04-01' <= day, quantity_change, 0)) AS stock,
           abs(sum(if(transaction_type = 'sale' AND created_at >= '2025-04-01',
                      quantity_change, 0))) AS quarter_sold
    FROM (SELECT *, unnest(range(91)) AS day FROM {{distinct_ledger}})
    WHERE created_at < '2025-07-01'
    GROUP BY ALL
)
SELECT product_id, warehouse_id, avg(stock) AS average_stock,
       count_if(stock > 0)::INTEGER AS days_in_stock, max(quarter_sold)::BIGINT AS sold,
       if(average_stock > 0, sold / average_stock, NULL) AS turnover
FROM closing GROUP BY product_id, warehouse_id

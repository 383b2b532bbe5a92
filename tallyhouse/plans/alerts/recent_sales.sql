SELECT product_id, warehouse_id, abs(sum(net_units))::BIGINT AS total_sold,
       total_sold / 30 AS daily_sales_rate
FROM {{refresh_daily_sales}} WHERE sale_date >= '2025-06-01'
GROUP BY product_id, warehouse_id

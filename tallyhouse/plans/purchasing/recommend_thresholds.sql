WITH every_day AS (
    SELECT product_id, warehouse_id, day,
           sum(if(sale_date - DATE '2025-04-01' = day, greatest(net_units, 0), 0)) AS units
    FROM (SELECT *, unnest(range(91)) AS day FROM {{refresh_daily_sales}})
    WHERE sale_date BETWEEN '2025-04-01' AND '2025-06-30'
    GROUP BY ALL
)
SELECT product_id, warehouse_id, lead_days, avg(units) AS daily_demand,
       1.6448536269514715e0 * stddev_pop(units) * sqrt(lead_days) AS safety_stock,
       ceil(round(daily_demand * lead_days + safety_stock, 6))::BIGINT AS recommended_threshold,
       threshold,
       if(recommended_threshold < threshold, 0, recommended_threshold - threshold) AS shortfall
FROM every_day JOIN {{fastest_lead_times}} USING (product_id)
GROUP BY product_id, warehouse_id, lead_days, threshold

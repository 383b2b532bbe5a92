WITH points AS (
    SELECT product_id, warehouse_id, x,
           sum(if(sale_date - DATE '2025-04-01' = x, net_units, 0)) AS y
    FROM (SELECT *, unnest(range(91)) AS x FROM {{refresh_daily_sales}})
    WHERE sale_date BETWEEN '2025-04-01' AND '2025-06-30'
    GROUP BY ALL
)
SELECT product_id, warehouse_id, regr_slope(y, x) AS slope,
       regr_intercept(y, x) + 91 * regr_slope(y, x) AS rate_now,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM points GROUP BY ALL

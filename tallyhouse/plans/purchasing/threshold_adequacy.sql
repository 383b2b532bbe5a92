WITH daily AS (
    SELECT * FROM {{refresh_daily_sales}} WHERE sale_date < '2025-07-01'
), stretches AS (
    SELECT product_id, warehouse_id, lead_days, threshold, last_day.sale_date,
           sum(greatest(day.net_units, 0))::BIGINT AS demand
    FROM daily last_day
    JOIN daily day USING (product_id, warehouse_id)
    JOIN {{fastest_lead_times}} USING (product_id)
    WHERE last_day.sale_date - day.sale_date BETWEEN 0 AND lead_days - 1
    GROUP BY ALL
)
SELECT product_id, warehouse_id, lead_days, demand AS peak_demand, sale_date AS peak_end, threshold,
       threshold >= demand AS adequate
FROM stretches
QUALIFY row_number() OVER (
    PARTITION BY product_id, warehouse_id ORDER BY demand DESC, sale_date) = 1

WITH every_day AS (
    SELECT product_id, warehouse_id, age,
           sum(if(DATE '2025-06-30' - sale_date = age, net_units, 0)) AS units
    FROM (SELECT *, unnest(range(30)) AS age FROM {{refresh_daily_sales}})
    WHERE sale_date BETWEEN '2025-06-01' AND '2025-06-30'
    GROUP BY ALL
), weeks AS (
    SELECT *, avg(units) OVER (
        PARTITION BY product_id, warehouse_id ORDER BY age ROWS 6 PRECEDING) AS weekly
    FROM every_day
)
SELECT product_id, warehouse_id, abs(avg(units)) AS flat_rate,
       avg(units) FILTER (age < 7) AS moving_rate,
       max(weekly) FILTER (age >= 6) AS peak_moving_rate,
       sum(units * pow(0.7, age)) / sum(pow(0.7, age)) AS smoothed_rate
FROM weeks GROUP BY ALL

WITH counted AS (
    SELECT *, date_trunc('month', created_at) AS own_month,
           unnest(generate_series(own_month, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS month
    FROM {{distinct_ledger}} WHERE created_at < '2025-07-01'
)
SELECT product_id, warehouse_id, month::DATE AS month_start,
       sum(if(own_month < month, quantity_change, 0))::BIGINT AS opening,
       sum(if(own_month = month, greatest(quantity_change, 0), 0))::BIGINT AS units_in,
       sum(if(own_month = month, greatest(-quantity_change, 0), 0))::BIGINT AS units_out,
       sum(quantity_change)::BIGINT AS closing
FROM counted GROUP BY ALL

WITH movements AS (
    SELECT warehouse_id, created_at, count(*) - 1 AS repeats,
           (row_number() OVER (ORDER BY id) - 1) // 31 AS batch
    FROM inventory_transactions WHERE created_at < '2025-07-01'
    GROUP BY id, warehouse_id, created_at
), delays AS (
    SELECT *, greatest(0, (SELECT quantile_disc(e.created_at, 0.5) FROM movements e
                           WHERE e.batch = m.batch - 1)::DATE - created_at::DATE) AS days
    FROM movements m
)
SELECT warehouse_id, count(*) AS movements, sum(repeats)::BIGINT AS repeated_rows,
       count(*) FILTER (days > 1) AS late_movements, max(days)::INTEGER AS longest_delay_days
FROM delays GROUP BY warehouse_id

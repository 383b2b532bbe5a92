WITH gaps AS (
    SELECT *, created_at > lag(created_at) OVER (
        PARTITION BY warehouse_id, performed_by ORDER BY created_at, id
    ) + INTERVAL 30 MINUTE AS after_pause
    FROM {{distinct_ledger}} WHERE created_at IS NOT NULL AND performed_by IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY warehouse_id, performed_by ORDER BY created_at, id) AS session
    FROM gaps
)
SELECT warehouse_id, performed_by, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS movements, sum(abs(quantity_change))::BIGINT AS units_handled
FROM numbered GROUP BY warehouse_id, performed_by, session

SELECT created_at::DATE AS movement_date, count(*) AS movements,
       sum(greatest(quantity_change, 0))::BIGINT AS units_in,
       sum(greatest(-quantity_change, 0))::BIGINT AS units_out,
       min(id) AS first_id, max(id) AS last_id
FROM {{distinct_ledger}} GROUP BY ALL

WITH steps AS (
    SELECT *, lag(id) OVER alike AS previous_id,
           coalesce(created_at <= lag(created_at) OVER alike + INTERVAL 60 SECOND, false) AS again
    FROM {{distinct_ledger}} WHERE created_at IS NOT NULL AND reference_id IS NOT NULL
    WINDOW alike AS (
        PARTITION BY product_id, warehouse_id, transaction_type, quantity_change, reference_id
        ORDER BY created_at, id)
)
SELECT id AS transaction_id, previous_id,
       last_value(if(again, NULL, id) IGNORE NULLS) OVER (
           PARTITION BY product_id, warehouse_id, transaction_type, quantity_change, reference_id
           ORDER BY created_at, id) AS original_id,
       quantity_change::INTEGER AS quantity_change
FROM steps QUALIFY again

WITH pending AS (
    SELECT m.inventory_id AS id, count(*) AS movements, sum(m.quantity_change) AS change,
           max(m.created_at) AS latest, arg_max(m.product_id, m.id) AS product_id,
           arg_max(m.warehouse_id, m.id) AS warehouse_id
    FROM {{distinct_ledger}} m LEFT JOIN inventory i ON i.id = m.inventory_id
    WHERE m.created_at IS NOT NULL AND (i.id IS NULL OR m.created_at > i.updated_at)
    GROUP BY m.inventory_id
)
SELECT id AS inventory_id, coalesce(i.product_id, p.product_id) AS product_id,
       coalesce(i.warehouse_id, p.warehouse_id) AS warehouse_id,
       if(coalesce(i.quantity, 0) + change >= 0, coalesce(i.quantity, 0) + change, i.quantity)
           ::BIGINT AS quantity,
       if(coalesce(i.quantity, 0) + change >= 0, latest, i.updated_at) AS updated_at,
       coalesce(movements, 0) AS pending,
       CASE WHEN movements IS NULL THEN 'unchanged'
            WHEN coalesce(i.quantity, 0) + change < 0 THEN 'rejected'
            WHEN i.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM inventory i FULL JOIN pending p USING (id)

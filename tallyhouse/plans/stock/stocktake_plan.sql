WITH moved AS (
    SELECT i.id, i.warehouse_id, i.product_id, i.last_counted_at,
           sum(if(m.created_at > coalesce(i.last_counted_at, '-infinity'), abs(quantity_change), 0))
               ::BIGINT AS moved_units
    FROM inventory i LEFT JOIN {{distinct_ledger}} m USING (product_id, warehouse_id)
    WHERE i.warehouse_id IN (SELECT id FROM warehouses WHERE is_active)
    GROUP BY ALL
)
SELECT id AS inventory_id, warehouse_id,
       row_number() OVER (
           PARTITION BY warehouse_id ORDER BY moved_units DESC, last_counted_at NULLS FIRST, id
       )::INTEGER AS count_rank,
       product_id, last_counted_at, moved_units
FROM moved QUALIFY count_rank <= 20

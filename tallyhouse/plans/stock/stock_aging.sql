WITH covering AS (
    SELECT i.id, m.created_at, DATE '2025-07-01' - m.created_at::DATE AS age,
           least(m.quantity_change, i.quantity + m.quantity_change - sum(m.quantity_change) OVER (
               PARTITION BY i.id ORDER BY m.created_at DESC, m.id DESC)) AS used
    FROM inventory i JOIN {{distinct_ledger}} m USING (product_id, warehouse_id)
    WHERE m.quantity_change > 0 AND m.created_at < '2025-07-01'
    QUALIFY used > 0
)
SELECT id AS inventory_id, quantity,
       sum(if(age <= 30, used, 0))::BIGINT AS units_to_30,
       sum(if(age BETWEEN 31 AND 90, used, 0))::BIGINT AS units_31_to_90,
       sum(if(age > 90, used, 0))::BIGINT AS units_over_90,
       (quantity - coalesce(sum(used), 0))::BIGINT AS units_unexplained,
       min(created_at) AS oldest_inbound_at
FROM inventory LEFT JOIN covering USING (id)
WHERE quantity > 0
GROUP BY id, quantity

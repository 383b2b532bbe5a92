WITH positions AS (
    SELECT i.product_id, w.company_id, i.warehouse_id,
           sum(i.quantity) - sum(i.reserved_qty) - max(p.low_stock_threshold) AS surplus
    FROM inventory i
    JOIN products p ON p.id = i.product_id AND p.is_active
    JOIN warehouses w ON w.id = i.warehouse_id AND w.is_active
    GROUP BY ALL
), queued AS (
    SELECT *, sum(abs(surplus)) OVER (
        PARTITION BY product_id, company_id, sign(surplus) ORDER BY abs(surplus) DESC, warehouse_id
    ) AS reach
    FROM positions
)
SELECT product_id, donor.warehouse_id AS from_warehouse_id,
       receiver.warehouse_id AS to_warehouse_id, company_id,
       (least(donor.reach, receiver.reach)
        - greatest(donor.reach - donor.surplus, receiver.reach + receiver.surplus))::BIGINT AS units
FROM queued donor JOIN queued receiver USING (product_id, company_id)
WHERE donor.surplus > 0 AND receiver.surplus < 0 AND units > 0

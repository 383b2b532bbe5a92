WITH queued AS (
    SELECT *, abs(quantity_change) AS size, sum(abs(quantity_change)) OVER (
        PARTITION BY product_id, warehouse_id, sign(quantity_change) ORDER BY created_at, id
    )::BIGINT AS reach
    FROM {{distinct_ledger}} WHERE created_at IS NOT NULL
), inbound AS (
    SELECT m.*, coalesce((
        SELECT min(l.unit_price) FROM purchase_order_items l
        WHERE m.transaction_type = 'purchase' AND l.product_id = m.product_id
          AND 'PO-' || l.po_id = m.reference_id), p.cost_price) AS unit_cost
    FROM queued m LEFT JOIN products p ON p.id = m.product_id
    WHERE m.quantity_change > 0
), drawn AS (
    SELECT s.id, s.size, i.id AS layer, i.unit_cost,
           least(s.reach, i.reach) - greatest(s.reach - s.size, i.reach - i.size) AS taken
    FROM queued s
    LEFT JOIN inbound i ON i.product_id = s.product_id AND i.warehouse_id = s.warehouse_id
        AND i.reach > s.reach - s.size AND s.reach > i.reach - i.size
    WHERE s.transaction_type = 'sale' AND s.quantity_change < 0
)
SELECT id AS transaction_id, size AS units,
       coalesce(sum(taken * unit_cost), 0)::DECIMAL(38, 2) AS cost,
       (size - sum(if(unit_cost IS NULL, 0, taken)))::BIGINT AS uncosted_units,
       count(layer) AS layers
FROM drawn GROUP BY id, size

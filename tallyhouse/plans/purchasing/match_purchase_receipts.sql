WITH ordered AS (
    SELECT po_id, product_id, sum(quantity)::BIGINT AS ordered_units FROM purchase_order_items
    WHERE po_id IN (SELECT id FROM purchase_orders) GROUP BY ALL
), received AS (
    SELECT o.id AS po_id, m.product_id, sum(m.quantity_change)::BIGINT AS received_units,
           sum(m.quantity_change) FILTER (m.warehouse_id <> o.warehouse_id) AS astray
    FROM {{distinct_ledger}} m JOIN purchase_orders o ON m.reference_id = 'PO-' || o.id
    WHERE m.transaction_type = 'purchase' GROUP BY ALL
)
SELECT po_id, product_id, ordered_units, received_units,
       coalesce(astray, 0)::BIGINT AS misdelivered_units,
       CASE WHEN ordered_units IS NULL THEN 'unordered'
            WHEN received_units IS NULL THEN 'not_received'
            WHEN received_units < ordered_units THEN 'short'
            WHEN received_units = ordered_units THEN 'complete' ELSE 'over' END AS state
FROM ordered FULL JOIN received USING (po_id, product_id)

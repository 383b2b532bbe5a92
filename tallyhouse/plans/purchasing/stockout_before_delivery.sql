WITH incoming AS (
    SELECT l.product_id, o.warehouse_id, sum(l.quantity) AS units,
           min(o.expected_date) FILTER (o.expected_date >= '2025-07-01') AS due
    FROM purchase_order_items l JOIN purchase_orders o ON o.id = l.po_id
    WHERE l.quantity > 0 AND o.status = 'submitted' GROUP BY ALL
)
SELECT inventory_id, days_until_stockout, coalesce(units, 0)::BIGINT AS on_order,
       CASE WHEN due IS NOT NULL THEN 'order' WHEN supplier_id IS NOT NULL THEN 'lead_time'
            ELSE 'none' END AS basis,
       CASE basis WHEN 'order' THEN due::DATE - DATE '2025-07-01'
                  WHEN 'lead_time' THEN coalesce(supplier_lead_days, 7) END::INTEGER
           AS days_to_delivery,
       if(basis = 'none', NULL, greatest(days_to_delivery - greatest(days_until_stockout, 0), 0))
           AS uncovered_days
FROM {{alert_details}} LEFT JOIN incoming USING (product_id, warehouse_id)
WHERE days_until_stockout IS NOT NULL

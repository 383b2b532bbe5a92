SELECT *, lost_units / sum(lost_units) OVER (PARTITION BY warehouse_id, month_start)
              AS warehouse_share
FROM (
    SELECT m.warehouse_id, date_trunc('month', m.created_at)::DATE AS month_start,
           coalesce(m.performed_by, '') AS performed_by, count(*) AS write_offs,
           -sum(m.quantity_change)::BIGINT AS lost_units,
           coalesce(sum(-m.quantity_change * p.cost_price), 0)::DECIMAL(38, 2) AS lost_value
    FROM {{distinct_ledger}} m LEFT JOIN products p ON p.id = m.product_id
    WHERE m.transaction_type = 'adjustment' AND m.quantity_change < 0 AND m.created_at IS NOT NULL
    GROUP BY 1, 2, 3
)

WITH receipts AS (
    SELECT l.product_id, o.received_date, arg_max(l.unit_price, l.id) AS unit_price
    FROM purchase_order_items l JOIN purchase_orders o ON o.id = l.po_id
    WHERE o.status = 'received' AND o.received_date IS NOT NULL AND l.unit_price IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT m.product_id, date_trunc('month', m.created_at)::DATE AS month_start, p.price,
           -m.quantity_change AS units, coalesce(r.unit_price, p.cost_price) AS unit_cost
    FROM {{distinct_ledger}} m
    ASOF LEFT JOIN receipts r ON r.product_id = m.product_id AND r.received_date <= m.created_at
    JOIN products p ON p.id = m.product_id
    WHERE m.transaction_type = 'sale' AND m.created_at IS NOT NULL
)
SELECT product_id, month_start, sum(units)::BIGINT AS net_units,
       sum(units * price)::DECIMAL(38, 2) AS revenue,
       coalesce(sum(units * unit_cost), 0)::DECIMAL(38, 2) AS cost,
       count(*) - count(unit_cost) AS uncosted_sales,
       if(uncosted_sales = 0, revenue - cost, NULL)::DECIMAL(38, 2) AS margin
FROM sales GROUP BY product_id, month_start

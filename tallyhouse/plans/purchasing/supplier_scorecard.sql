WITH orders AS (
    SELECT *, status = 'received' AND received_date >= order_date AS delivered FROM purchase_orders
)
SELECT s.id AS supplier_id, count(o.id) AS order_count, count(*) FILTER (delivered) AS deliveries,
       median(received_date::DATE - order_date::DATE) FILTER (delivered)::DOUBLE AS median_days,
       avg((received_date::DATE <= expected_date::DATE)::INTEGER) FILTER (delivered)
           AS on_time_rate,
       count(*) FILTER (status = 'submitted' AND expected_date < '2025-07-01') AS overdue_orders,
       coalesce(sum(total_amount) FILTER (status = 'received'), 0)::DECIMAL(38, 2) AS spend
FROM suppliers s LEFT JOIN orders o ON o.supplier_id = s.id
GROUP BY s.id

SELECT o.id AS po_id, o.total_amount, count(l.id) AS line_count,
       count(l.id) - count(l.unit_price) AS unpriced_lines,
       coalesce(sum(l.quantity::BIGINT * l.unit_price), 0)::DECIMAL(38, 2) AS line_total,
       (o.total_amount - line_total)::DECIMAL(38, 2) AS difference
FROM purchase_orders o LEFT JOIN purchase_order_items l ON l.po_id = o.id
GROUP BY o.id, o.total_amount

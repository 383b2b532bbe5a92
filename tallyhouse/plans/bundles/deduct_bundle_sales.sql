WITH sales AS (
    FROM {{distinct_ledger}} WHERE transaction_type = 'sale'
), deducted AS (
    SELECT b.leaf_id AS product_id, s.warehouse_id, count(*) AS movements,
           -sum(s.quantity_change * b.quantity)::BIGINT AS deducted_units,
           sum(if(s.created_at >= '2025-06-01', s.quantity_change * b.quantity, 0)) AS recent
    FROM sales s JOIN {{explode_bundles}} b ON b.bundle_id = s.product_id
    GROUP BY ALL
), totals AS (
    SELECT *,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM inventory i
            WHERE (i.product_id, i.warehouse_id) = (d.product_id, d.warehouse_id)) AS stock_before,
           abs(recent + (SELECT coalesce(sum(quantity_change), 0) FROM sales s
                         WHERE (s.product_id, s.warehouse_id) = (d.product_id, d.warehouse_id)
                           AND s.created_at >= '2025-06-01'))::BIGINT AS sold
    FROM deducted d
)
SELECT product_id, warehouse_id, movements, deducted_units, stock_before,
       greatest(stock_before - deducted_units, 0) AS stock_after,
       greatest(deducted_units - stock_before, 0) AS shortfall, sold,
       ceil(stock_after / (nullif(sold, 0)::DOUBLE / 30))::BIGINT AS days_until_stockout
FROM totals

WITH sales AS (
    SELECT product_id, warehouse_id, abs(sum(quantity_change)) AS sold FROM {{distinct_ledger}}
    WHERE transaction_type = 'sale' AND created_at >= '2025-06-01' GROUP BY ALL
), direct AS (
    SELECT * FROM sales
    WHERE product_id NOT IN (SELECT bundle_id FROM product_bundles WHERE quantity > 0)
), inside AS (
    SELECT l.leaf_id AS product_id, s.warehouse_id, sum(s.sold * l.quantity) AS sold
    FROM sales s JOIN {{explode_bundles}} l ON l.bundle_id = s.product_id GROUP BY 1, 2
)
SELECT product_id, warehouse_id, coalesce(direct.sold, 0)::BIGINT AS direct_units,
       coalesce(inside.sold, 0)::BIGINT AS bundle_units, direct_units + bundle_units AS total_units
FROM direct FULL JOIN inside USING (product_id, warehouse_id)

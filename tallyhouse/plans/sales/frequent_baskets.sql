WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT warehouse_id, reference_id, product_id FROM inventory_transactions
          WHERE transaction_type = 'sale' AND quantity_change < 0 AND reference_id IS NOT NULL)
), pairs AS (
    SELECT warehouse_id, reference_id, a.product_id AS product_a, b.product_id AS product_b,
           NULL::BIGINT AS product_c, greatest(a.support, b.support) AS support
    FROM items a JOIN items b USING (warehouse_id, reference_id)
    WHERE a.product_id < b.product_id
), triples AS (
    SELECT warehouse_id, reference_id, product_a, product_b, c.product_id,
           greatest(pairs.support, c.support)
    FROM pairs JOIN items c USING (warehouse_id, reference_id)
    WHERE product_b < c.product_id
)
SELECT product_a, product_b, product_c, count(*) AS baskets, count(*) / max(support) AS confidence
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples)
GROUP BY ALL HAVING count(*) >= 5

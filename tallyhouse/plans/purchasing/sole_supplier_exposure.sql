WITH pairs AS (
    SELECT l.*, count(*) OVER (PARTITION BY p.id) = 1 AS sole,
           p.price * (SELECT abs(sum(quantity_change))::BIGINT FROM {{distinct_ledger}} m
                      WHERE m.product_id = p.id AND m.transaction_type = 'sale'
                        AND m.created_at >= '2025-06-01') AS revenue
    FROM (SELECT DISTINCT product_id, supplier_id FROM {{ranked_links}}) l
    JOIN products p ON p.id = l.product_id AND p.is_active
)
SELECT s.id AS supplier_id, count(product_id) AS linked_products,
       count(*) FILTER (sole) AS sole_products,
       coalesce(sum(revenue) FILTER (sole), 0)::DECIMAL(38, 2) AS revenue_at_risk
FROM suppliers s LEFT JOIN pairs ON pairs.supplier_id = s.id
WHERE s.is_active GROUP BY s.id

WITH RECURSIVE edges AS (
    SELECT * FROM product_bundles ANTI JOIN {{bundle_cycles}} USING (bundle_id) WHERE quantity > 0
), paths (bundle_id, part_id, quantity, depth) AS (
    SELECT bundle_id, component_id, quantity::BIGINT, 1 FROM edges
    UNION ALL
    SELECT p.bundle_id, e.component_id, p.quantity * e.quantity, p.depth + 1
    FROM paths p JOIN edges e ON e.bundle_id = p.part_id
)
SELECT bundle_id, part_id AS leaf_id, sum(quantity)::BIGINT AS quantity, max(depth) AS depth
FROM paths WHERE part_id NOT IN (SELECT bundle_id FROM edges)
GROUP BY ALL

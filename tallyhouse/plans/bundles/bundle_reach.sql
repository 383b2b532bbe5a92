WITH RECURSIVE reach (bundle_id, part_id) AS (
    SELECT bundle_id, component_id FROM product_bundles WHERE quantity > 0
    UNION
    SELECT r.bundle_id, e.component_id
    FROM reach r JOIN product_bundles e ON e.bundle_id = r.part_id AND e.quantity > 0
)
SELECT DISTINCT * FROM reach

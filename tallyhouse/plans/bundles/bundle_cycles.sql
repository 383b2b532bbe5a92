WITH RECURSIVE reached AS {{bundle_reach}},
mutual AS (
    SELECT * FROM reached INTERSECT SELECT part_id, bundle_id FROM reached
), rings AS (
    SELECT bundle_id, min(part_id) AS cycle_group, count(*) AS members FROM mutual GROUP BY ALL
), walks (bundle_id, part_id, steps, members) AS (
    SELECT bundle_id, bundle_id, 0, members FROM rings
    UNION
    SELECT w.bundle_id, e.component_id, w.steps + 1, w.members
    FROM walks w JOIN product_bundles e ON e.bundle_id = w.part_id AND e.quantity > 0
    WHERE w.steps < w.members
)
SELECT bundle_id, cycle_group IS NOT NULL AS on_cycle,
       (SELECT min(steps) FROM walks w
        WHERE w.bundle_id = b.bundle_id AND w.part_id = b.bundle_id AND steps > 0) AS cycle_length,
       cycle_group
FROM (SELECT DISTINCT bundle_id FROM reached WHERE part_id IN (SELECT bundle_id FROM rings)) b
LEFT JOIN rings USING (bundle_id)

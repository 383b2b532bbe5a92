WITH leaves AS {{explode_bundles}},
stocked AS (
    SELECT site.*, l.leaf_id, greatest(coalesce(sum(i.quantity), 0), 0)::BIGINT AS stock,
           stock // l.quantity AS allows
    FROM (SELECT DISTINCT bundle_id, warehouse_id
          FROM leaves JOIN inventory ON product_id = leaf_id) site
    JOIN leaves l USING (bundle_id)
    LEFT JOIN inventory i ON i.product_id = l.leaf_id AND i.warehouse_id = site.warehouse_id
    GROUP BY site.bundle_id, site.warehouse_id, l.leaf_id, l.quantity
)
SELECT bundle_id, warehouse_id, min(allows) AS units,
       first(leaf_id ORDER BY allows, leaf_id) AS limiting_leaf_id,
       count(*) FILTER (stock = 0) AS missing_leaves
FROM stocked GROUP BY ALL

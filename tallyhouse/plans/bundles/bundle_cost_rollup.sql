SELECT l.bundle_id, count(*) AS leaves, count(*) - count(leaf.cost_price) AS uncosted_leaves,
       coalesce(sum(l.quantity * leaf.cost_price), 0)::DECIMAL(38, 2) AS component_cost, b.price,
       if(uncosted_leaves = 0, b.price - component_cost, NULL)::DECIMAL(38, 2) AS margin
FROM {{explode_bundles}} l
JOIN products b ON b.id = l.bundle_id
LEFT JOIN products leaf ON leaf.id = l.leaf_id
GROUP BY l.bundle_id, b.price

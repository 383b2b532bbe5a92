WITH links AS {{ranked_links}},
cheapest AS (
    SELECT * FROM links WHERE supply_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY supply_price, choice) = 1
)
SELECT product_id,
       (SELECT count(DISTINCT supplier_id) FROM links l WHERE l.product_id = chosen.product_id)
           AS active_suppliers,
       chosen.supplier_id AS chosen_supplier_id, chosen.supply_price AS chosen_price,
       cheapest.supplier_id AS cheapest_supplier_id, cheapest.supply_price AS cheapest_price,
       chosen.supply_price - cheapest.supply_price AS unit_saving
FROM links chosen LEFT JOIN cheapest USING (product_id)
WHERE chosen.choice = 1

WITH judged AS (
    SELECT s.* RENAME (threshold AS product_threshold), r.recommended_threshold,
           coalesce(r.recommended_threshold, s.threshold) AS applied
    FROM {{stock_positions}} s
    LEFT JOIN (FROM {{recommend_thresholds}} WHERE recommended_threshold > 0) r
        USING (product_id, warehouse_id)
    WHERE product_id IN (SELECT id FROM products WHERE is_active)
)
SELECT j.company_id,
       row_number() OVER (
           PARTITION BY j.company_id
           ORDER BY current_stock / nullif(applied, 0) NULLS LAST, product_name NULLS LAST,
                    product_id, warehouse_id, inventory_id) AS alert_rank,
       inventory_id, product_id, product_name, sku, warehouse_id, warehouse_name, current_stock,
       applied AS threshold,
       if(recommended_threshold IS NULL, 'product', 'position') AS threshold_source,
       product_threshold, coalesce(current_stock >= product_threshold, true) AS newly_alerting,
       ceil(current_stock / nullif(daily_sales_rate, 0))::BIGINT AS days_until_stockout,
       supplier_id, supplier_name, supplier_email
FROM judged j
JOIN {{recent_sales}} USING (product_id, warehouse_id)
LEFT JOIN (FROM {{ranked_links}} WHERE choice = 1) USING (product_id)
WHERE current_stock < applied

WITH lines AS (
    SELECT l.*, o.supplier_id, o.order_date,
           l.unit_price IS DISTINCT FROM lag(l.unit_price) OVER (
               PARTITION BY l.product_id, o.supplier_id ORDER BY o.order_date, l.id) AS changed
    FROM purchase_order_items l JOIN purchase_orders o ON o.id = l.po_id
    WHERE l.unit_price IS NOT NULL AND o.order_date IS NOT NULL
      AND o.status IN ('submitted', 'received')
), numbered AS (
    SELECT *, sum(changed::INTEGER) OVER (
        PARTITION BY product_id, supplier_id ORDER BY order_date, id)::INTEGER AS version
    FROM lines
)
SELECT product_id, supplier_id, version, unit_price, lag(unit_price) OVER runs AS previous_price,
       min(order_date) AS valid_from, lead(min(order_date)) OVER runs AS valid_to,
       count(*) AS line_count
FROM numbered GROUP BY product_id, supplier_id, version, unit_price
WINDOW runs AS (PARTITION BY product_id, supplier_id ORDER BY version)

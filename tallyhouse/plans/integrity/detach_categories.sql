SELECT p.id AS product_id, if(c.id IS NULL, p.category_id, NULL) AS category_id,
       c.id IS NOT NULL AS detached
FROM products p
LEFT JOIN product_categories c ON c.id = p.category_id
    AND regexp_full_match(c.name, ' *[Mm][Ii][Ss][Cc] *')

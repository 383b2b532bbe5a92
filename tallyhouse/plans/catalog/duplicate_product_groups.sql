WITH RECURSIVE links AS (
    SELECT company_id, unnest([product_a, product_b]) AS id, unnest([product_b, product_a]) AS other
    FROM {{near_duplicate_products}}
), connected (company_id, id, other) AS (
    SELECT * FROM links
    UNION
    SELECT c.company_id, c.id, l.other FROM connected c JOIN links l ON l.id = c.other
)
SELECT id AS product_id, company_id, min(other) AS group_id, count(*) AS group_size
FROM connected GROUP BY id, company_id

WITH worded AS (
    SELECT id, company_id,
           list_distinct(regexp_extract_all(lower(name), '[^\pZ\t-\r\x1c-\x1f\x85]+')) AS words
    FROM products WHERE len(words) > 0
), compared AS (
    SELECT a.id AS product_a, b.id AS product_b, company_id,
           len(list_intersect(a.words, b.words)) AS shared,
           len(a.words) + len(b.words) - shared AS either
    FROM worded a JOIN worded b USING (company_id) WHERE a.id < b.id
)
SELECT product_a, product_b, company_id, shared / either AS similarity
FROM compared WHERE shared * 5 >= either * 4

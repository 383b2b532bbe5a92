SELECT replace(upper(regexp_replace(
           sku, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), 'ẞ', 'SS')
           AS clean_sku,
       count(*) AS product_count, count(DISTINCT company_id) AS company_count,
       count(DISTINCT sku) AS spellings, company_count < product_count AS within_company,
       min(id) AS first_product_id
FROM products WHERE clean_sku <> ''
GROUP BY clean_sku HAVING count(*) > 1

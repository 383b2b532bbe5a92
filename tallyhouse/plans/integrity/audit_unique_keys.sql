SELECT table_name, id AS row_id, 'primary_key' AS rule, count(*) AS occurrences, id AS first_id
FROM {{all_row_ids}} GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT table_name, id, 'unique_key', count(*) OVER same_key AS n, min(id) OVER same_key
FROM {{all_unique_keys}}
WINDOW same_key AS (PARTITION BY table_name, first_part, second_part)
QUALIFY n > 1

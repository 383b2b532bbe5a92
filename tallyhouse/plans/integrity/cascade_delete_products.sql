WITH RECURSIVE keys AS {{all_foreign_keys}},
doomed (table_name, row_id, cause) AS (
    SELECT 'products', id, id FROM products WHERE NOT is_active
    UNION
    SELECT k.table_name, k.row_id, d.cause
    FROM doomed d JOIN keys k ON k.parent_table = d.table_name AND k.parent_id = d.row_id
    WHERE k.on_delete = 'cascade'
), blockers AS (
    SELECT k.table_name, k.row_id, d.cause
    FROM doomed d JOIN keys k ON k.parent_table = d.table_name AND k.parent_id = d.row_id
    WHERE k.on_delete = 'no action'
    EXCEPT SELECT * FROM doomed
)
SELECT table_name, row_id, min(cause) AS cause_product_id
FROM doomed ANTI JOIN blockers USING (cause)
GROUP BY ALL

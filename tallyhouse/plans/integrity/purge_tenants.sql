WITH RECURSIVE keys AS {{all_foreign_keys}},
doomed (table_name, row_id, cause) AS (
    SELECT 'companies', id, id FROM companies
    WHERE id NOT IN (SELECT company_id FROM warehouses WHERE is_active)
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
SELECT cause AS company_id,
       if(cause IN (SELECT cause FROM blockers), 'blocked', 'deleted') AS outcome,
       count(*) AS doomed_rows,
       count(*) FILTER (table_name = 'products') AS doomed_products,
       count(*) FILTER (table_name = 'inventory_transactions') AS doomed_movements,
       (SELECT count(*) FROM blockers b WHERE b.cause = d.cause) AS blocking_rows
FROM doomed d GROUP BY cause

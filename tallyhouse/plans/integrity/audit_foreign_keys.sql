SELECT k.table_name, k.row_id, k.column_name, k.parent_table, k.parent_id AS missing_id
FROM {{all_foreign_keys}} k
ANTI JOIN {{all_row_ids}} r ON r.table_name = k.parent_table AND r.id = k.parent_id

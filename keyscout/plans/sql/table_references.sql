-- Each pair of tables of which the first refers to the second.
SELECT DISTINCT database_name, schema_name, a.table_name AS referrer, b.table_name AS target
FROM stored_profile a JOIN stored_profile b USING (database_name, schema_name, column_name)
WHERE a.is_pk = 0 AND b.is_pk = 1 AND a.table_name <> b.table_name

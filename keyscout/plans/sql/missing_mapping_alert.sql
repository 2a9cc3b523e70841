SELECT 'LOOKUP_CANDIDATES_MISSING_DATA: ' || string_agg(entry, ', ' ORDER BY entry) AS message, count(*) AS entries
FROM (SELECT concat_ws('.', database_name, schema_name, table_name, column_name) AS entry FROM (${missing_mappings}))
HAVING count(*) > 0

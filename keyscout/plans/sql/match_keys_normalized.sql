WITH named AS (
    SELECT database_name, schema_name, table_name, column_name, bool_or(is_pk = 1) AS is_key,
           replace(lower(CASE WHEN replace(lower(column_name), '_', '') = 'id' THEN table_name || 'id'
                              ELSE column_name END), '_', '') AS match_name
    FROM stored_profile GROUP BY ALL
)
SELECT c.database_name, c.schema_name, c.table_name, c.column_name,
       k.schema_name AS schema_name_pk, k.table_name AS table_name_pk, k.column_name AS column_name_pk
FROM named c LEFT JOIN (SELECT * FROM named WHERE is_key) k USING (database_name, match_name)

WITH keys AS (SELECT * FROM stored_profile WHERE is_pk = 1),
unmatched AS (
    SELECT DISTINCT database_name, schema_name, table_name, column_name
    FROM stored_profile ANTI JOIN keys USING (database_name, schema_name, column_name) WHERE is_pk = 0
)
SELECT c.*, k.table_name AS table_name_pk, k.column_name AS column_name_pk,
       left(c.column_name, length(c.column_name) - length(k.column_name)) AS role_prefix
FROM unmatched c LEFT JOIN keys k ON k.database_name = c.database_name AND k.schema_name = c.schema_name
    AND length(k.column_name) > 2 AND ends_with(c.column_name, k.column_name)
QUALIFY row_number() OVER (
    PARTITION BY c.database_name, c.schema_name, c.table_name, c.column_name
    ORDER BY length(k.column_name) DESC, k.table_name
) = 1

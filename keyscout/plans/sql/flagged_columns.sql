-- Every catalog column with its primary key flag.
SELECT database_name, schema_name, table_name, column_name, (k.column_name IS NOT NULL)::BIGINT AS is_pk
FROM catalog_columns LEFT JOIN (${declared_primary_keys}) k USING (database_name, schema_name, table_name, column_name)

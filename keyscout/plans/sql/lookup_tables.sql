SELECT database_name_pk AS database_name, schema_name_pk AS schema_name, table_name_pk AS table_name,
       column_name_pk AS key_column, total_rows_pk AS total_rows, pk_lookup_score, lookup_class,
       bool_or(mapped) OVER same_table AS mapped
FROM (${curated_keys}) WHERE lookup_class <> 'OTHER'
WINDOW same_table AS (PARTITION BY database_name_pk, schema_name_pk, table_name_pk)
QUALIFY row_number() OVER (same_table ORDER BY round(pk_lookup_score, 9) DESC, column_name_pk) = 1

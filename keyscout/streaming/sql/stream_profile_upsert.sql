SELECT database_name, schema_name, table_name, column_name, is_pk, total_rows, distinct_values, valid_from AS load_ts
FROM (${profile_versions}) WHERE valid_to IS NULL

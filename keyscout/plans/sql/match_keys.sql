SELECT c.*, k.database_name AS database_name_pk, k.schema_name AS schema_name_pk, k.table_name AS table_name_pk,
       k.column_name AS column_name_pk, k.is_pk AS is_pk_pk, k.total_rows AS total_rows_pk,
       k.distinct_values AS distinct_values_pk, k.load_ts AS load_ts_pk
FROM stored_profile c LEFT JOIN (SELECT * FROM stored_profile WHERE is_pk = 1) k
    USING (database_name, schema_name, column_name)

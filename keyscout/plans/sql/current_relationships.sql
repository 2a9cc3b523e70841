SELECT database_fk, schema_fk, table_fk, column_fk, database_pk, schema_pk, table_pk, pk_name_id,
       data_to_add_into_pipeline, coalesce(updated_at, created_at) AS changed_at, count(*) OVER link AS entries
FROM (${complete_entries})
WINDOW link AS (PARTITION BY database_fk, schema_fk, table_fk, column_fk, database_pk, schema_pk, table_pk, pk_name_id)
QUALIFY row_number() OVER (link ORDER BY changed_at DESC NULLS LAST, data_to_add_into_pipeline DESC NULLS LAST) = 1

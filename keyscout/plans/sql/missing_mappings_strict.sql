SELECT database_pk, schema_pk, table_pk, pk_name_id, data_to_add_into_pipeline
FROM (${lookup_candidates}) LEFT JOIN relationships USING (database_pk, schema_pk, table_pk, pk_name_id)
WHERE coalesce(data_to_add_into_pipeline, '') = ''
ORDER BY ALL NULLS FIRST

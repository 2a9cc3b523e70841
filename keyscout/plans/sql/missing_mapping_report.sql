WITH findings AS (${missing_mappings_strict}),
heading (line_no, line_text) AS (
    VALUES (1, 'database_pk | schema_pk | table_pk | pk_name_id | data_to_add_into_pipeline'), (2, repeat('-', 74))
)
SELECT * FROM heading WHERE EXISTS (SELECT 1 FROM findings)
UNION ALL
SELECT 2 + row_number() OVER (
           ORDER BY database_pk, schema_pk, table_pk, pk_name_id, data_to_add_into_pipeline NULLS FIRST
       ),
       concat_ws(' | ', database_pk, schema_pk, table_pk, pk_name_id, coalesce(data_to_add_into_pipeline, 'None'))
FROM findings

WITH record_values AS (${first_cells}), current_links AS (${current_relationships}),
links AS (
    WITH relationships AS (SELECT * FROM current_links)
    SELECT *, unnest(names) AS payload_column FROM (${payload_sets})
), newest AS (
    SELECT * FROM record_values QUALIFY row_number() OVER (
        PARTITION BY database_name, schema_name, table_name, column_name, cell_value
        ORDER BY extracted_at DESC, record_id DESC
    ) = 1
)
SELECT c.record_id, column_fk, database_pk, schema_pk, table_pk, pk_name_id, payload_column, c.cell_value AS code,
       k.record_id AS lookup_record_id, v.cell_value AS lookup_value
FROM links
JOIN record_values c ON c.database_name = database_fk AND c.schema_name = schema_fk AND c.table_name = table_fk
 AND c.column_name = column_fk AND c.cell_value IS NOT NULL
LEFT JOIN newest k ON k.database_name = database_pk AND k.schema_name = schema_pk AND k.table_name = table_pk
 AND k.column_name = pk_name_id AND k.cell_value = c.cell_value
LEFT JOIN record_values v ON v.record_id = k.record_id AND v.column_name = payload_column

WITH record_values AS (${first_cells}),
lookup_keys AS (
    SELECT database_name, schema_name, table_name, min(column_name) AS column_name
    FROM (${declared_primary_keys}) GROUP BY ALL HAVING count(*) = 1
    INTERSECT
    SELECT database_name_pk, schema_name_pk, table_name_pk, column_name_pk
    FROM (${lookup_discovery_run}) WHERE is_lookup_flag
), newest AS (
    SELECT * FROM record_values SEMI JOIN lookup_keys USING (database_name, schema_name, table_name, column_name)
    WHERE cell_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY database_name, schema_name, table_name, column_name, cell_value
        ORDER BY extracted_at DESC, record_id DESC
    ) = 1
)
SELECT k.database_name, k.schema_name, k.table_name, k.column_name, k.cell_value AS code,
       v.column_name AS attribute_name, v.cell_value AS attribute_value, k.record_id
FROM newest k LEFT JOIN record_values v ON v.record_id = k.record_id AND v.column_name <> k.column_name

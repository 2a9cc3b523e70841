WITH keyed AS (
    SELECT database_name, schema_name, table_name, record_id, list(cell_value ORDER BY column_name) AS key_values,
           bool_or(cell_value IS NULL) AS has_null
    FROM (${landed_records}) JOIN (${declared_primary_keys}) USING (database_name, schema_name, table_name)
    LEFT JOIN (${first_cells}) USING (record_id, database_name, schema_name, table_name, column_name)
    GROUP BY ALL
)
SELECT database_name, schema_name, table_name, max(len(key_values))::INT AS key_width, count(*) AS records,
       count(*) FILTER (has_null) AS null_keys, count(DISTINCT key_values) FILTER (NOT has_null) AS distinct_keys,
       records - null_keys - distinct_keys AS surplus_records, null_keys = 0 AND surplus_records = 0 AS key_holds
FROM keyed GROUP BY database_name, schema_name, table_name

SELECT c.*, CASE WHEN landed.table_name IS NULL THEN 0 ELSE distinct_values END AS distinct_values,
       TIMESTAMPTZ '2025-04-01 00:00:00+00' AS load_ts
FROM (${key_catalog_row_counts}) c
LEFT JOIN (${landed_distinct_counts}) USING (database_name, schema_name, table_name, column_name)
LEFT JOIN (SELECT DISTINCT database_name, schema_name, table_name FROM source_records) landed
    USING (database_name, schema_name, table_name)

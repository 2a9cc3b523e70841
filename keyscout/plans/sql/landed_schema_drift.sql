WITH landed_tables AS (
    SELECT database_name, schema_name, table_name, count(*) AS table_records
    FROM (${landed_records}) WHERE len(cells) > 0 GROUP BY ALL
), carried AS (
    SELECT database_name, schema_name, table_name, column_name, count(DISTINCT record_id) AS records,
           min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
    FROM (${landed_cells}) GROUP BY ALL
)
SELECT database_name, schema_name, table_name, column_name,
       CASE WHEN ordinal IS NULL THEN 'not_in_catalog' WHEN records IS NULL THEN 'never_landed'
            WHEN records < table_records THEN 'partly_landed' END AS drift,
       table_records, coalesce(records, 0) AS carrying_records, first_seen, last_seen
FROM carried FULL JOIN catalog_columns USING (database_name, schema_name, table_name, column_name)
JOIN landed_tables USING (database_name, schema_name, table_name)
WHERE drift IS NOT NULL

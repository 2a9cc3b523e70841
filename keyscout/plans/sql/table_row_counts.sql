SELECT database_name, schema_name, table_name, total_rows AS stated_rows, coalesce(records, 0) AS landed_rows,
       coalesce(deliveries - records, 0) AS repeat_deliveries, total_rows - coalesce(records, 0) AS gap
FROM (${stated_row_counts})
FULL JOIN (
    SELECT database_name, schema_name, table_name, count(DISTINCT record_id) AS records, count(*) AS deliveries
    FROM source_records GROUP BY ALL
) USING (database_name, schema_name, table_name)

WITH keyless AS (
    SELECT database_name, schema_name, table_name, count(*) AS records
    FROM (${landed_records}) ANTI JOIN (${declared_primary_keys}) USING (database_name, schema_name, table_name)
    WHERE len(cells) > 0 GROUP BY ALL HAVING count(*) >= 2
)
SELECT database_name, schema_name, table_name, column_name, records
FROM (${first_cells}) JOIN keyless USING (database_name, schema_name, table_name)
WHERE column_name ILIKE '%id' GROUP BY ALL HAVING count(DISTINCT cell_value) = records

SELECT database_name, schema_name, table_name, column_name, count(cell_value) AS distinct_values,
       max(first_seen) FILTER (cell_value IS NOT NULL) AS last_new_value_at
FROM (
    SELECT database_name, schema_name, table_name, column_name, cell_value, min(extracted_at) AS first_seen
    FROM (${landed_cells}) WHERE column_name ILIKE '%id' GROUP BY ALL
)
GROUP BY ALL

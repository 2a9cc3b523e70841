SELECT database_name, schema_name, table_name, column_name, count(DISTINCT cell_value) AS distinct_values
FROM (${landed_cells}) WHERE column_name ILIKE '%id' GROUP BY ALL

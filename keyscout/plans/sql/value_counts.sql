-- The number of cells per landed column and non-null value.
SELECT database_name, schema_name, table_name, column_name, cell_value, count(*) AS cell_count
FROM (${landed_cells}) WHERE cell_value IS NOT NULL GROUP BY ALL

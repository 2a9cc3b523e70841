SELECT database_name, schema_name, table_name, column_name, count(*) AS cell_count,
       count(*) - count(cell_value) AS null_cells, count(DISTINCT cell_value) AS distinct_values,
       min(cell_value) AS min_value, max(cell_value) AS max_value, max(length(cell_value))::INT AS max_length,
       count(*) FILTER (regexp_full_match(cell_value, '-?[0-9]+')) AS integer_cells
FROM (${landed_cells}) GROUP BY ALL

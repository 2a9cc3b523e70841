SELECT database_name, schema_name, table_name, column_name,
       (row_number() OVER (same_column ORDER BY cell_count DESC, cell_value))::INT AS place,
       cell_value, cell_count, cell_count / sum(cell_count) OVER same_column AS value_share
FROM (${value_counts}) WHERE column_name ILIKE '%id'
WINDOW same_column AS (PARTITION BY database_name, schema_name, table_name, column_name)
QUALIFY place <= 5

WITH record_contents AS (
    SELECT database_name, schema_name, table_name, list_sort(list(DISTINCT [column_name, cell_value])) AS content
    FROM (${landed_cells}) WHERE cell_value IS NOT NULL GROUP BY database_name, schema_name, table_name, record_id
), table_contents AS (
    SELECT database_name, schema_name, table_name, list_sort(list(DISTINCT content)) AS content
    FROM record_contents GROUP BY ALL
)
SELECT database_name, schema_name, table_name, count(*) OVER (PARTITION BY content) AS copies,
       first(database_name) OVER by_name AS first_database, first(schema_name) OVER by_name AS first_schema,
       first(table_name) OVER by_name AS first_table
FROM table_contents
WINDOW by_name AS (PARTITION BY content ORDER BY database_name, schema_name, table_name)
QUALIFY copies > 1

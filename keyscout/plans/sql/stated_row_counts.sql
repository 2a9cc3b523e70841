SELECT database_name, schema_name, table_name, (sum(row_count) FILTER (index_number IN (0, 1)))::BIGINT AS total_rows
FROM partition_stats GROUP BY ALL

SELECT database_name, schema_name, column_name, count(DISTINCT table_name) FILTER (is_pk = 1) AS pk_tables,
       count(DISTINCT table_name) AS all_tables, count(*) * count(*) FILTER (is_pk = 1) AS match_rows,
       first(table_name ORDER BY distinct_values DESC NULLS LAST, table_name) FILTER (is_pk = 1) AS likely_owner
FROM stored_profile GROUP BY ALL HAVING pk_tables >= 2

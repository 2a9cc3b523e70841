SELECT database_name_pk AS database_pk, schema_name_pk AS schema_pk, table_name_pk AS table_pk,
       column_name_pk AS pk_name_id, count(*) AS match_rows
FROM (${classify_lookups}) WHERE lookup_class = 'CANDIDATE' GROUP BY ALL

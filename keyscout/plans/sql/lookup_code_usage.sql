WITH counts AS (${value_counts}),
links AS (
    SELECT * FROM (${current_relationships})
    WHERE (database_fk, schema_fk, table_fk, column_fk) <> (database_pk, schema_pk, table_pk, pk_name_id)
), used AS (
    SELECT database_pk, schema_pk, table_pk, pk_name_id, cell_value AS code, sum(cell_count) AS cells, count(*) AS users
    FROM links JOIN counts
      ON database_name = database_fk AND schema_name = schema_fk AND table_name = table_fk AND column_name = column_fk
    GROUP BY ALL
), known AS (
    SELECT DISTINCT database_pk, schema_pk, table_pk, pk_name_id, cell_value AS code, true AS is_known
    FROM links JOIN counts
      ON database_name = database_pk AND schema_name = schema_pk AND table_name = table_pk AND column_name = pk_name_id
)
SELECT database_pk, schema_pk, table_pk, pk_name_id, code, coalesce(cells, 0)::BIGINT AS uses,
       coalesce(users, 0) AS using_columns,
       CASE WHEN is_known IS NULL THEN 'orphan' WHEN users IS NULL THEN 'unused' ELSE 'used' END AS code_state
FROM used FULL JOIN known USING (database_pk, schema_pk, table_pk, pk_name_id, code)

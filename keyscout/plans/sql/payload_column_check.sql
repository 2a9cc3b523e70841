WITH listed AS (
    SELECT database_pk, schema_pk, table_pk, payload_column, count(*) AS entries
    FROM (SELECT *, unnest(names) AS payload_column FROM (${payload_sets}))
    WHERE database_pk || schema_pk || table_pk IS NOT NULL GROUP BY ALL
)
SELECT listed.*,
       CASE WHEN bool_or(database_name = database_pk AND schema_name = schema_pk AND table_name = table_pk
                         AND column_name = payload_column) THEN 'ok'
            WHEN count(column_name) > 0 THEN 'wrong_case' ELSE 'unknown' END AS verdict
FROM listed LEFT JOIN catalog_columns
  ON lower(database_name) = lower(database_pk) AND lower(schema_name) = lower(schema_pk)
 AND lower(table_name) = lower(table_pk) AND lower(column_name) = lower(payload_column)
GROUP BY ALL

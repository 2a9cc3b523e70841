SELECT lower(database_pk) AS database_pk, lower(schema_pk) AS schema_pk, lower(table_pk) AS table_pk,
       count(*) AS entries, count(*) FILTER (data_to_add_into_pipeline <> '') AS filled_entries
FROM relationships r ANTI JOIN (${stripped_feeds})
  ON lower(database_name) = lower(r.database_pk) AND lower(schema_name) = lower(r.schema_pk)
 AND lower(table_name) = lower(r.table_pk)
WHERE r.database_pk || r.schema_pk || r.table_pk IS NOT NULL GROUP BY ALL

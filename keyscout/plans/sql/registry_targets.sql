SELECT database_name, schema_name, table_name, count(*) AS feeds, bool_or(enabled IS TRUE) AS any_enabled
FROM (${stripped_feeds})
WHERE schema_name IS NOT NULL AND table_name IS NOT NULL
  AND database_name IN (SELECT database_name FROM allowed_databases)
GROUP BY ALL

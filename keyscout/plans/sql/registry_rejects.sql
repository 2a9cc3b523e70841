WITH known AS (
    SELECT lower(database_name) AS d, lower(schema_name) AS s, lower(table_name) AS t,
           bool_or(column_name ILIKE '%id') AS has_keys
    FROM catalog_columns GROUP BY ALL
)
SELECT source_config, enabled,
       CASE WHEN NOT is_object THEN 'bad_json'
            WHEN database_name IS NULL OR schema_name IS NULL OR table_name IS NULL THEN 'incomplete'
            WHEN allowed IS NULL THEN 'database_not_allowed'
            WHEN has_keys IS NULL THEN 'unknown_table'
            WHEN NOT has_keys THEN 'no_key_columns' END AS reason
FROM (${stripped_feeds})
LEFT JOIN (SELECT database_name AS allowed FROM allowed_databases) ON allowed = database_name
LEFT JOIN known ON d = lower(database_name) AND s = lower(schema_name) AND t = lower(table_name)
WHERE reason IS NOT NULL

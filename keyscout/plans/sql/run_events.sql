-- The events that a discovery run logs.
WITH stored_profile AS MATERIALIZED (${key_profile}),
counts AS (
    SELECT * FROM (${stage_counts})
    UNION ALL SELECT 'published', count(*) FROM (${match_keys})
    UNION ALL SELECT 'missing_mappings', count(*) FROM (${missing_mappings})
)
SELECT 'failed_count' AS event_name, database_name, schema_name, table_name, column_name, 'error' AS severity,
       NULL::BIGINT AS row_count
FROM stored_profile WHERE distinct_values IS NULL
UNION ALL
SELECT 'empty_database', database_name, NULL, NULL, NULL, 'warning', NULL
FROM allowed_databases WHERE lower(database_name) NOT IN (SELECT lower(database_name) FROM stored_profile)
UNION ALL
SELECT stage, NULL, NULL, NULL, NULL,
       IF(stage = 'missing_mappings', IF(row_count > 0, 'error', 'info'), IF(row_count > 0, 'info', 'warning')),
       row_count
FROM counts

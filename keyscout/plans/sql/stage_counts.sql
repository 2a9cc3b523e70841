WITH complete AS (
    SELECT database_name, schema_name, table_name FROM (${stripped_feeds})
    WHERE database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
), key_columns AS (${key_catalog_row_counts})
SELECT 'registry' AS stage, count(*) AS row_count FROM registry
UNION ALL SELECT 'extracted', count(*) FROM (${registry_extract})
UNION ALL SELECT 'complete', count(*) FROM complete
UNION ALL SELECT 'unique_targets', count(*) FROM (SELECT DISTINCT * FROM complete)
UNION ALL SELECT 'allowed_targets', count(*) FROM (${registry_targets})
UNION ALL SELECT 'key_columns', count(*) FROM key_columns
UNION ALL SELECT 'counted_tables', count(DISTINCT (database_name, schema_name, table_name))
FROM key_columns WHERE total_rows IS NOT NULL

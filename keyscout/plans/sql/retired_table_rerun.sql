WITH remaining_feeds AS (SELECT * FROM registry WHERE enabled IS NOT FALSE),
second_run AS MATERIALIZED (
    WITH registry AS (SELECT * FROM remaining_feeds) SELECT * FROM (${lookup_discovery_run})
)
SELECT *, true AS published FROM second_run
UNION ALL BY NAME
SELECT *, false AS published
FROM (${key_profile}) ANTI JOIN second_run USING (database_name, schema_name, table_name, column_name)

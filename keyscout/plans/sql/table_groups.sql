WITH RECURSIVE refs AS (${table_references}),
ties AS (SELECT * FROM refs UNION ALL SELECT database_name, schema_name, target, referrer FROM refs),
reached AS (
    SELECT database_name, schema_name, table_name, table_name AS referrer FROM stored_profile
    UNION
    SELECT database_name, schema_name, table_name, target
    FROM reached JOIN ties USING (database_name, schema_name, referrer)
)
SELECT database_name, schema_name, table_name, min(referrer) AS group_table, count(*) AS group_size
FROM reached GROUP BY ALL

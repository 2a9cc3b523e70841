WITH RECURSIVE refs AS (
    SELECT *, count(*) OVER (PARTITION BY database_name, schema_name, referrer) AS shares FROM (${table_references})
), received AS (
    SELECT DISTINCT database_name, schema_name, table_name AS referrer, 0.15::DOUBLE AS amount FROM stored_profile
    UNION ALL
    SELECT database_name, schema_name, target, 0.85 * sum(amount / shares)
    FROM received JOIN refs USING (database_name, schema_name, referrer)
    WHERE amount > 1e-14 GROUP BY database_name, schema_name, target
), parts (database_name, schema_name, table_name, inward, outward, amount) AS (
    SELECT database_name, schema_name, referrer, 0, 0, amount FROM received
    UNION ALL SELECT database_name, schema_name, target, 1, 0, 0 FROM refs
    UNION ALL SELECT database_name, schema_name, referrer, 0, 1, 0 FROM refs
)
SELECT database_name, schema_name, table_name, sum(inward)::BIGINT AS referred_by, sum(outward)::BIGINT AS refers_to,
       sum(amount) AS importance
FROM parts GROUP BY ALL

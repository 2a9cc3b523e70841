WITH RECURSIVE refs AS (${table_references}),
walks (database_name, schema_name, table_name, dependent_table, hops)
USING KEY (database_name, schema_name, table_name, dependent_table) AS (
    SELECT database_name, schema_name, target, referrer, 1 FROM refs
    UNION ALL
    SELECT DISTINCT w.database_name, w.schema_name, w.table_name, r.referrer, w.hops + 1
    FROM walks w JOIN refs r
      ON r.database_name = w.database_name AND r.schema_name = w.schema_name AND r.target = w.dependent_table
    ANTI JOIN recurring.walks seen ON seen.database_name = w.database_name AND seen.schema_name = w.schema_name
     AND seen.table_name = w.table_name AND seen.dependent_table = r.referrer
)
SELECT * FROM walks WHERE table_name <> dependent_table
